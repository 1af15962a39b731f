"""Tests for value banding and the segment screening built on it."""

import math
import random

import pytest
from creditloom.screening.accuracy import screen_segments
from creditloom.screening.catalogue import Feature
from tests.support.shuffles import count_shuffled_rows

X = Feature("bank", "x")


def test_screen_segments_shuffles_each_value_once(spark):
    columns = (
        "DATE '2019-01-01' AS created_at",
        "id % 2 AS product_id",
        "int(id % 7 = 0) AS def_ind",
        "id AS x",
    )
    df = spark.range(100_000).selectExpr(*columns)
    assert (
        90_000
        < count_shuffled_rows(spark, lambda: screen_segments(df, [X]).collect())
        < 110_000
    )
