"""Test rank correlations for edge-case rows and shuffle volume."""

import math
import random

import pytest
from creditloom.screening.catalogue import Feature
from creditloom.screening.redundancy import rank_correlations
from creditloom.sources.inputs import create_literal_df
from tests.support.shuffles import count_shuffled_rows

FEATURES = [Feature("bank", "x"), Feature("bank", "y")]


def test_duplicate_or_null_loan_codes_count_once_with_max_ranks(spark):
    rows = [
        ("L1", 1, 3),
        ("L1", 2, None),
        (None, 3, 1),
        (None, 4, 2),
        ("L2", 5, 4),
        ("L3", None, None),
    ]
    df = create_literal_df(
        spark, rows, "loan_code string, x double, y double"
    ).selectExpr("*", "0 AS def_ind")
    # The ranks are 2, 4, 5 for x and 3, 2, 4 for y.
    assert rank_correlations(df, FEATURES).first() == (
        "x",
        "y",
        3,
        pytest.approx(math.sqrt(3 / 28)),
    )


def test_values_are_shuffled_once_to_rank_and_once_to_regroup_by_loan(spark):
    df = spark.range(50_000).selectExpr(
        "string(id) AS loan_code", "0 AS def_ind", "id AS x", "hash(id) AS y"
    )
    assert (
        180_000
        < count_shuffled_rows(spark, lambda: rank_correlations(df, FEATURES).collect())
        < 220_000
    )
