"""Aggregations that combine on the map side, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from creditloom.functions.literals import literal
from creditloom.functions.numbers import nan_to_null, zero_if_missing


def aggregate(
    df: DataFrame, keys: Sequence[str], /, *aggs: str, **named_aggs: str
) -> DataFrame:
    """Group by ``keys`` and compute ``aggs``, then ``named_aggs`` aliased by keyword. All are SQL expressions."""
    agg_exprs = [
        *aggs,
        *(f"{expression} AS {name}" for name, expression in named_aggs.items()),
    ]
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str], *extra_aggs: str
) -> DataFrame:
    """Sum the named ``measures`` per key. Missing values count as 0, and rows with a null key are dropped."""
    sum_exprs = {
        name: nan_to_null(f"sum({zero_if_missing(expression)})")
        for name, expression in measures.items()
    }
    valid_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return aggregate(valid_df, keys, *extra_aggs, **sum_exprs)


def build_pivot_exprs(
    pivot_expr: str, value_expr: str, pivot_values: Iterable[str]
) -> list[str]:
    """Build aggregate expressions that pivot ``value_expr`` into one column per pivot value, in a single shuffle."""
    return [
        f"max(IF({pivot_expr} = {literal(column)}, {value_expr}, NULL)) AS {column}"
        for column in pivot_values
    ]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a zero-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups don't cause skew.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {n}").withColumn(
        rank_col, expr(f"{rank_col} - 1")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
