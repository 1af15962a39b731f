"""Range predicates for data skipping when looking up keys in a sorted table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.literals import literal
from creditloom.operators.grouping import aggregate

MAX_RANGES = 128


def build_range_predicate(
    df: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> str:
    """Build a predicate that matches every non-null value of ``column`` in ``df``, and as few others as possible.

    It has at most ``max_ranges`` ranges: one per distinct value if they fit, otherwise one per run of adjacent values.
    Parquet checks them against its min/max statistics, so a scan of a table sorted by the column skips the other pages.
    """
    distinct_values = df.select(column).dropna().distinct()
    ranges = distinct_values.select(column, column).head(max_ranges + 1)
    if len(ranges) > max_ranges:
        partitioned_values = distinct_values.repartitionByRange(
            max_ranges, column
        ).selectExpr(column, "spark_partition_id() AS _run")
        ranges = (
            aggregate(partitioned_values, ["_run"], f"min({column})", f"max({column})")
            .drop("_run")
            .collect()
        )
    predicates = (
        f"{column} >= {literal(low)} AND {column} <= {literal(high)}"
        for low, high in ranges
    )
    return " OR ".join(predicates) or "FALSE"
