"""Approximate accuracy ratios with a guaranteed error bound, using two scans and no shuffle of loan-level rows.

Loans are bucketed by approximate quantiles of the repaid loans' risk, so only pairs within the same bucket have
unknown order. Each quantile value gets its own bucket, so heavy ties add no error. Any other bucket holds at
most ``1 / NUM_QUANTILES + 2 / SKETCH_ACCURACY`` of the repaid loans, which bounds the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from creditloom.operators.grouping import aggregate
from creditloom.operators.lineage import materialise
from creditloom.screening.accuracy import (
    COUNT_EXPRS,
    COVERAGE_COLUMNS,
    merge_runs,
    accuracy_ratios_from_merged,
)
from creditloom.screening.catalogue import (
    Feature,
    join_feature_catalogue,
    unpivot_features,
)

SEARCH_DEPTH = 7
NUM_QUANTILES = 2**SEARCH_DEPTH
SKETCH_ACCURACY = 2000


def _assign_buckets(values_df: DataFrame) -> DataFrame:
    """Add an order-preserving ``bucket`` to each value, using binary search over its feature's quantiles."""
    probabilities = ", ".join(f"{i / NUM_QUANTILES}D" for i in range(1, NUM_QUANTILES))
    quantiles_expr = (
        f"percentile_approx(risk, array({probabilities}), {SKETCH_ACCURACY})"
    )
    # One row per feature, so the broadcast has a fixed size.
    edges_df = broadcast(
        aggregate(values_df.filter("def_ind = 0"), ["feature"], edges=quantiles_expr)
    )
    search_df = values_df.join(edges_df, "feature", "left").withColumn("below", lit(0))
    for depth in range(1, SEARCH_DEPTH + 1):
        stride = NUM_QUANTILES >> depth
        search_df = search_df.withColumn(
            "below",
            expr(f"below + IF(edges[below + {stride - 1}] < risk, {stride}, 0)"),
        )
    return search_df.selectExpr(
        "*", "2 * below + IF(get(edges, below) = risk, 1, 0) AS bucket"
    )


def screen_approximately(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return one row per feature with an ``accuracy_ratio`` within ``error_bound`` of the exact value."""
    bucketed_df = _assign_buckets(unpivot_features(df, features))
    runs_df = materialise(
        aggregate(
            bucketed_df,
            ["feature", "bucket"],
            *COUNT_EXPRS,
            "min(risk) < max(risk) AS is_mixed",
            "0 AS net_pairs",
        )
    )
    unordered_pairs = "sum(IF(is_mixed, double(n_default) * n_repaid, 0D))"
    total_pairs = "double(sum(n_default)) * sum(n_repaid)"
    bounds_df = aggregate(
        runs_df,
        ["feature"],
        error_bound=f"try_divide({unordered_pairs}, {total_pairs})",
    )
    ratios_df = accuracy_ratios_from_merged(
        merge_runs(runs_df, ["feature"], "bucket"), ["feature"]
    ).join(bounds_df, "feature")
    report_df = join_feature_catalogue(ratios_df, features).fillna(0, COVERAGE_COLUMNS)
    return report_df.select(
        "feature", "accuracy_ratio", "error_bound", *COVERAGE_COLUMNS
    )
