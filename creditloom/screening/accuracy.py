"""Exact accuracy ratios for any number of scores in a single query plan.

Over all pairs of one defaulted and one repaid loan, the accuracy ratio is the share of concordant pairs (the
defaulted loan is riskier) minus the share of discordant pairs, which equals 2 * AUC - 1 (Engelmann, Hayden and
Tasche, "Testing rating accuracy", 2003). Pair counts are derived from aggregates, without a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.operators.bands import BAND, split_bands, value_bands
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.lineage import materialise
from creditloom.operators.ordered import (
    SLICE_COLUMN,
    assign_range_slices,
    running_totals,
)
from creditloom.screening.catalogue import (
    Feature,
    join_feature_catalogue,
    unpivot_features,
)

COVERAGE_COLUMNS = ("n_default", "n_present", "n_total")
SEGMENTS = {"year": "year(created_at)", "product": "product_id"}

# The first two counts include null risks. The others exclude them, as such loans cannot be compared.
COUNT_EXPRS = (
    "count(*) AS n_loans",
    "count_if(def_ind = 1) AS n_defaulted_loans",
    "count_if(def_ind = 1 AND risk IS NOT NULL) AS n_default",
    "count_if(def_ind = 0 AND risk IS NOT NULL) AS n_repaid",
)


def count_by_risk(
    values_df: DataFrame, group_cols: Sequence[str] = ("feature",)
) -> DataFrame:
    """Aggregate ``COUNT_EXPRS`` per group and distinct ``risk``, including null. Tied loans collapse into one row."""
    return aggregate(values_df, [*group_cols, "risk"], *COUNT_EXPRS)


def cumulative_counts_by_risk(values_df: DataFrame) -> DataFrame:
    """Extend ``count_by_risk`` with ``n_present`` and, for it and both labels, counts at lower risks and in total."""
    cumulative_df = running_totals(
        count_by_risk(values_df), ["feature"], ["risk"], ["n_default", "n_repaid"]
    )
    return cumulative_df.selectExpr(
        "*",
        *(
            f"n_default{suffix} + n_repaid{suffix} AS n_present{suffix}"
            for suffix in ("", "_before", "_total")
        ),
    )


def merge_runs(
    runs_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge runs of loans with non-overlapping risk ranges that increase with ``order_col``; equal values are ties.

    ``net_pairs`` is the number of concordant minus discordant pairs within a run. Merging adds the pairs across runs.
    """
    running_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_col} RANGE UNBOUNDED PRECEDING)"
    # Within-run and tied pairs appear in both products and cancel. Doubles avoid overflow and are exact up to 2^53 pairs.
    cross_run_pairs = (
        "double(n_default) * repaid_so_far - double(n_repaid) * default_so_far"
    )
    return aggregate(
        runs_df.selectExpr(
            "*",
            f"sum(n_default) {running_window} AS default_so_far",
            f"sum(n_repaid) {running_window} AS repaid_so_far",
        ),
        group_cols,
        *(
            f"sum({count_col}) AS {count_col}"
            for count_col in ("n_loans", "n_default", "n_repaid")
        ),
        f"sum(net_pairs + {cross_run_pairs}) AS net_pairs",
    )


def accuracy_ratios_from_merged(
    merged_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``accuracy_ratio`` and coverage from fully merged runs. The ratio is null if either label is absent."""
    return merged_df.selectExpr(
        *group_cols,
        "try_divide(net_pairs, double(n_default) * n_repaid) AS accuracy_ratio",
        "n_default",
        "n_default + n_repaid AS n_present",
        "n_loans AS n_total",
    )


def accuracy_ratios_from_runs(
    runs_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy ratios by merging runs within and then across ``risk`` slices, so no task handles a whole score."""
    slices_df = merge_runs(
        assign_range_slices(runs_df, group_cols, ["risk"]),
        [*group_cols, SLICE_COLUMN],
        "risk",
    )
    return accuracy_ratios_from_merged(
        merge_runs(slices_df, group_cols, SLICE_COLUMN), group_cols
    )


def compute_accuracy_ratios(
    values_df: DataFrame,
    group_cols: Sequence[str] = ("feature",),
    merged_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the accuracy ratio and coverage of ``risk`` against ``def_ind`` for each group.

    ``merged_df`` optionally supplies additional loans that are already merged into runs.
    """
    runs_df = count_by_risk(values_df, group_cols).selectExpr("*", "0 AS net_pairs")
    return accuracy_ratios_from_runs(
        runs_df if merged_df is None else union_all([runs_df, merged_df]), group_cols
    )


def accuracy_ratios_from_bands(
    tied_df: DataFrame, mixed_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute accuracy ratios from the outputs of ``split_bands``. Each band is one run, so no loan is reshuffled."""
    count_exprs = (
        "1 AS n_loans",
        "int(def_ind <=> 1) AS n_default",
        "int(def_ind <=> 0) AS n_repaid",
        "0 AS net_pairs",
    )
    merged_df = merge_runs(
        mixed_df.selectExpr(*group_cols, BAND, "risk", *count_exprs),
        [BAND, *group_cols],
        "risk",
    )
    # Range slicing reads its input twice, so materialise it to avoid sorting the bands twice.
    merged_df = materialise(merged_df.withColumnRenamed(BAND, "risk"))
    return compute_accuracy_ratios(
        tied_df.selectExpr(
            *group_cols, "def_ind", f"IF(risk IS NULL, NULL, {BAND}) AS risk"
        ),
        group_cols,
        merged_df,
    )


def screen(table: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return one row per feature of a loan-level ``table``. A positive ratio means the expected direction holds."""
    results_df = join_feature_catalogue(
        compute_accuracy_ratios(unpivot_features(table, features)), features
    )
    return results_df.fillna(0, COVERAGE_COLUMNS).select(
        "family", "feature", "higher_is_better", "accuracy_ratio", *COVERAGE_COLUMNS
    )


def with_rank(report_df: DataFrame) -> DataFrame:
    """Add ``feature_rank``, ranking the features within each family by descending accuracy ratio."""
    rank_window = "PARTITION BY family ORDER BY accuracy_ratio DESC NULLS LAST, feature"
    return report_df.selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS feature_rank"
    )


def screen_segments(table: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Screen the features of a materialised ``table`` within each origination year and within each product."""
    segmented_df = table.selectExpr(
        "*", *(f"{expr} AS _{dimension}" for dimension, expr in SEGMENTS.items())
    )
    values_df = unpivot_features(
        segmented_df, features, *(f"_{dimension}" for dimension in SEGMENTS)
    )
    band_dfs = split_bands(value_bands(values_df, ["feature"], "risk"), ["feature"])
    # All segments share a feature's bands, so rows are exploded per dimension only after the shuffle.
    segment_entries = ", ".join(
        f"'{dimension}', string(_{dimension})" for dimension in SEGMENTS
    )
    tied_df, mixed_df = (
        df.selectExpr("*", f"explode(map({segment_entries})) AS (dimension, segment)")
        for df in band_dfs
    )
    return accuracy_ratios_from_bands(
        tied_df, mixed_df, ["dimension", "segment", "feature"]
    )
