"""Quantile binning of features for weight of evidence (WoE) and the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from creditloom.functions.literals import literal
from creditloom.operators.grouping import aggregate
from creditloom.operators.ordered import running_totals
from creditloom.screening.catalogue import (
    Feature,
    join_feature_catalogue,
    unpivot_features,
)

DECILES = 10


def _smoothed_share(count_col: str) -> str:
    """Return SQL for a bin's share of its feature's ``count_col``, adding 0.5 to avoid log(0) on empty bins."""
    return (
        f"try_divide({count_col} + 0.5D, sum({count_col}) OVER (PARTITION BY feature))"
    )


def compute_woe_bins(cumulative_df: DataFrame, n_bins: int = DECILES) -> DataFrame:
    """Group cumulative counts into bins 1 to ``n_bins``, keeping ties together, with bin 0 for missing values.

    The weight of evidence, ``woe``, is positive where a bin is lower risk than the cohort as a whole.
    """
    bin_expr = f"IF(risk IS NULL, 0, int(1 + ({n_bins} * n_present_before) div nullif(n_present_total, 0)))"
    bins_df = aggregate(
        cumulative_df,
        ["feature", f"{bin_expr} AS bin_no"],
        "min(risk) AS min_risk",
        "max(risk) AS max_risk",
        "sum(n_defaulted_loans) AS n_default",
        "sum(n_loans - n_defaulted_loans) AS n_repaid",
    )
    shares_df = bins_df.selectExpr(
        "*",
        f"{_smoothed_share('n_default')} AS bad",
        f"{_smoothed_share('n_repaid')} AS good",
    )
    return shares_df.selectExpr(
        *bins_df.columns,
        "ln(good / bad) AS woe",
        "sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value",
    )


def compute_psi(
    df: DataFrame, features: Sequence[Feature], recent_from: datetime
) -> DataFrame:
    """Compute each feature's PSI between recent and earlier loans, binned by the deciles of the earlier loans."""
    periods_df = df.selectExpr(
        "*", f"created_at >= {literal(recent_from)} AS is_recent"
    )
    counts_df = aggregate(
        unpivot_features(periods_df, features, "is_recent"),
        ["feature", "risk"],
        "count_if(NOT is_recent) AS n_earlier",
        "count_if(is_recent) AS n_recent",
        "count_if(NOT is_recent AND risk IS NOT NULL) AS n_base",
    )
    decile_expr = f"least(({DECILES} * n_base_before) div greatest(n_base_total, 1), {DECILES - 1})"
    count_exprs = ["sum(n_earlier) AS n_earlier", "sum(n_recent) AS n_recent"]
    bins_df = aggregate(
        running_totals(counts_df, ["feature"], ["risk"], ["n_base"]),
        ["feature", f"IF(risk IS NULL, NULL, {decile_expr}) AS decile"],
        *count_exprs,
    ).selectExpr(
        "*",
        f"{_smoothed_share('n_earlier')} AS earlier",
        f"{_smoothed_share('n_recent')} AS recent",
    )
    psi_df = aggregate(
        bins_df,
        ["feature"],
        *count_exprs,
        stability_index="sum((recent - earlier) * ln(recent / earlier))",
    )
    return (
        join_feature_catalogue(psi_df, features)
        .fillna(0, ["n_earlier", "n_recent"])
        .select(*psi_df.columns)
    )
