"""Score cutoff analysis: approvals and defaults at each cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.numbers import round_for_comparison, zero_if_missing
from creditloom.operators.grouping import aggregate

BAND_POINTS = 20


def build_cutoff_strategy(
    scored_df: DataFrame, band_width: int = BAND_POINTS
) -> DataFrame:
    """Return one row per non-empty ``score`` band, with its own metrics and cumulative approvals at that cutoff.

    The unpartitioned windows only process the aggregated bands, whose number is bounded by the score range.
    """
    amount_expr = zero_if_missing("amount")
    bands = aggregate(
        scored_df.filter("score IS NOT NULL"),
        [
            f"int(floor({round_for_comparison('score')} / {band_width}) * {band_width}) AS cutoff"
        ],
        n_loans="count(*)",
        n_default="sum(def_ind)",
        mean_probability="avg(default_probability)",
        amount=f"sum({amount_expr})",
        defaulted_amount=f"sum(IF(def_ind = 1, {amount_expr}, 0D))",
    )
    cumulative_sum = "sum({}) OVER (ORDER BY cutoff DESC)".format
    return bands.selectExpr(
        "cutoff",
        "n_loans",
        "n_default",
        "n_default / n_loans AS default_rate",
        "mean_probability",
        f"{cumulative_sum('n_loans')} AS n_approved",
        f"{cumulative_sum('n_loans')} / sum(n_loans) OVER () AS approval_rate",
        f"{cumulative_sum('n_default')} / {cumulative_sum('n_loans')} AS approved_default_rate",
        f"{cumulative_sum('amount')} AS approved_amount",
        f"{cumulative_sum('defaulted_amount')} AS approved_defaulted_amount",
    )
