"""Standard errors and confidence intervals for accuracy ratios, via DeLong's method or a borrower-level bootstrap."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from creditloom.cohort.selection import borrower_hash
from creditloom.operators.grouping import aggregate
from creditloom.screening.accuracy import accuracy_ratios_from_runs
from creditloom.screening.catalogue import (
    Feature,
    join_feature_catalogue,
    unpivot_features,
)

Z_95 = 1.96
REPLICATES = 200

_RUN_SCHEMA = "feature string, replicate int, risk double, n_default bigint, n_repaid bigint, net_pairs bigint"


def compute_delong_errors(
    ranked_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute each accuracy ratio's standard error and 95% interval (DeLong, DeLong and Clarke-Pearson, 1988).

    A loan's placement value (the ``*_lead`` columns) is the fraction of opposite-label loans it is concordant
    with, minus the fraction it is discordant with. Its mean over either label equals the accuracy ratio.
    """
    placements_df = ranked_df.selectExpr(
        "*",
        "try_divide(2 * n_repaid_before + n_repaid - n_repaid_total, n_repaid_total) AS default_lead",
        "try_divide(n_default_total - 2 * n_default_before - n_default, n_default_total) AS repaid_lead",
    )

    def variance_of_mean(label: str) -> str:
        loan_count = f"sum(n_{label})"
        placement_col = f"{label}_lead"
        sum_of_squares = f"sum(n_{label} * {placement_col} * {placement_col}) - try_divide(pow(sum(n_{label} * {placement_col}), 2), {loan_count})"
        return f"try_divide(greatest({sum_of_squares}, 0D), ({loan_count} - 1D) * {loan_count})"

    errors_df = aggregate(
        placements_df,
        ["feature"],
        "try_divide(sum(n_default * default_lead), sum(n_default)) AS accuracy_ratio",
        f"sqrt({variance_of_mean('default')} + {variance_of_mean('repaid')}) AS standard_error",
    )
    margin = f"{Z_95}D * standard_error"
    return join_feature_catalogue(errors_df, features).selectExpr(
        *errors_df.columns,
        f"IF(standard_error IS NULL, NULL, greatest(accuracy_ratio - {margin}, -1D)) AS lower_95",
        f"IF(standard_error IS NULL, NULL, least(accuracy_ratio + {margin}, 1D)) AS upper_95",
    )


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps 16 random bits to a Poisson(1) sample."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.int32)


def _draw_bootstrap_weights(
    unit_hashes: np.ndarray, replicates: int, poisson_table: np.ndarray
) -> np.ndarray:
    """Return the weight of each sampling unit (column) in each replicate (row). Replicate 0 is the original sample.

    Weights are derived from a hash of unit and replicate, so they are deterministic across tasks and retries.
    """
    # SplitMix64 generator (Steele, Lea and Flood, 2014); each 64-bit output yields four 16-bit draws.
    bits = (
        unit_hashes.view(np.uint64)[:, None]
        + np.arange(replicates // 4 + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    weights = poisson_table[
        np.ascontiguousarray((bits ^ (bits >> 31)).view(np.uint16).T[: replicates + 1])
    ]
    weights[0] = 1
    return weights


def _summarise_resampled_runs(
    loans: pd.DataFrame, weights: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Aggregate one feature's loans, sorted by risk, into at most three runs (risk ranges) per replicate.

    Ties on the first or last risk value may continue in an adjacent batch, so each is kept as a separate run.
    """
    risks, offsets = np.unique(loans["risk"].to_numpy(), return_index=True)
    default_counts = np.add.reduceat(
        weights * loans["def_ind"].to_numpy(), offsets, axis=1, dtype=np.int64
    )
    repaid_counts = (
        np.add.reduceat(weights, offsets, axis=1, dtype=np.int64) - default_counts
    )
    boundaries = sorted({0, 1, len(risks) - 1, len(risks)})
    for start, end in zip(boundaries, boundaries[1:]):
        run_defaults = default_counts[:, start:end]
        run_repaid = repaid_counts[:, start:end]
        n_default = run_defaults.sum(axis=1)
        n_repaid = run_repaid.sum(axis=1)
        concordant_or_tied = np.einsum(
            "ij,ij->i", run_defaults, run_repaid.cumsum(axis=1)
        )
        tied = np.einsum("ij,ij->i", run_defaults, run_repaid)
        yield pd.DataFrame(
            {
                "feature": loans["feature"].iloc[0],
                "replicate": np.arange(len(weights)),
                "risk": risks[start],
                "n_default": n_default,
                "n_repaid": n_repaid,
                "net_pairs": 2 * concordant_or_tied - tied - n_default * n_repaid,
            }
        )


def bootstrap(
    df: DataFrame, features: Sequence[Feature], seed: int, replicates: int = REPLICATES
) -> DataFrame:
    """Estimate each accuracy ratio's standard error and 95% percentile interval with a borrower-level bootstrap.

    Each replicate gives every borrower a Poisson(1) weight. Replicates exist only as weights inside tasks,
    so the loans are shuffled once for all of them.
    """
    poisson_table = _build_poisson_table()

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, loans in batch.groupby("feature"):
                yield from _summarise_resampled_runs(
                    loans,
                    _draw_bootstrap_weights(
                        loans["unit"].to_numpy(), replicates, poisson_table
                    ),
                )

    unpivoted_df = unpivot_features(
        df.selectExpr("*", f"{borrower_hash(seed)} AS unit"),
        features,
        "unit",
        "loan_code",
    )
    partial_runs_df = (
        unpivoted_df.where("value IS NOT NULL")
        .selectExpr(
            "feature", "risk", "def_ind", "unit", "hash(loan_code) AS tie_break"
        )
        .orderBy("feature", "risk", "tie_break")
        .mapInPandas(summarise_partition, _RUN_SCHEMA)
    )
    runs_df = aggregate(
        partial_runs_df,
        ["feature", "replicate", "risk"],
        "sum(n_default + n_repaid) AS n_loans",
        *(
            f"sum({column}) AS {column}"
            for column in ("n_default", "n_repaid", "net_pairs")
        ),
    )
    resampled_ratio = "IF(replicate > 0, accuracy_ratio, NULL)"
    stats_df = aggregate(
        accuracy_ratios_from_runs(runs_df, ["feature", "replicate"]),
        ["feature"],
        "max(IF(replicate = 0, accuracy_ratio, NULL)) AS accuracy_ratio",
        f"stddev_samp({resampled_ratio}) AS standard_error",
        f"IF(count({resampled_ratio}) > 1, percentile({resampled_ratio}, 0.025), NULL) AS lower_95",
        f"IF(count({resampled_ratio}) > 1, percentile({resampled_ratio}, 0.975), NULL) AS upper_95",
    )
    return join_feature_catalogue(stats_df, features).select(*stats_df.columns)
