"""Pairwise feature correlations and feature selection that drops weak and redundant features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row

from creditloom.operators.grouping import aggregate, build_pivot_exprs
from creditloom.operators.ordered import add_mid_ranks
from creditloom.operators.parallel import run_concurrently
from creditloom.screening.accuracy import screen
from creditloom.screening.catalogue import Feature, unpivot_features
from creditloom.sources.inputs import create_literal_df

MIN_ACCURACY_RATIO = 0.05
MAX_CORRELATION = 0.7

_SUM_COLUMNS = ("n_both", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_MIN_MAX_COLUMNS = ("low_a", "low_b", "high_a", "high_b")


def _compute_pairwise_moments(ranks: np.ndarray) -> pd.DataFrame:
    """Compute sums, minima and maxima for each column pair, over the rows where neither value is missing (NaN)."""
    present = ~np.isnan(ranks)
    indicators = present.astype(float)
    filled = np.where(present, ranks, 0)
    # In each matrix, entry [a, b] aggregates column a over the rows where column b is also present.
    sums = filled.T @ indicators
    squares = (filled**2).T @ indicators
    mins, maxs = (
        np.column_stack(
            [
                ufunc.reduce(ranks[row_mask], axis=0, initial=np.nan)
                for row_mask in present.T
            ]
        )
        for ufunc in (np.fmin, np.fmax)
    )
    matrices = (
        indicators.T @ indicators,
        sums,
        sums.T,
        squares,
        squares.T,
        filled.T @ filled,
        mins,
        mins.T,
        maxs,
        maxs.T,
    )
    pair_indices = np.triu_indices(ranks.shape[1], 1)
    moments = {
        name: matrix[pair_indices]
        for name, matrix in zip(_SUM_COLUMNS + _MIN_MAX_COLUMNS, matrices)
    }
    return pd.DataFrame({"pair": np.arange(len(pair_indices[0])), **moments})


def rank_correlations(table: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Compute the rank correlation of each feature pair over the loans where both are non-null.

    Each feature is ranked once over all its loans, not per pair. Tasks compute partial sums with matrix
    products, which avoids materialising a row per loan and pair.
    """
    feature_names = sorted(feature.name for feature in features)
    ranked_df = add_mid_ranks(
        unpivot_features(table, features, "loan_code"), ["feature"], "risk"
    )
    centred_df = ranked_df.selectExpr(
        "loan_code", "feature", "mid_rank - (n_ranked + 1) / 2 AS rank"
    )
    # A loan's ranks are spread across partitions, so partial aggregation before the shuffle would only widen the rows.
    by_loan_df = centred_df.repartition("loan_code")
    wide_df = aggregate(
        by_loan_df, ["loan_code"], *build_pivot_exprs("feature", "rank", feature_names)
    ).drop("loan_code")
    moments_df = wide_df.mapInPandas(
        lambda batches: (
            _compute_pairwise_moments(np.ascontiguousarray(batch.to_numpy(float)))
            for batch in batches
        ),
        ", ".join(
            [
                "pair int",
                *(f"{name} double" for name in _SUM_COLUMNS + _MIN_MAX_COLUMNS),
            ]
        ),
    )
    totals_df = aggregate(
        moments_df,
        ["pair"],
        *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS),
        "min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary",
    )
    pearson_expr = """try_divide(n_both * products - sum_a * sum_b,
        sqrt((n_both * squares_a - sum_a * sum_a) * (n_both * squares_b - sum_b * sum_b)))"""
    pairs = [
        (pair_id, *pair) for pair_id, pair in enumerate(combinations(feature_names, 2))
    ]
    pairs_df = create_literal_df(
        table.sparkSession, pairs, "pair int, feature_a string, feature_b string"
    )
    return pairs_df.join(totals_df, "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(bigint(n_both), 0) AS n_both",
        f"IF(both_vary, greatest(least({pearson_expr}, 1D), -1D), NULL) AS correlation",
    )


def _generate_selection_decisions(
    report: Sequence[Row],
    correlated_pairs: set[frozenset[str]],
    min_accuracy_ratio: float,
) -> Iterator[tuple]:
    sorted_rows = sorted(
        report,
        key=lambda row: (
            row.accuracy_ratio is None,
            -(row.accuracy_ratio or 0),
            row.feature,
        ),
    )
    selected: list[str] = []
    for rank, row in enumerate(sorted_rows, start=1):
        feature, ratio = row.feature, row.accuracy_ratio
        redundant_with = next(
            (
                other
                for other in selected
                if frozenset((feature, other)) in correlated_pairs
            ),
            None,
        )
        if ratio is None or ratio < min_accuracy_ratio:
            yield feature, ratio, rank, "weak", None
        elif redundant_with is not None:
            yield feature, ratio, rank, "redundant", redundant_with
        else:
            selected.append(feature)
            yield feature, ratio, rank, "selected", None


def shortlist_features(
    table: DataFrame,
    features: Sequence[Feature],
    min_accuracy_ratio: float = MIN_ACCURACY_RATIO,
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Greedily select features by descending accuracy ratio, marking the rest as weak or redundant.

    A feature is redundant if it is highly correlated with one already selected. Ratios and correlations are
    computed on the cluster; selection runs on the driver and needs only one row per feature and per pair.
    """
    spark = table.sparkSession
    report, correlations = run_concurrently(
        spark,
        lambda metric_fn: metric_fn(table, features).collect(),
        [screen, rank_correlations],
    )
    correlated_pairs = {
        frozenset((a, b))
        for a, b, _, correlation in correlations
        if abs(correlation or 0) > max_correlation
    }
    schema = "feature string, accuracy_ratio double, feature_rank int, decision string, redundant_with string"
    return create_literal_df(
        spark,
        _generate_selection_decisions(report, correlated_pairs, min_accuracy_ratio),
        schema,
    )
