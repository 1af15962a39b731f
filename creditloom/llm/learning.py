"""Shared training utilities for the text classifiers: bounded sampling and cumulative-link model fitting."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, col, expr

from creditloom.operators.grouping import aggregate, first_per_group
from creditloom.operators.lineage import stage_to_disk

_SAMPLING_HASH = "xxhash64(doc_id)"


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ``labels`` (``doc_id``, ``label``) with a matching document, by a hash of the id.

    Null ids and labels are dropped, and multiple labels for a document are deduplicated to the highest.
    """
    deduplicated_df = aggregate(
        labels.filter("label IS NOT NULL"), ["doc_id"], label="max(label)"
    )
    return (
        deduplicated_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(expr(_SAMPLING_HASH), "doc_id")
        .limit(max_rows)
    )


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` untruncated documents within ``max_bytes``."""
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sample_labels(docs, labels, max_rows)), "doc_id"
    )
    sized_df = labelled_df.selectExpr(
        "*", f"{_SAMPLING_HASH} AS lot", "coalesce(octet_length(text), 0) AS size"
    )
    sample_df = stage_to_disk(
        first_per_group(
            sized_df.filter(f"size <= {max_bytes}"), ["doc_id"], [asc("text")]
        )
    )
    sizes = sample_df.select("lot", "size").toArrow().sort_by("lot")
    overflow_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) > max_bytes
    ]
    return (
        sample_df.filter(col("lot") < int(overflow_hashes[0]))
        if len(overflow_hashes)
        else sample_df
    ).select("doc_id", "text", "label")


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``n_rows`` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights.take(self.columns), self.n_rows
        )

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the column sums, with each row scaled by its entry in ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights.take(self.rows), n_columns
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score and each grade ``k >= 1``."""
    return sigmoid(scores[:, None] - thresholds)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise ``objective``, which returns (loss, gradient), using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=8)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1]
            if history
            else (gradient, gradient * max(1, np.linalg.norm(gradient)))
        )
        direction *= param_delta @ grad_delta / max(grad_delta @ grad_delta, 1e-300)
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while not (trial := objective(params + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 1e-12:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 1e-7 * loss:
            break
    return params


def fit_cumulative_link(
    features: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    penalties: np.ndarray,
    steps: int,
    sparse_positive: bool = False,
    counts: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ordered thresholds of the model ``P(grade >= k) = sigmoid(score - threshold[k - 1])``.

    ``penalties`` sets the L2 penalty for each weight. With ``sparse_positive``, weights are non-negative and
    L1-penalised instead, which drives most to 0. ``counts`` gives the sample weight of each row. A featureless
    pseudo-observation with weight 0.5 is added per grade, so the thresholds stay finite when a grade is missing or
    the data is empty. With two grades this is logistic regression.
    """
    n_weights = len(penalties)
    grades, counts = (
        np.r_[grades, np.arange(n_grades)],
        np.r_[counts * np.ones(len(grades)), np.full(n_grades, 0.5)],
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw_weights = params[:n_weights]
        first_threshold = params[n_weights]
        raw_gaps = params[n_weights + 1 :]
        return raw_weights**2 if sparse_positive else raw_weights, np.cumsum(
            np.r_[first_threshold, np.logaddexp(0, raw_gaps)]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        (weights, thresholds), raw_weights = unpack_params(params), params[:n_weights]
        scores = np.r_[features.times(weights), np.zeros(n_grades)]
        cutpoints = np.r_[-np.inf, thresholds, np.inf]
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        width = np.diff(cutpoints)[grades].clip(1e-9, 500)
        # Factor sigmoid(lower_margin) - sigmoid(-upper_margin) into a product so its log is numerically stable.
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-width))
        )
        lower_term, upper_term = (
            counts * (sigmoid(-margin) + 1 / np.expm1(width))
            for margin in (lower_margin, upper_margin)
        )
        weight_grad = features.column_sums(upper_term - lower_term, n_weights) * (
            2 * raw_weights if sparse_positive else 1
        )
        threshold_grad = (
            np.bincount(grades, lower_term)[1:] - np.bincount(grades, upper_term)[:-1]
        )
        gap_grad = (
            np.cumsum(threshold_grad[::-1])[::-1]
            * np.r_[1, sigmoid(params[n_weights + 1 :])]
        )
        return (
            counts @ losses + penalties @ raw_weights**2,
            np.r_[weight_grad + 2 * penalties * raw_weights, gap_grad],
        )

    initial_params = np.r_[
        np.full(n_weights, 0.1 if sparse_positive else 0.0), np.zeros(n_grades - 1)
    ]
    return unpack_params(_minimise_lbfgs(objective, initial_params, steps))
