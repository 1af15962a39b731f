"""Ridge logistic regression using Newton's method, fitting many small models in shared passes over the data.

Each pass aggregates every model's loss, gradient and Hessian on the cluster. Only those sums are collected to the
driver, and their size is independent of the row count. Convergence to the exact optimum takes about six passes.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from creditloom.functions.literals import literal
from creditloom.functions.numbers import sigmoid
from creditloom.operators.grouping import aggregate

Key = TypeVar("Key", bound=Hashable)

MAX_ITERATIONS = 100
# Convergence is quadratic, so the error after a final step of this size is roughly its square.
TOLERANCE = 1e-5


class LogisticFit(NamedTuple):
    """Fitted coefficients (intercept first) and the total negative log-likelihood, excluding the penalty."""

    coefficients: np.ndarray
    loss: float


def _minimise_newton(
    evaluate: Callable[[dict[Key, np.ndarray]], Mapping[Key, np.ndarray]],
    initial_coefficients: Mapping[Key, np.ndarray],
    penalty: float,
    tolerance: float,
) -> dict[Key, LogisticFit]:
    """Minimise each model's loss plus ``penalty`` times half its squared slopes, using Newton steps with step halving.

    ``evaluate`` maps each model's coefficients to its loss, gradient and Hessian, packed into one flat array.
    """
    candidates = dict(initial_coefficients)
    best = {}
    fits = {}
    for _ in range(MAX_ITERATIONS):
        if not candidates:
            return fits
        for key, sums in evaluate(dict(candidates)).items():
            coefficients = candidates.pop(key)
            n_params = len(coefficients)
            loss = sums[0]
            gradient = sums[1 : n_params + 1]
            hessian = sums[n_params + 1 :].reshape(n_params, n_params)
            ridge = penalty * (np.arange(n_params) > 0)
            objective = loss + ridge @ coefficients**2 / 2
            if key in best and objective > best[key][1] * (1 + 1e-12):
                candidates[key] = (coefficients + best[key][0]) / 2
                continue
            best[key] = (coefficients, objective)
            step = -np.linalg.solve(
                hessian + np.diag(ridge), gradient + ridge * coefficients
            )
            if np.abs(step).max() < tolerance:
                fits[key] = LogisticFit(
                    coefficients + step,
                    float(loss + gradient @ step + step @ hessian @ step / 2),
                )
            else:
                candidates[key] = coefficients + step
    raise ArithmeticError(f"logistic fits did not converge: {list(candidates)}")


def fit_univariate_models(
    df: DataFrame, initial_coefficients: Mapping[str, np.ndarray], penalty: float = 1.0
) -> dict[str, LogisticFit]:
    """Fit an intercept and a slope per key of ``initial_coefficients`` to materialised (key, x, trials, events) rows."""
    residual = "(trials * p - events)"
    weight = "trials * p * (1 - p)"
    loss = "trials * (greatest(z, 0D) + log1p(exp(-abs(z)))) - events * z"
    terms = [
        loss,
        residual,
        f"{residual} * x",
        weight,
        f"{weight} * x",
        f"{weight} * x",
        f"{weight} * x * x",
    ]

    def evaluate(candidates: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        map_entries = ", ".join(
            f"{literal(key)}, array({literal(intercept)}, {literal(slope)})"
            for key, (intercept, slope) in candidates.items()
        )
        predictions = (
            df.selectExpr("*", f"try_element_at(map({map_entries}), key) AS line")
            .where("line IS NOT NULL")
            .selectExpr("*", "line[0] + line[1] * x AS z")
            .selectExpr("*", f"{sigmoid('z')} AS p")
        )
        sums = aggregate(
            predictions,
            ["key"],
            f"array({', '.join(f'sum({term})' for term in terms)}) AS sums",
        )
        return {row.key: np.array(row.sums) for row in sums.collect()}

    return _minimise_newton(evaluate, initial_coefficients, penalty, TOLERANCE)


def _build_design_matrix(batch: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(batch)), *(batch[name].to_numpy(float) for name in columns)]
    )


def _compute_loss_and_derivatives(
    design_matrix: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    log_odds = design_matrix @ coefficients
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    hessian = (design_matrix.T * (probability * (1 - probability))) @ design_matrix
    return np.hstack(
        [
            (softplus - labels * log_odds).sum(),
            (probability - labels) @ design_matrix,
            hessian.ravel(),
        ]
    )


def _get_used_columns(models: Sequence[Sequence[str]]) -> list[str]:
    return sorted({name for columns in models for name in columns})


def fit_models(
    design_df: DataFrame,
    label: str,
    models: Sequence[Sequence[str]],
    initial_coefficients: Sequence[np.ndarray],
    penalty: float = 1.0,
    tolerance: float = TOLERANCE,
) -> list[LogisticFit]:
    """Fit one model per list of feature columns. ``design_df`` must be materialised, with both classes and no nulls."""
    training_df = design_df.selectExpr(label, *_get_used_columns(models))

    def evaluate(candidates: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for model, coefficients in candidates.items():
                    sums = _compute_loss_and_derivatives(
                        _build_design_matrix(batch, models[model]),
                        batch[label].to_numpy(),
                        coefficients,
                    )
                    totals[model] = totals.get(model, 0) + sums
            if totals:
                yield pd.DataFrame(
                    {"model": list(totals), "sums": list(totals.values())}
                )

        partial_sums = training_df.mapInPandas(
            sum_partition, "model int, sums array<double>"
        )
        totals_df = aggregate(
            partial_sums.selectExpr("model", "posexplode(sums)"),
            ["model", "pos"],
            "sum(col) AS total",
        )
        totals_pdf = totals_df.toArrow().to_pandas().sort_values("pos")
        return {
            model: sums["total"].to_numpy()
            for model, sums in totals_pdf.groupby("model")
        }

    fits = _minimise_newton(
        evaluate, dict(enumerate(initial_coefficients)), penalty, tolerance
    )
    return [fits[model] for model in range(len(models))]


def predict_log_odds(
    design_df: DataFrame,
    label: str,
    models: Sequence[Sequence[str]],
    fits: Sequence[LogisticFit],
) -> DataFrame:
    """Return the label and predicted ``log_odds`` for each input row and ``model`` (its index in ``models``)."""
    coefficients = [fit.coefficients for fit in fits]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, columns in enumerate(models):
                log_odds = _build_design_matrix(batch, columns) @ coefficients[model]
                yield pd.DataFrame(
                    {"model": model, label: batch[label], "log_odds": log_odds}
                )

    scoring_df = design_df.selectExpr(label, *_get_used_columns(models))
    return scoring_df.mapInPandas(predict, f"model int, {label} int, log_odds double")
