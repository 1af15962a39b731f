"""Stepwise feature selection that builds a compact scorecard by adding, re-binning or removing one feature at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from creditloom.cohort.selection import borrower_hash
from creditloom.functions.literals import literal
from creditloom.functions.numbers import round_for_comparison
from creditloom.modelling.scorecard import (
    Scorecard,
    compute_base_log_odds,
    encode,
    fit_bins,
)
from creditloom.operators.lineage import materialise, stage_to_disk
from creditloom.operators.logistic import LogisticFit, fit_models, predict_log_odds
from creditloom.operators.parallel import run_concurrently
from creditloom.screening.accuracy import (
    compute_accuracy_ratios,
    cumulative_counts_by_risk,
)
from creditloom.screening.catalogue import Feature, unpivot_features
from creditloom.sources.inputs import create_literal_df

BIN_COUNT_OPTIONS = (3, 5, 10)
INITIAL_BIN_COUNT = 5

# A feature is kept only if it raises the validation accuracy ratio by its penalty. The best of many moves shows some
# gain from noise alone, especially with few validation defaults, so the penalty is at least
# NOISE_GAIN_FACTOR / sqrt(defaults).
MIN_FEATURE_PENALTY = 0.004
NOISE_GAIN_FACTOR = 0.08
# Every move must also improve the objective by this fraction of the feature penalty.
MIN_GAIN = 0.25

# Candidates only need to be ranked, so they use a looser convergence tolerance than a final scorecard.
CANDIDATE_TOLERANCE = 0.05

_STEP_SCHEMA = """step int, action string, feature string, n_bins int, n_features int, features string,
    validation_accuracy_ratio double, test_accuracy_ratio double"""


@dataclass(frozen=True)
class Move:
    """A change to one feature, and the resulting bin count of every selected feature."""

    action: str
    feature: str
    chosen: Mapping[str, int]

    @property
    def columns(self) -> list[str]:
        """The WoE-encoded column names of the resulting model."""
        return [
            _binned_column_name(name, n_bins) for name, n_bins in self.chosen.items()
        ]

    def describe(self) -> tuple[str, str, int | None, int, str]:
        """Return the action, the feature, its bin count, and the number and list of selected features."""
        feature_summary = ", ".join(
            f"{name} ({n_bins})" for name, n_bins in self.chosen.items()
        )
        return (
            self.action,
            self.feature,
            self.chosen.get(self.feature),
            len(self.chosen),
            feature_summary,
        )


@dataclass(frozen=True)
class Step:
    """A move with its fitted model and that model's accuracy ratio on the validation set."""

    move: Move
    fit: LogisticFit
    accuracy_ratio: float

    def merit(self, feature_penalty: float) -> float:
        """Return the objective to maximise: the accuracy ratio minus a penalty per selected feature."""
        return self.accuracy_ratio - feature_penalty * len(self.move.chosen)

    def warm_start(self, move: Move) -> np.ndarray:
        """Return this step's coefficients as initial values for the model that results from ``move``."""
        slopes = dict(zip(self.move.chosen, self.fit.coefficients[1:]))
        return np.array(
            [self.fit.coefficients[0], *(slopes.get(name, 0.0) for name in move.chosen)]
        )


def _binned_column_name(feature: str, n_bins: int) -> str:
    return f"{feature}_in_{n_bins}"


def _generate_moves(
    selected: Mapping[str, int], features: Sequence[Feature]
) -> Iterator[Move]:
    for name in (feature.name for feature in features):
        if name not in selected:
            yield Move("add", name, {**selected, name: INITIAL_BIN_COUNT})
            continue
        yield Move(
            "remove",
            name,
            {other: n_bins for other, n_bins in selected.items() if other != name},
        )
        yield from (
            Move("rebin", name, {**selected, name: n_bins})
            for n_bins in BIN_COUNT_OPTIONS
            if n_bins != selected[name]
        )


def _evaluate_moves(
    design_matrix: DataFrame, moves: Sequence[Move], fits: Sequence[LogisticFit]
) -> list[float | None]:
    predictions = predict_log_odds(
        design_matrix, "def_ind", [move.columns for move in moves], fits
    )
    accuracy_df = compute_accuracy_ratios(
        predictions.selectExpr("*", f"{round_for_comparison('log_odds')} AS risk"),
        ["model"],
    )
    ratio_by_model = dict(accuracy_df.select("model", "accuracy_ratio").collect())
    return [ratio_by_model.get(model_index) for model_index in range(len(moves))]


def _hill_climb(
    design_matrix: DataFrame, features: Sequence[Feature], base_log_odds: float
) -> list[Step]:
    """Greedily apply the best move until the gain is too small. Each step fits and validates its moves in shared passes."""
    train_df = design_matrix.filter("part = 'training'")
    validation_df = design_matrix.filter("part = 'validation'")
    feature_penalty = max(
        MIN_FEATURE_PENALTY,
        NOISE_GAIN_FACTOR / math.sqrt(1 + validation_df.filter("def_ind = 1").count()),
    )
    steps = [
        Step(Move("start", "", {}), LogisticFit(np.array([base_log_odds]), 0.0), 0.0)
    ]
    while True:
        moves = list(_generate_moves(steps[-1].move.chosen, features))
        warm_starts = [steps[-1].warm_start(move) for move in moves]
        fits = fit_models(
            train_df,
            "def_ind",
            [move.columns for move in moves],
            warm_starts,
            tolerance=CANDIDATE_TOLERANCE,
        )
        accuracy_ratios = [
            ratio or 0.0 for ratio in _evaluate_moves(validation_df, moves, fits)
        ]
        best_step = max(
            map(Step, moves, fits, accuracy_ratios),
            key=lambda step: step.merit(feature_penalty),
        )
        if (
            best_step.merit(feature_penalty)
            < steps[-1].merit(feature_penalty) + MIN_GAIN * feature_penalty
        ):
            return steps[1:]
        steps.append(best_step)


def run_stepwise_selection(
    df: DataFrame, features: Sequence[Feature], recent_from: datetime, seed: int
) -> tuple[DataFrame, Scorecard]:
    """Run stepwise selection and return a DataFrame with one row per step, along with the final scorecard.

    Loans before ``recent_from`` are split by borrower: two thirds to fit bins and coefficients, and one third to
    validate moves. Later loans are held out as an out-of-time test set, which shows how well the gain generalises.
    """
    spark = df.sparkSession
    split_expr = f"""CASE WHEN created_at >= {literal(recent_from)} THEN 'test'
        WHEN pmod({borrower_hash(seed)}, 3) = 0 THEN 'validation' ELSE 'training' END AS part"""
    loans = df.selectExpr("*", split_expr)
    train_df = loans.filter("part = 'training'")
    base_log_odds = compute_base_log_odds(train_df)
    if base_log_odds is None:
        return create_literal_df(spark, [], _STEP_SCHEMA), Scorecard()

    cumulative_counts = materialise(
        cumulative_counts_by_risk(unpivot_features(train_df, features))
    )
    binnings = zip(
        BIN_COUNT_OPTIONS,
        run_concurrently(
            spark,
            lambda n_bins: fit_bins(cumulative_counts, features, n_bins),
            BIN_COUNT_OPTIONS,
        ),
    )
    woe_columns = {
        _binned_column_name(binned.feature.name, n_bins): binned
        for n_bins, binned_features in binnings
        for binned in binned_features
    }
    design_matrix = stage_to_disk(encode(loans, woe_columns, "part", "def_ind"))
    steps = _hill_climb(design_matrix, features, base_log_odds)
    if not steps:
        return create_literal_df(spark, [], _STEP_SCHEMA), Scorecard()

    test_ratios = _evaluate_moves(
        design_matrix.filter("part = 'test'"),
        [step.move for step in steps],
        [step.fit for step in steps],
    )
    rows = [
        (i + 1, *step.move.describe(), step.accuracy_ratio, test_ratios[i])
        for i, step in enumerate(steps)
    ]
    intercept, *slopes = steps[-1].fit.coefficients.tolist()
    scorecard = Scorecard(
        tuple(woe_columns[name] for name in steps[-1].move.columns),
        tuple(slopes),
        intercept,
    )
    return create_literal_df(spark, rows, _STEP_SCHEMA), scorecard
