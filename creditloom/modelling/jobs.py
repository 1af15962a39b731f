"""Jobs that fit, validate and apply credit default models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from creditloom.cohort.selection import select_cohort
from creditloom.financials.jobs import read_periods
from creditloom.financials.ratios import with_ratios
from creditloom.functions.literals import literal
from creditloom.functions.numbers import round_for_comparison
from creditloom.modelling import stepwise
from creditloom.modelling.challenger import cross_validate
from creditloom.modelling.cutoffs import build_cutoff_strategy
from creditloom.modelling.peers import assign_peer_groups
from creditloom.modelling.scorecard import Scorecard
from creditloom.operators.grouping import union_all
from creditloom.operators.lineage import materialise
from creditloom.plans.run import Run, Source
from creditloom.screening.accuracy import compute_accuracy_ratios
from creditloom.screening.matrix import build_matrix, build_cohort_matrix
from creditloom.screening.redundancy import shortlist_features
from creditloom.settings import DEFAULT_SETTINGS, Settings

RUNNING_STATUSES = ("ACTIVE",)

# The full feature set is highly collinear, so it needs stronger regularisation than the shortlist.
FULL_MODEL_PENALTY = 10.0


def _develop_scorecard(run: Run, matrix: DataFrame) -> DataFrame:
    """Fit a scorecard on the shortlisted features of a materialised ``matrix`` and publish it."""
    decisions = dict(
        shortlist_features(matrix, run.settings.features)
        .select("feature", "decision")
        .collect()
    )
    selected_features = [
        feature
        for feature in run.settings.features
        if decisions[feature.name] == "selected"
    ]
    return run.publish(
        "scorecard", Scorecard.fit(matrix, selected_features).to_table(run.spark)
    )


def _compute_validation_metrics(predictions: DataFrame, group_col: str) -> DataFrame:
    return compute_accuracy_ratios(
        predictions.selectExpr(
            "*", f"{round_for_comparison('default_probability')} AS risk"
        ),
        [group_col],
    )


def scorecard_points(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a scorecard on the shortlisted features and return the additive points for each bin.

    A score of 600 corresponds to repaid-to-defaulted odds of 50:1, and every 20 points double the odds. The
    published ``scorecard`` includes the bin boundaries, so scoring needs no training data.
    """
    run = Run(spark, source, output, settings)
    scorecard_df = _develop_scorecard(run, build_cohort_matrix(run))
    return scorecard_df.select(
        "feature", "bin_no", "woe", "slope", "intercept", "points"
    )


def active_loan_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish a score and default probability for every active loan.

    Uses the ``scorecard`` saved in the output folder, fitting one first if none exists. Training and
    scoring share the same feature engineering code.
    """
    run = Run(spark, source, output, settings)
    active_rule = replace(
        settings.cohort, statuses=RUNNING_STATUSES, start=None, cutoff=None
    )
    active_loans = select_cohort(run.read("loans"), active_rule)
    scorecard_table = run.table("scorecard")
    if scorecard_table.version() is None:
        # Build features for the training cohort and the active loans in one pass over the source data.
        loans = union_all(
            [run.cohort, active_loans.selectExpr("*", "TRUE AS is_running")]
        )
        combined_matrix = materialise(
            build_matrix(run, loans, settings.features, "is_running")
        )
        scorecard = Scorecard.from_table(
            _develop_scorecard(run, combined_matrix.filter("is_running IS NULL"))
        )
        matrix = combined_matrix.filter("is_running")
    else:
        scorecard = Scorecard.from_table(scorecard_table.read())
        matrix = build_matrix(
            run, active_loans, [binned.feature for binned in scorecard.features]
        )
    return run.publish("active_loan_scores", scorecard.score(matrix, "loan_code"))


def score_cutoff_strategy(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the cohort's approval rate and the default rate of approved loans at each score cutoff.

    Like ``active_loan_scoring``, uses the ``scorecard`` saved in the output folder or fits one if none exists.
    """
    run = Run(spark, source, output, settings)
    scorecard_table = run.table("scorecard")
    if scorecard_table.version() is None:
        matrix = materialise(build_matrix(run, run.cohort, settings.features, "amount"))
        scorecard = Scorecard.from_table(_develop_scorecard(run, matrix))
    else:
        scorecard = Scorecard.from_table(scorecard_table.read())
        matrix = build_matrix(
            run, run.cohort, [binned.feature for binned in scorecard.features], "amount"
        )
    return run.publish(
        "score_cutoff_strategy",
        build_cutoff_strategy(
            materialise(scorecard.score(matrix, "def_ind", "amount"))
        ),
    )


def logistic_default_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a logistic regression on earlier loans and test it out of time on the latest period.

    Bins and coefficients are fitted on the training split only and published together, along with every
    loan's default probability and the accuracy ratio of both splits.
    """
    run = Run(spark, source, output, settings)
    split_expr = (
        f"IF(created_at < {literal(settings.recent_from)}, 'train', 'test') AS split"
    )
    loans = build_cohort_matrix(run).selectExpr("*", split_expr)
    model = Scorecard.fit(
        loans.filter("split = 'train'"), settings.features, FULL_MODEL_PENALTY
    )
    scored_df = model.score(loans, "loan_code", "split", "def_ind").drop(
        "n_missing", "score"
    )
    predictions = run.publish(
        "logistic_model_predictions",
        scored_df,
        {"logistic_model": model.to_table(spark)},
    )
    run.publish(
        "logistic_model_validation", _compute_validation_metrics(predictions, "split")
    )
    return predictions


def challenger_default_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross-validate a random forest on three folds grouped by borrower, and publish each fold's accuracy ratio."""
    run = Run(spark, source, output, settings)
    out_of_fold_df = cross_validate(
        build_cohort_matrix(run), settings.features, settings.seed
    )
    predictions = run.publish("challenger_model_predictions", out_of_fold_df)
    run.publish(
        "challenger_model_validation", _compute_validation_metrics(predictions, "fold")
    )
    return predictions


def stepwise_feature_selection(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add, re-bin and remove features while the scorecard's validation accuracy ratio improves.

    Publishes the selection steps, the last of which lists the selected features, and the resulting scorecard.
    """
    run = Run(spark, source, output, settings)
    steps_df, scorecard = stepwise.run_stepwise_selection(
        build_cohort_matrix(run), settings.features, settings.recent_from, settings.seed
    )
    return run.publish(
        "stepwise_feature_selection",
        steps_df,
        {"stepwise_scorecard": scorecard.to_table(spark)},
    )


def borrower_peer_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster borrowers into eight peer groups by their latest liquidity, leverage and profitability."""
    return assign_peer_groups(
        with_ratios(read_periods(Run(spark, source, settings=settings))), settings.seed
    )
