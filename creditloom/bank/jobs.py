"""Jobs that process the bank statements table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.bank import statements
from creditloom.bank.features import (
    KEY_FEATURES,
    compute_bank_features,
    compute_rolling_features,
    with_bank_features,
)
from creditloom.operators.joins import join_features
from creditloom.plans.run import Run, Source
from creditloom.settings import DEFAULT_SETTINGS, Settings


def read_observations(run: Run) -> DataFrame:
    """Read the bank statements and aggregate them by loan code and date."""
    return statements.observations(run.read("bank_statements"), run.settings.rates)


def build_bank_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Add the bank statement features to ``cohort``."""
    prefiltered_df = statements.prefilter_to_lookback_range(
        run.read("bank_statements"), cohort
    )
    return with_bank_features(
        cohort,
        statements.observations(prefiltered_df, run.settings.rates),
        run.settings.on_zero,
    )


def build_known_bank_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Add point-in-time bank features to ``cohort``, using only statements entered by each loan's decision time."""
    prefiltered_df = statements.prefilter_to_lookback_range(
        run.read("bank_statements"), cohort
    )
    point_in_time_df = statements.filter_entered_by_decision(
        prefiltered_df, run.read("bank_documents"), cohort
    )
    return with_bank_features(
        cohort,
        statements.observations(point_in_time_df, run.settings.rates),
        run.settings.on_zero,
    )


def bank_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the cohort with 21 cash-flow features from the six months before each decision.

    Each statement date is one observation, summed over the loan's accounts. The decision month is excluded
    because it is incomplete.
    """
    run = Run(spark, source, output, settings)
    return run.publish("bank_features", build_bank_features(run, run.cohort))


def bank_features_monthly(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the nine key bank features from deduplicated statements aggregated by calendar month.

    Banks have different month-end dates, so aggregating by date would halve the averages of a loan with two banks.
    """
    run = Run(spark, source, settings=settings)
    monthly_df = statements.monthly_observations(
        run.read("bank_statements"), settings.rates
    )
    return join_features(
        run.cohort,
        compute_bank_features(run.cohort, monthly_df, settings.on_zero),
        ["loan_code"],
    ).selectExpr(
        "loan_code", "def_ind", "coalesce(n_observations, 0) AS n_months", *KEY_FEATURES
    )


def bank_rolling_features(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the nine key bank features by month to show how they change over time."""
    return compute_rolling_features(
        read_observations(Run(spark, source, settings=settings)), settings.on_zero
    )


def bank_statements_enriched(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich statements with loan, company and SGD amounts, excluding those dated after the loan decision."""
    tables = Run(spark, source).read_all("bank_statements", "loans", "members")
    return statements.enrich_statements(*tables, settings.rates)


def bank_statement_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each loan's accounts by statement date and label each date with its lookback period."""
    run = Run(spark, source, settings=settings)
    return statements.with_lookback_window(read_observations(run), run.read("loans"))


def bank_statement_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report missing months and months with multiple statement dates in each cohort loan's six-month window."""
    run = Run(spark, source, settings=settings)
    return statements.compute_statement_coverage(run.cohort, read_observations(run))


def approx_bank_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate yearly percentiles of statement amounts in one pass, for use in setting outlier thresholds."""
    return statements.compute_amount_percentiles(
        Run(spark, source).read("bank_statements"), settings.rates
    )
