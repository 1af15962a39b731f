"""Jobs that process balance sheets and income statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.financials import lines
from creditloom.financials.consistency import find_failed_checks
from creditloom.financials.labels import build_label_mapping
from creditloom.financials.panels import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    PANELS,
    Panel,
    pivot_to_periods,
)
from creditloom.financials.point_in_time import with_known_financial_features
from creditloom.financials.ratios import RATIOS, with_financial_features, with_ratios
from creditloom.financials.refresh import FeatureStore
from creditloom.financials.suggestions import suggest_metrics
from creditloom.functions.literals import literal
from creditloom.operators.joins import prefilter_by_keys
from creditloom.operators.lineage import materialise
from creditloom.plans.run import Run, Source
from creditloom.settings import DEFAULT_SETTINGS, Settings


def read_lines(run: Run, panels: Sequence[Panel] = PANELS) -> DataFrame:
    """Read all versions of the statement lines for ``panels``."""
    statements = [panel.statement for panel in panels]
    tables = run.read_all(
        *(lines.STATEMENT_TABLES[statement] for statement in statements)
    )
    return lines.union_statements(dict(zip(statements, tables)))


def read_filing_loans(run: Run) -> DataFrame:
    """Read the loans whose statements are in scope for the run."""
    return lines.select_filing_loans(run.read("loans"), run.settings.cohort.country)


def read_figures(run: Run, panels: Sequence[Panel] = PANELS) -> DataFrame:
    """Read the statement lines and deduplicate them to one figure per borrower, period and metric."""
    return lines.select_borrower_figures(
        read_lines(run, panels), read_filing_loans(run), run.settings.label_rules
    )


def read_periods(run: Run, panels: Sequence[Panel] = PANELS) -> DataFrame:
    """Read the figures and pivot them to one row per borrower and period."""
    return pivot_to_periods(read_figures(run, panels), panels)


def materialise_cohort_versions(run: Run, cohort: DataFrame) -> DataFrame:
    """Materialise the join of lines to the cohort borrowers' loans, for reuse as ``stored`` in the builders below."""
    return lines.materialise_versions(
        read_lines(run), read_filing_loans(run), cohort, run.settings.label_rules
    )


def build_financial_features(
    run: Run, cohort: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add figures and ratios to ``cohort``, using the latest version of each line."""
    filing_loans = prefilter_by_keys(
        read_filing_loans(run), cohort.select("borrower_id")
    )
    figures = lines.select_borrower_figures(
        read_lines(run), filing_loans, run.settings.label_rules, stored
    )
    return with_financial_features(cohort, pivot_to_periods(figures))


def build_known_financial_features(
    run: Run, cohort: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add point-in-time figures and ratios to ``cohort``, as of each loan's decision."""
    return with_known_financial_features(
        cohort,
        read_lines(run),
        read_filing_loans(run),
        run.settings.label_rules,
        stored=stored,
    )


def balance_label_mapping(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the mapped metric and line count for each balance-sheet label."""
    return build_label_mapping(
        read_lines(Run(spark, source), [BALANCE_SHEET]), settings.label_rules
    ).drop("statement")


def income_label_mapping(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the mapped metric and line count for each income-statement label."""
    return build_label_mapping(
        read_lines(Run(spark, source), [INCOME_STATEMENT]), settings.label_rules
    ).drop("statement")


def statement_label_suggestions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest metrics for misspelt and reworded labels, based on the labels that the rules already map."""
    mapping = build_label_mapping(read_lines(Run(spark, source)), settings.label_rules)
    return suggest_metrics(mapping, settings.label_rules)


def statement_latest_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate both statement types to the latest version of each line."""
    return lines.get_latest_versions(read_lines(Run(spark, source)))


def statement_restatements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find figures for the same borrower and period that differ between loan applications."""
    run = Run(spark, source, settings=settings)
    return lines.find_restatements(
        lines.get_latest_versions(read_lines(run)), read_filing_loans(run)
    )


def borrower_statement_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select one figure per borrower, period and metric, with its source loan and label."""
    return read_figures(Run(spark, source, settings=settings))


def balance_sheet_panel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot balance sheets to one row per borrower and period, with the previous period's figures."""
    return read_periods(Run(spark, source, settings=settings), [BALANCE_SHEET])


def income_statement_panel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot income statements to one row per borrower and period, with the previous period's figures."""
    return read_periods(Run(spark, source, settings=settings), [INCOME_STATEMENT])


def financial_ratios(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the 19 financial ratios for every borrower and reporting period."""
    return with_ratios(read_periods(Run(spark, source, settings=settings)))


def financial_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the cohort with the figures and 19 ratios of the last period before each decision.

    The figures are the latest versions, so they include later corrections and restatements. For point-in-time
    values, use ``financial_features_known_at_decision``.
    """
    run = Run(spark, source, output, settings)
    return run.publish("financial_features", build_financial_features(run, run.cohort))


def financial_features_known_at_decision(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each cohort loan's ratios from only the lines entered by decision time, avoiding look-ahead bias."""
    run = Run(spark, source, settings=settings)
    return build_known_financial_features(run, run.cohort).selectExpr(
        "loan_code", "def_ind", "date", *RATIOS
    )


def financial_features_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update the stored financial features for borrowers with new or corrected lines.

    On the first run, the table is bootstrapped from the lines entered before ``settings.refresh_from``.
    After that, any line not yet stored counts as new, regardless of its timestamp. ``date_before`` is the period
    that a loan used in the first version of the table.
    """
    run = Run(spark, source, output, settings)
    tables = (
        run.table(f"refreshed_{name}", "loan_code")
        for name in ("financial_features", "statement_lines")
    )
    store = FeatureStore(
        *tables, run.cohort, read_filing_loans(run), settings.label_rules
    )
    versions = read_lines(run)
    if store.features.version() is None:
        store.build(versions.filter(f"created_time < {literal(settings.refresh_from)}"))
    store.refresh(versions)
    return store.features.read().selectExpr("loan_code", "date_before", "date", *RATIOS)


def statement_consistency_checks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find periods that fail accounting consistency checks, and count the cohort loans that use each."""
    run = Run(spark, source, settings=settings)
    return find_failed_checks(materialise(read_periods(run)), run.cohort)
