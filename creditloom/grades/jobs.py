"""Jobs that process agency grades from the grade table or the source spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.grades.scores import compute_default_rates, with_grade_features
from creditloom.grades.store import GRADE_COLUMNS, initialise, merge_sheets
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise
from creditloom.plans.run import Run, Source
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources import spreadsheets


def read_sheets(run: Run) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the run's grade sheets and return their rows and the rejected sheets."""
    first_tabs = spreadsheets.decode(run.read("grade_sheets"), tab=0, whole=False)
    located_tabs = materialise(spreadsheets.locate_columns(first_tabs, GRADE_COLUMNS))
    rejects = {"rejected_grade_sheets": spreadsheets.get_rejected_files(located_tabs)}
    return spreadsheets.extract_table_rows(located_tabs, GRADE_COLUMNS), rejects


def build_grade_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Add grade features from the run's grade table to ``cohort``."""
    return with_grade_features(cohort, run.read("grades"), run.settings.grade_scale)


def build_known_grade_features(run: Run, cohort: DataFrame) -> DataFrame:
    """Add point-in-time grade features to ``cohort``, using only grades entered by each loan's decision time."""
    entries = salted_join(
        run.read("grade_entries"),
        cohort.select("loan_code", "created_at"),
        ["loan_code"],
    )
    return with_grade_features(
        cohort, entries.filter("entered_at <= created_at"), run.settings.grade_scale
    )


def build_sheet_features(
    run: Run, cohort: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return ``cohort`` with grade features read directly from the run's grade sheets, plus the rejected sheets."""
    rows, rejects = read_sheets(run)
    return with_grade_features(cohort, rows, run.settings.grade_scale), rejects


def grade_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    from_sheets: bool = False,
) -> DataFrame:
    """Publish the cohort with three ordinal grade scores and the company's employee count.

    If ``from_sheets`` is set, grades are read directly from the spreadsheets instead of the grade table.
    """
    run = Run(spark, source, output, settings)
    if from_sheets:
        return run.publish("grade_features", *build_sheet_features(run, run.cohort))
    return run.publish("grade_features", build_grade_features(run, run.cohort))


def grade_sheet_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the rows of all grade spreadsheets as one table, matching columns by header."""
    run = Run(spark, source, output)
    rows, rejects = read_sheets(run)
    return run.publish("grade_sheet_rows", rows.drop("modified_at"), rejects)


def grade_sheet_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new grade sheets into the stored grades, keeping the latest entry for each loan.

    The first run initialises the store from the grade table, which is never modified.
    """
    run = Run(spark, source, output)
    store = run.table("stored_grades")
    if store.version() is None:
        initialise(store, run.read("grades"))
    rows, rejects = read_sheets(run)
    run.publish("grade_rows_without_loan", rows.filter("loan_code IS NULL"), rejects)
    merge_sheets(store, rows)
    return store.read().select(*GRADE_COLUMNS, "source_path")


def grade_default_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the default rate per score on the three grade scales, and flag inversions."""
    run = Run(spark, source, settings=settings)
    return compute_default_rates(build_grade_features(run, run.cohort))
