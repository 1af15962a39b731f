"""Single entry point for the full batch pipeline, from raw inputs to nine published tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom import __version__
from creditloom.bank.jobs import build_bank_features
from creditloom.bureau.entries import BORROWER_FEED
from creditloom.bureau.jobs import build_bureau_features, build_person_features
from creditloom.cohort.selection import check_one_row_per_loan, sort_cohort
from creditloom.financials.jobs import build_financial_features
from creditloom.grades.jobs import build_grade_features, build_sheet_features
from creditloom.operators.grouping import union_all
from creditloom.operators.lineage import materialise
from creditloom.operators.parallel import run_concurrently
from creditloom.plans.run import Run, Source
from creditloom.screening.accuracy import screen
from creditloom.screening.matrix import FAMILIES, assemble_matrix
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.workbooks.jobs import build_workbook_features, join_bank_features

log = logging.getLogger(__name__)

BASE_TABLE = "development_base"

# A DataFrame, optionally paired with its reject tables keyed by name.
BuildResult = DataFrame | tuple[DataFrame, Mapping[str, DataFrame]]


@dataclass(frozen=True)
class Step:
    """A pipeline step that publishes one table, and its dependencies.

    Attributes:
        name: Name of the output table.
        build: Builds the table from the run and the ``upstream`` tables, passed in that order.
        inputs: Raw input tables that the step reads.
        settings: Names of the settings that the step uses.
        upstream: Published tables that the step reads.
        per_loan: Whether the table must have exactly one row per cohort loan.
    """

    name: str
    build: Callable[..., BuildResult]
    inputs: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    upstream: tuple[str, ...] = (BASE_TABLE,)
    per_loan: bool = True


def _build_step_levels(settings: Settings, from_sheets: bool) -> list[list[Step]]:
    """Return the steps grouped into levels, where each level depends only on earlier levels."""
    families = list(dict.fromkeys(feature.family for feature in settings.features))
    build_grades, grade_input = (
        (build_sheet_features, "grade_sheets")
        if from_sheets
        else (build_grade_features, "grades")
    )

    def build_report(run: Run, cohort: DataFrame, *tables: DataFrame) -> DataFrame:
        return screen(
            materialise(
                assemble_matrix(cohort, dict(zip(families, tables)), settings.features)
            ),
            settings.features,
        )

    return [
        [
            Step(
                BASE_TABLE,
                lambda run: sort_cohort(run.cohort),
                ("loans",),
                ("cohort",),
                upstream=(),
            )
        ],
        [
            Step(
                "bank_features",
                build_bank_features,
                FAMILIES["bank"].inputs,
                ("rates", "on_zero"),
            ),
            Step(
                "workbook_features",
                build_workbook_features,
                FAMILIES["workbook"].inputs,
                ("rates", "on_zero"),
            ),
            Step(
                "financial_features",
                build_financial_features,
                FAMILIES["financial"].inputs,
                ("label_rules",),
            ),
            Step("grade_features", build_grades, (grade_input,), ("grade_scale",)),
            Step(
                "bureau_features",
                build_bureau_features,
                FAMILIES["bureau"].inputs,
                ("on_zero",),
            ),
            Step(
                "bureau_enquiry_features",
                partial(build_person_features, feed=BORROWER_FEED),
                inputs=(BORROWER_FEED.table,),
                settings=("on_zero",),
                upstream=(),
                per_loan=False,
            ),
        ],
        [
            Step(
                "combined_bank_features",
                lambda run, workbooks, statements: join_bank_features(
                    workbooks, statements
                ),
                upstream=("workbook_features", "bank_features"),
            ),
            Step(
                "screening_report",
                build_report,
                settings=("features",),
                upstream=(BASE_TABLE, *(f"{family}_features" for family in families)),
                per_loan=False,
            ),
        ],
    ]


def _publish_if_stale(run: Run, fingerprints: Mapping[str, str], step: Step) -> None:
    """Build and publish the step's table, unless its stamp matches the hash of its current dependencies."""
    dependencies = (
        __version__,
        [fingerprints[name] for name in step.inputs],
        [getattr(run.settings, name) for name in step.settings],
        [run.table(name).version().stamp for name in step.upstream],
    )
    stamp = hashlib.sha256(repr(dependencies).encode()).hexdigest()
    table = run.table(step.name)
    current_version = table.version()
    if current_version is not None and current_version.stamp == stamp:
        log.info("%s is up to date", step.name)
        return

    result = step.build(run, *(run.table(name).read() for name in step.upstream))
    df, rejects = result if isinstance(result, tuple) else (result, {})
    # Write the reject tables first, so that a table is never marked complete without them.
    run_concurrently(
        run.spark, lambda name: run.table(name).replace(rejects[name]), rejects
    )

    def validate(written_df: DataFrame) -> None:
        check_one_row_per_loan(
            written_df,
            written_df if step.name == BASE_TABLE else run.table(BASE_TABLE).read(),
        )

    table.replace(df, stamp, validate if step.per_loan else None)
    log.info("%s is published", step.name)


def _summarise_table(name: str, table: DataFrame) -> DataFrame:
    default_count_expr = (
        "coalesce(sum(def_ind), 0)" if "def_ind" in table.columns else "bigint(NULL)"
    )
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in table.columns)
    return table.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS n_rows",
        f"{default_count_expr} AS n_default",
        f"coalesce(sum({null_count_expr}), 0) AS n_null_cells",
    )


def full_batch_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    from_sheets: bool = False,
) -> DataFrame:
    """Publish the cohort, all feature tables and the screening report, and return a summary row per table.

    All input schemas are validated before anything is written. A rerun with the same ``output`` rebuilds only
    the tables that are incomplete or whose inputs or settings have changed. With ``from_sheets``, grades are
    read directly from the spreadsheets instead of the grade table.
    """
    run = Run(spark, source, output, settings)
    levels = _build_step_levels(settings, from_sheets)
    steps = [step for level in levels for step in level]
    inputs = list(dict.fromkeys(name for step in steps for name in step.inputs))
    # Fingerprint the inputs before reading them, so that a mid-run change causes a rebuild, not a stale table.
    fingerprints = dict(
        zip(
            inputs,
            run_concurrently(spark, partial(run.inputs.fingerprint, spark), inputs),
        )
    )
    run.read_all(*inputs)
    for level in levels:
        run_concurrently(spark, partial(_publish_if_stale, run, fingerprints), level)
    return union_all(
        _summarise_table(step.name, run.table(step.name).read()) for step in steps
    )
