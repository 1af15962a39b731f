"""Jobs that read only the loans table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.cohort.selection import compute_default_rates, sort_cohort
from creditloom.plans.run import Run, Source
from creditloom.settings import DEFAULT_SETTINGS, Settings


def development_base(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the closed business loans with their default label.

    This cohort is the spine of every feature table: ``created_at`` is the decision timestamp and
    ``def_ind`` is the target variable.
    """
    run = Run(spark, source, output, settings)
    return run.publish("development_base", sort_cohort(run.cohort))


def cohort_default_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report loan counts, amounts and default rates per vintage and product, with subtotals."""
    return compute_default_rates(Run(spark, source, settings=settings).cohort)
