"""Job execution context: the Spark session, inputs, output directory and settings."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creditloom.cohort.selection import select_cohort
from creditloom.operators.lineage import get_checkpoint_dir, make_unique_path
from creditloom.operators.parallel import run_concurrently
from creditloom.settings import DEFAULT_SETTINGS, Settings
from creditloom.sources.inputs import Inputs
from creditloom.sources.published import PublishedTable

log = logging.getLogger(__name__)

# A directory containing every input as <table>.parquet, or an Inputs object specifying each table's location.
Source = str | os.PathLike | Inputs


class Run:
    """Context for one job run. ``output`` defaults to a new subdirectory of the checkpoint directory."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.inputs = (
            source if isinstance(source, Inputs) else Inputs(os.fspath(source))
        )
        self.settings = settings
        self._output = output
        self._name = make_unique_path("output")
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def output(self) -> str:
        """The directory under which this run publishes its tables."""
        output_dir = os.fspath(
            self._output or f"{get_checkpoint_dir(self.spark)}/{self._name}"
        ).rstrip("/")
        log.info("publishing under %s", output_dir)
        return output_dir

    @cached_property
    def cohort(self) -> DataFrame:
        """The labelled loans selected by the cohort settings."""
        return select_cohort(self.read("loans"), self.settings.cohort)

    def read(self, table_name: str) -> DataFrame:
        """Read an input table and validate its schema. The DataFrame is reused, so files are listed once per run."""
        if table_name not in self._opened:
            self._opened[table_name] = self.inputs.read(self.spark, table_name)
        return self._opened[table_name]

    def read_all(self, *table_names: str) -> list[DataFrame]:
        """Read and validate several input tables concurrently."""
        return run_concurrently(self.spark, self.read, table_names)

    def table(self, name: str, sorted_by: str | None = None) -> PublishedTable:
        """Return a handle to an output table of this run."""
        return PublishedTable(self.spark, f"{self.output}/{name}", sorted_by)

    def publish(
        self,
        name: str,
        df: DataFrame,
        extra_tables: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite table ``name`` and any ``extra_tables`` (keyed by name), and return the main table as written."""
        writes = [
            (self.table(key), value)
            for key, value in {name: df, **(extra_tables or {})}.items()
        ]
        return run_concurrently(
            self.spark, lambda pair: pair[0].replace(pair[1]), writes
        )[0]
