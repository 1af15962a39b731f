"""Run streaming queries and apply each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from creditloom.functions.literals import literal
from creditloom.operators.grouping import union_all
from creditloom.operators.joins import salted_join
from creditloom.operators.lineage import materialise
from creditloom.operators.pruning import build_range_predicate
from creditloom.plans.run import Run
from creditloom.sources.filesystem import FileSystem
from creditloom.sources.inputs import create_literal_df
from creditloom.sources.locations import SpreadsheetFiles
from creditloom.sources.schemas import enforce_schema


def _register_new_files(
    run: Run, table: str, files_per_batch: int | None
) -> DataStreamReader:
    """Append the new paths in a table's folders to a manifest, and return a stream reader for the manifest.

    Spark's file source ignores empty and hidden files, so the stream reads this manifest instead.
    """
    manifest_path = f"{run.output}/stream_progress/{table}_arrivals"
    listing_df = run.inputs.location(table).listed(run.spark)
    FileSystem(run.spark, manifest_path).make_folder(manifest_path)
    new_files_df = materialise(
        listing_df.join(
            run.spark.read.schema(listing_df.schema).parquet(manifest_path),
            "path",
            "left_anti",
        )
    )
    if not new_files_df.isEmpty():
        new_files_df.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
            manifest_path, mode="append"
        )
    reader = (
        run.spark.readStream.schema(listing_df.schema)
        .format("parquet")
        .option("path", manifest_path)
    )
    return reader.option("maxFilesPerTrigger", 1) if files_per_batch else reader


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger interval and rate limit for a stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all pending files.
        every: Processing-time trigger interval, such as "5 minutes". If unset, the job processes the
            available data and stops, and the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def open(self, run: Run, table: str) -> DataFrame:
        """Open one of the run's input tables as a stream with its declared schema."""
        reader_options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        if isinstance(run.inputs.location(table), SpreadsheetFiles):
            return enforce_schema(
                SpreadsheetFiles.opened(
                    _register_new_files(run, table, self.files_per_batch).load()
                ),
                table,
            )
        return run.inputs.stream(run.spark, table, reader_options)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Tables record its ``number``, so a replay skips completed writes."""

    run: Run
    rows: DataFrame
    number: int

    def _is_applied(self, name: str) -> bool:
        version = self.run.table(name).version()
        return version is not None and version.stamp >= self.number

    def append(self, name: str, df: DataFrame, sorted_by: str | None = None) -> None:
        """Append ``df`` to the table ``name``, sorted by the column used for ``history`` lookups."""
        self.upsert(name, df, [], sorted_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        """Upsert ``df`` into the table ``name``, replacing the rows that match on ``keys``."""
        if not self._is_applied(name):
            self.run.table(name, sorted_by).upsert(df, keys, stamp=self.number)

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``df`` into the table ``name``; ``combine`` reduces new and existing rows to one per key."""
        if self._is_applied(name):
            return
        table = self.run.table(name)
        combined_df = materialise(combine(df))
        if table.version() is not None:
            existing_df = table.read(build_range_predicate(combined_df, keys[0])).join(
                combined_df, list(keys), "left_semi"
            )
            combined_df = combine(union_all([combined_df, existing_df]))
        self.upsert(name, combined_df, keys, sorted_by=keys[0])

    def history(self, name: str, new_df: DataFrame, key: str) -> DataFrame:
        """Return all rows of the table ``name`` whose ``key`` is in ``new_df``, which must already be written to it."""
        table = self.run.table(name)
        if table.version().number == 1:
            return table.read()
        return salted_join(
            table.read(build_range_predicate(new_df, key)),
            new_df.select(key).distinct(),
            [key],
            "left_semi",
        )


def run_stream(
    run: Run,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    trigger: TriggerOptions,
    files: str | None = None,
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch to maintain the table ``name``, and return that table at the end.

    The checkpoint is stored in the output folder alongside the tables, so a run with the same folder resumes. If
    ``files`` names a folder-based input table, its folders are polled for new files while the query runs.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: process_batch(MicroBatch(run, df, batch_id))
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.start(
        checkpointLocation=f"{run.output}/stream_progress/{name}"
    )
    try:
        if (
            trigger.every
            and files
            and isinstance(run.inputs.location(files), SpreadsheetFiles)
        ):
            interval_sql = f"SELECT greatest(1, unix_seconds(timestamp_seconds(0) + INTERVAL {literal(trigger.every)}))"
            poll_seconds = run.spark.sql(interval_sql).first()[0]
            while not query.awaitTermination(poll_seconds):
                _register_new_files(run, files, trigger.files_per_batch)
        query.awaitTermination()
    finally:
        query.stop()
    if run.table(name).version() is None:
        # No data has arrived yet, so process an empty batch to create the tables with their schemas.
        process_batch(
            MicroBatch(
                run,
                create_literal_df(run.spark, [], stream_df.schema.toDDL()),
                number=-1,
            )
        )
    return run.table(name).read()


def run_aggregate_stream(
    run: Run,
    name: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    rejects: tuple[str, DataFrame],
    trigger: TriggerOptions,
) -> DataFrame:
    """Keep the table ``name`` in sync with ``aggregated_df``, a stateful streaming aggregation by ``keys``.

    ``rejects`` holds the name of a second table and the stream of rows to append to it. Both streams run in one query
    so that they share a checkpoint.
    """
    rejects_name, rejected_df = rejects

    def process_batch(batch: MicroBatch) -> None:
        # Evaluating a batch updates Spark's state store, so it must be evaluated exactly once, even during a replay.
        batch_df = materialise(batch.rows)
        batch.append(
            rejects_name, batch_df.filter("rejected IS NOT NULL").select("rejected.*")
        )
        batch.upsert(
            name, batch_df.filter("changed IS NOT NULL").select("changed.*"), keys
        )

    combined_df = union_all(
        [
            aggregated_df.selectExpr("struct(*) AS changed"),
            rejected_df.selectExpr("struct(*) AS rejected"),
        ]
    )
    return run_stream(run, name, combined_df, process_batch, trigger)
