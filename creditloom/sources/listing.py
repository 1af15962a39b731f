"""Distributed file listing and reading.

Spark's built-in file sources skip empty files and names that start with "." or "_". Workbooks can have such names,
and empty ones must be reported, so this module uses Arrow file systems instead. It supports local or mounted paths
and hdfs, s3, gs and abfs URIs. Neither the listing nor the file contents pass through the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.operators.lineage import materialise
from creditloom.sources.filesystem import FileSystem

_ENTRY_SCHEMA = "place int, address string, inside string, is_folder boolean, size bigint, modified_micros bigint"
_BYTES_PER_BATCH, _FILES_PER_BATCH = 16 << 20, 256


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Fully qualify ``path`` for use on executors. A path without a scheme resolves to the default file system."""
    path = os.fspath(path)
    return FileSystem(spark, path).qualified(path).removeprefix("file:")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def exists(spark: SparkSession, path: str | os.PathLike) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, fs_path = _resolve_filesystem(qualify_path(spark, path))
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def _expand_folders(
    schema: pa.Schema, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each directory into its entries. Paths that turn out to be files are kept; missing paths are dropped."""
    for batch in batches:
        yield batch.filter(~batch["is_folder"].to_numpy(False)).cast(schema)
        for directory in batch.filter(batch["is_folder"]).to_pylist():
            filesystem, root = _resolve_filesystem(directory["address"])
            path_info = filesystem.get_file_info(root + directory["inside"])
            selector = fs.FileSelector(
                path_info.path, allow_not_found=True, recursive=recursive
            )
            entries = [
                directory
                | {
                    "inside": entry.path.removeprefix(root),
                    "is_folder": not entry.is_file,
                    "size": entry.size,
                }
                | {"modified_micros": (entry.mtime_ns or 0) // 1000}
                for entry in (
                    [path_info]
                    if path_info.is_file
                    else filesystem.get_file_info(selector)
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)


def list_files(
    spark: SparkSession, paths: Sequence[str | os.PathLike], recursive: bool
) -> DataFrame:
    """Return one row per file at or under ``paths``, materialised so that all consumers see the same listing.

    ``place`` is the index into ``paths``, ``address`` is that path fully qualified, and ``inside`` is the file's
    relative path with a leading slash. Subdirectories are listed only if ``recursive``, each within a task.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    indexed_paths = posexplode(
        lit([qualify_path(spark, path) for path in paths]).cast("array<string>")
    )
    entries_df = (
        spark.range(1, numPartitions=1)
        .select(indexed_paths)
        .selectExpr("*", "''", "TRUE", "0L", "0L")
    )
    entries_df = entries_df.toDF(*schema.names)
    for recurse in (False, True) if recursive else (False,):
        entries_df = _repartition_entries(entries_df).mapInArrow(
            partial(_expand_folders, to_arrow_schema(schema), recurse), schema
        )
    return materialise(entries_df.where("NOT is_folder").drop("is_folder"))


def _repartition_entries(entries_df: DataFrame) -> DataFrame:
    # Use an explicit partition count so AQE does not coalesce: a listing's size does not reflect its I/O cost.
    num_partitions = int(
        entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return entries_df.repartition(num_partitions, "address", "inside")


def with_contents(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column, read only if a job uses it. Files deleted since the listing get empty content."""

    def read_contents(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fs_cache = {}
        for base_uris, relative_paths in batches:
            contents = []
            for base_uri, relative_path in zip(
                base_uris.to_pylist(), relative_paths.to_pylist()
            ):
                filesystem, root = fs_cache[base_uri] = fs_cache.get(
                    base_uri
                ) or _resolve_filesystem(base_uri)
                try:
                    with filesystem.open_input_file(root + relative_path) as input_file:
                        contents.append(input_file.read())
                except FileNotFoundError:
                    contents.append(b"")
                if (
                    sum(map(len, contents)) > _BYTES_PER_BATCH
                    or len(contents) == _FILES_PER_BATCH
                ):
                    yield pa.array(contents, pa.binary())
                    contents = []
            yield pa.array(contents, pa.binary())

    content_udf = arrow_udf(read_contents, "binary").asNondeterministic()
    return _repartition_entries(files_df).withColumn(
        "content", content_udf("address", "inside")
    )
