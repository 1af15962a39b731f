"""Versioned output tables with atomic commits.

Each write creates a new Parquet directory under ``<table>/data``, then commits a manifest under ``<table>/versions``
that lists the table's directories. The highest-numbered manifest is the current version. Nothing is overwritten or
deleted, so the previous version stays readable if a job fails at any point. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.operators.grouping import aggregate, union_all
from creditloom.sources.filesystem import FileSystem

# Appends and upserts write only their delta; above this many directories, the newer ones are compacted.
MAX_VERSION_FOLDERS = 8
# A Parquet page is the smallest unit that a key lookup reads.
_SORTED_PAGE_ROWS = 1000

Stamp = str | int | None


@dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version. With ``keys``, rows in later directories supersede earlier rows with that key."""

    number: int
    schema: dict
    folders: list[str]
    keys: list[str]
    stamp: Stamp


class PublishedTable:
    """A versioned table stored under ``path``. Writers can attach a ``stamp`` that identifies a version's inputs.

    If ``sorted_by`` is set, rows are sorted by that column on write so that filters on it benefit from data skipping.
    """

    def __init__(
        self, spark: SparkSession, path: str, sorted_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._sorted_by = sorted_by
        self._files = FileSystem(spark, path)

    def version(self) -> TableVersion | None:
        """Return the current version, or None if nothing has been published."""
        latest_number = self._files.count_numbered(self._version_file)
        return (
            TableVersion(
                **json.loads(self._files.read_text(self._version_file(latest_number)))
            )
            if latest_number
            else None
        )

    def read(self, where: str = "TRUE") -> DataFrame:
        """Read the current version. ``where`` is pushed down to every scan, so it may reference only key columns."""
        version = self._current()
        return self._rows(
            StructType.fromJson(version.schema), version.folders, version.keys, where
        )

    def replace(
        self,
        df: DataFrame,
        stamp: Stamp = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table with ``df`` and return the written rows. ``check`` may raise to abort the commit."""
        previous_version = self.version()
        folders = [self._write(df)]
        written_df = self._rows(df.schema, folders)
        if check is not None:
            check(written_df)
        self._commit(previous_version, df.schema, folders, [], stamp)
        return written_df

    def append(self, df: DataFrame, stamp: Stamp = None) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self.upsert(df, [], stamp)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], stamp: Stamp = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with the same non-null ``keys``, and return the written rows."""
        previous_version = self.version()
        existing_folders = previous_version.folders if previous_version else []
        if len(existing_folders) > 1 and previous_version.keys != list(keys):
            raise ValueError(
                f"{self.path} is keyed by {previous_version.keys}, not {list(keys)}"
            )
        new_folder = self._write(df)
        folders = [*existing_folders, new_folder]
        if len(folders) > MAX_VERSION_FOLDERS:
            folders = self._merge_newer(df.schema, folders, keys)
        self._commit(previous_version, df.schema, folders, list(keys), stamp)
        return self._rows(df.schema, [new_folder])

    def superseded_folders(self) -> list[str]:
        """List data directories the current version does not reference. Delete them only while no job is running."""
        all_folders = {
            f"data/{name}" for name in self._files.names(f"{self.path}/data")
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - set(self._current().folders))
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010}.json"

    def _current(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"nothing is published under {self.path}")
        return version

    def _merge_newer(
        self, schema: StructType, folders: list[str], keys: Sequence[str]
    ) -> list[str]:
        """Compact the newest directories, rewriting an older one only once the newer ones together reach its size."""
        sizes = [self._files.size(f"{self.path}/{folder}") for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(folders) - 2,
        )
        return [
            *folders[:start],
            self._write(self._rows(schema, folders[start:], keys)),
        ]

    def _write(self, df: DataFrame) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        if self._sorted_by:
            # The secondary sort columns let range partitioning split a hot key across partitions.
            sorted_df = df.orderBy(
                self._sorted_by,
                *(name for name, dtype in df.dtypes if dtype != "double"),
            )
            sorted_df.write.option(
                "parquet.page.row.count.limit", _SORTED_PAGE_ROWS
            ).parquet(f"{self.path}/{folder}")
        else:
            df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _commit(
        self,
        previous_version: TableVersion | None,
        schema: StructType,
        folders: list[str],
        keys: list[str],
        stamp: Stamp,
    ) -> None:
        version = TableVersion(
            previous_version.number + 1 if previous_version else 1,
            schema.jsonValue(),
            folders,
            keys,
            stamp,
        )
        self._files.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )

    def _rows(
        self,
        schema: StructType,
        folders: Sequence[str],
        keys: Sequence[str] = (),
        where: str = "TRUE",
    ) -> DataFrame:
        if len(folders) == 1 or not keys:
            return (
                self.spark.read.schema(schema)
                .parquet(*(f"{self.path}/{folder}" for folder in folders))
                .filter(where)
            )
        scans = (self._rows(schema, [folder], where=where) for folder in folders)
        layer_dfs = [
            scan.selectExpr("*", f"{i} AS _layer") for i, scan in enumerate(scans)
        ]
        upserted_keys_df = aggregate(
            union_all(layer_dfs[1:]), keys, "max(_layer) AS _newest"
        )
        current_df = (
            union_all(layer_dfs)
            .join(upserted_keys_df, list(keys), "left")
            .filter("_layer = coalesce(_newest, 0)")
        )
        return current_df.selectExpr(*schema.names)
