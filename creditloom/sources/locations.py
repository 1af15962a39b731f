"""Input source types: data files, spreadsheet directories, and published, catalog or JDBC tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from creditloom.functions.literals import literal
from creditloom.operators.grouping import first_per_group
from creditloom.sources import listing
from creditloom.sources.filesystem import FileSystem, escape_glob
from creditloom.sources.published import PublishedTable

# Text formats have no embedded schema, so they are read with the declared one and fail fast on malformed rows.
_TEXT_OPTIONS = {
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
    "json": {"mode": "FAILFAST"},
}


class Location(ABC):
    """Base class for the storage location of an input table."""

    @abstractmethod
    def load(self, spark: SparkSession, schema: str) -> DataFrame:
        """Load the table as stored. The declared ``schema`` is used for formats without an embedded one."""

    def stream(
        self, spark: SparkSession, schema: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Read the table as a stream of appended rows."""
        raise ValueError(f"{type(self).__name__} can't be read as a stream")

    def state(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return the rows used to fingerprint the table; they change whenever the table does."""
        return self.load(spark, schema)


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True)


@dataclass(frozen=True)
class Files(Location):
    """A file or directory of files in Parquet, ORC, CSV or JSON format."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return {**_TEXT_OPTIONS.get(self.format, {}), **self.options}

    def load(self, spark: SparkSession, schema: str) -> DataFrame:
        read_schema = schema if self.format in _TEXT_OPTIONS else None
        return spark.read.load(self.path, self.format, read_schema, **self._options())

    def stream(
        self, spark: SparkSession, schema: str, options: Mapping[str, str]
    ) -> DataFrame:
        path = self.path
        if FileSystem(spark, path).is_file(path):
            # The file stream source requires a directory or glob, so turn a single file into a glob matching only it.
            directory, separator, filename = escape_glob(path).rpartition("/")
            path = f"{directory}{separator}{{{filename}}}"
        source_schema = self.load(spark, schema).schema
        return spark.readStream.load(
            path, self.format, source_schema, **{**options, **self._options()}
        )

    def state(self, spark: SparkSession, schema: str) -> DataFrame:
        return _read_binary_files(spark, self.path).drop("content")


class SpreadsheetFiles(Location):
    """Base class for spreadsheet directories, read as one row per file regardless of file name or size."""

    @abstractmethod
    def listed(self, spark: SparkSession) -> DataFrame:
        """Return the output of ``listing.list_files`` with a ``path`` column and, if specified, an ``owner`` column."""

    @staticmethod
    def opened(listing_df: DataFrame) -> DataFrame:
        """Add the ``content`` and ``modified_at`` columns to a file listing."""
        modified_at = (
            "CAST(timestamp_micros(modified_micros) AS timestamp_ntz) AS modified_at"
        )
        return listing.with_contents(listing_df).selectExpr("*", modified_at)

    def load(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.opened(self.listed(spark))

    def state(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.listed(spark)


@dataclass(frozen=True)
class Folders(SpreadsheetFiles):
    """Files laid out as ``<path>/<owner>/<name>``. Files at any other depth are listed but not eligible."""

    path: str

    def listed(self, spark: SparkSession) -> DataFrame:
        if not listing.exists(spark, self.path):
            raise FileNotFoundError(f"there is no folder {self.path}")
        return listing.list_files(spark, [self.path], recursive=True).selectExpr(
            "*", "substring(inside, 2) AS path"
        )


@dataclass(frozen=True)
class OwnedFolders(SpreadsheetFiles):
    """Directories or single files, given in ``places`` as ``(path, owner)`` pairs. No common parent is required.

    Listing is non-recursive and skips missing paths. A file matched by several entries is assigned to the first.
    """

    places: Sequence[tuple[str, str]]

    def listed(self, spark: SparkSession) -> DataFrame:
        files_df = listing.list_files(
            spark, [path for path, _ in self.places], recursive=False
        )
        owners_expr = f"array({', '.join(literal(owner) for _, owner in self.places)})"
        with_owner_df = files_df.selectExpr(
            "*",
            "concat(address, inside) AS path",
            f"string({owners_expr}[place]) AS owner",
        )
        return first_per_group(with_owner_df, ["path"], [asc("place")])


@dataclass(frozen=True)
class Published(Location):
    """The current version of a table published by another job, such as a snapshot or the typed grades."""

    path: str

    def load(self, spark: SparkSession, schema: str) -> DataFrame:
        return PublishedTable(spark, self.path).read()

    def state(self, spark: SparkSession, schema: str) -> DataFrame:
        return _read_binary_files(spark, f"{self.path}/versions").drop("content")


@dataclass(frozen=True)
class CatalogTable(Location):
    """A table or view in the session's catalog."""

    name: str

    def load(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.table(self.name)

    def stream(
        self, spark: SparkSession, schema: str, options: Mapping[str, str]
    ) -> DataFrame:
        return spark.readStream.options(**options).table(self.name)


@dataclass(frozen=True)
class DatabaseTable(Location):
    """A table, or a parenthesised subquery with an alias, read from a JDBC ``url``.

    If ``split_by`` names a numeric or date partition column, the read uses ``connections`` parallel connections.
    The partition bounds are queried from the database; rows with a null partition column are still included.
    """

    url: str = field(repr=False)
    table: str
    split_by: str | None = None
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _read(
        self, spark: SparkSession, table: str, **partition_options: object
    ) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **partition_options,
            **self.options,
        }
        return spark.read.load(format="jdbc", url=self.url, dbtable=table, **options)

    def load(self, spark: SparkSession, schema: str) -> DataFrame:
        if self.split_by is None:
            return self._read(spark, self.table)
        bounds_expr = f"min({self.split_by}) AS lowest, max({self.split_by}) AS highest"
        lower_bound, upper_bound = self._read(
            spark, f"(SELECT {bounds_expr} FROM {self.table}) extremes"
        ).first()
        if lower_bound is None:
            return self._read(spark, self.table)
        return self._read(
            spark,
            self.table,
            partitionColumn=self.split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )
