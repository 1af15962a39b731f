"""Read raw input tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.locations import Files, Location
from creditloom.sources.schemas import enforce_schema, get_schema_ddl


@dataclass(frozen=True)
class Inputs:
    """Input table locations. Each defaults to ``<root>/<table>.parquet`` unless overridden in ``locations``."""

    root: str | None = None
    locations: Mapping[str, Location] = field(default_factory=dict)

    def location(self, table: str) -> Location:
        """Resolve the storage location of ``table``."""
        if table in self.locations:
            return self.locations[table]
        if self.root is None:
            raise ValueError(f"no location is given for {table}")
        return Files(f"{self.root.rstrip('/')}/{table}.parquet")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the declared columns of ``table``, raising ``SchemaError`` if any is missing or has the wrong type."""
        return enforce_schema(
            self.location(table).load(spark, get_schema_ddl(table)), table
        )

    def stream(
        self, spark: SparkSession, table: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Like ``read``, but return a streaming DataFrame. ``options`` are passed to the streaming source."""
        return enforce_schema(
            self.location(table).stream(spark, get_schema_ddl(table), options), table
        )

    def fingerprint(self, spark: SparkSession, table: str) -> str:
        """Return a fingerprint for detecting changes to ``table``. For files, only names, sizes and mtimes are read."""
        state_df = self.location(table).state(spark, get_schema_ddl(table))
        # xxhash64 skips nulls, so null flags are needed to detect a value moving to another column.
        hash_args = ", ".join(
            f"`{name}`, isnull(`{name}`)" for name in state_df.columns
        )
        count, digest = state_df.selectExpr(
            "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(28, 0)))"
        ).first()
        return f"{count}:{digest}"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. The data is embedded in the plan, so no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
