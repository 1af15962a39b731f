"""Validated snapshot of the relational sources, so that downstream jobs all read the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.grouping import union_all
from creditloom.operators.parallel import run_concurrently
from creditloom.plans.run import Run, Source
from creditloom.sources.locations import Published

RELATIONAL_TABLES = (
    "loans",
    "members",
    "bank_statements",
    "balance_sheet",
    "income_statement",
    "bureau_loan_feed",
    "bureau_borrower_feed",
)


class IncompleteSnapshotError(RuntimeError):
    """Raised when a snapshot table's row count differs from that of its source."""


def get_snapshot_locations(output: str) -> dict[str, Published]:
    """Return the ``Inputs`` locations for reading the snapshot published under ``output``."""
    return {
        table: Published(f"{output}/snapshot/{table}") for table in RELATIONAL_TABLES
    }


def _compute_column_counts(table: str, df: DataFrame) -> DataFrame:
    count_structs = ", ".join(
        f"""struct('{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
            {f'count_if(isnan({name}))' if dtype == 'double' else '0L'} AS n_nan)"""
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        f"'{table}' AS source_table", "inline(counts)"
    )


def source_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy the seven relational sources unchanged, and return row, null and NaN counts for each copied column.

    A copy is published only if its row count matches the source.
    """
    run = Run(spark, source, output)
    run.read_all(*RELATIONAL_TABLES)

    def copy_table(table: str) -> DataFrame:
        def check_row_count(written_df: DataFrame) -> None:
            expected = run.read(table).count()
            actual = written_df.count()
            if expected != actual:
                raise IncompleteSnapshotError(
                    f"{table} has {expected} rows, but its copy {actual}"
                )

        return _compute_column_counts(
            table,
            run.table(f"snapshot/{table}").replace(
                run.read(table), check=check_row_count
            ),
        )

    return union_all(run_concurrently(spark, copy_table, RELATIONAL_TABLES))
