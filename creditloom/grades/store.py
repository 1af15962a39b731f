"""The stored grade table, where the latest spreadsheet entry for a loan replaces all earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from creditloom.operators.grouping import first_per_group
from creditloom.sources.published import PublishedTable
from creditloom.sources.schemas import SCHEMAS

GRADE_COLUMNS = tuple(SCHEMAS["grades"])

# Stored with each merged row so that a late-arriving sheet can't overwrite a newer entry.
PRECEDENCE_COLUMNS = ("modified_at", "source_path", "row_no")


def initialise(store: PublishedTable, grades: DataFrame) -> None:
    """Initialise the store with the distinct rows of ``grades`` that have a loan code."""
    rows = grades.filter("loan_code IS NOT NULL").distinct()
    null_precedence = [
        "CAST(NULL AS timestamp_ntz) AS modified_at",
        "string(NULL) AS source_path",
        "int(NULL) AS row_no",
    ]
    store.replace(rows.selectExpr(*GRADE_COLUMNS, *null_precedence))


def merge_sheets(store: PublishedTable, sheet_rows: DataFrame) -> None:
    """Upsert spreadsheet rows into the store. The merge is idempotent and independent of order and batching."""
    incoming = sheet_rows.filter("loan_code IS NOT NULL").withColumnRenamed(
        "path", "source_path"
    )
    latest = first_per_group(
        incoming, ["loan_code"], [desc(name) for name in PRECEDENCE_COLUMNS]
    )
    precedence = f"struct({', '.join(PRECEDENCE_COLUMNS)})"
    existing = (
        store.read()
        .filter("source_path IS NOT NULL")
        .selectExpr("loan_code", f"{precedence} AS held")
    )
    updates = latest.join(existing, "loan_code", "left").filter(
        f"held IS NULL OR {precedence} > held"
    )
    store.upsert(updates.selectExpr(*GRADE_COLUMNS, *PRECEDENCE_COLUMNS), ["loan_code"])
