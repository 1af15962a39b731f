"""Referential integrity and data quality checks on the source tables, ahead of feature generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.grouping import aggregate, union_all
from creditloom.plans.run import Run, Source

# Maps each table to its (foreign key, parent table, parent key).
FOREIGN_KEYS = {
    "loans": ("borrower_id", "members", "id"),
    "bank_statements": ("loan_code", "loans", "loan_code"),
    "balance_sheet": ("loan_code", "loans", "loan_code"),
    "income_statement": ("loan_code", "loans", "loan_code"),
    "grades": ("loan_code", "loans", "loan_code"),
    "bureau_loan_feed": ("loan_id", "loans", "id"),
    "bureau_borrower_feed": ("borrower_id", "members", "id"),
    "aliases": ("id", "members", "id"),
}


def audit_foreign_key(
    df: DataFrame, key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row summary of duplicate rows, null keys, orphans and the maximum row count per key."""
    # Compare reports by their SHA-256 hash to avoid shuffling the full documents.
    dedup_columns = [
        "unhex(sha2(blob, 256)) AS blob" if name == "blob" else name
        for name in df.columns
    ]
    row_counts = aggregate(df, dedup_columns, "count(*) AS copies")
    key_counts = aggregate(
        row_counts, [f"{key} AS key"], "sum(copies) AS n", "sum(copies - 1) AS repeats"
    )
    parent_keys_df = parents.selectExpr(
        f"{parent_key} AS key", "TRUE AS is_known"
    ).distinct()
    is_orphan = "key IS NOT NULL AND is_known IS NULL"
    return key_counts.join(parent_keys_df, "key", "left").selectExpr(
        "sum(n) AS n_rows",
        "sum(repeats) AS n_repeated",
        "sum(IF(key IS NULL, n, 0)) AS n_null_key",
        f"sum(IF({is_orphan}, n, 0)) AS n_orphan_rows",
        f"count_if({is_orphan}) AS n_orphan_keys",
        "max(IF(key IS NULL, 0, n)) AS max_rows_per_key",
    )


def source_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate rows, null keys, orphans and the maximum row count per key for each source table."""
    run = Run(spark, source)
    run.read_all("members", *FOREIGN_KEYS)
    return union_all(
        audit_foreign_key(
            run.read(table), key, run.read(parent_table), parent_key
        ).selectExpr(f"'{table}' AS source_table", "*")
        for table, (key, parent_table, parent_key) in FOREIGN_KEYS.items()
    ).fillna(0)
