"""Data quality checks for workbooks: duplicate detection and reconciliation against bank statements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditloom.functions.dates import month_start
from creditloom.functions.literals import case_when, literal
from creditloom.operators.grouping import aggregate, union_all
from creditloom.operators.lookback import CALENDAR_HALVES

# Relative tolerance: two amounts agree if they differ by at most this fraction of the larger one.
AGREEMENT_TOLERANCE = 0.01


def find_duplicate_months(accounts_df: DataFrame) -> DataFrame:
    """Return each account's calendar months that are reported by more than one file."""
    month_keys = ["bank_name", "account_number", "month_start"]
    per_file_df = aggregate(
        accounts_df.selectExpr("*", f"{month_start('date')} AS month_start").dropna(
            subset=month_keys
        ),
        [*month_keys, "path", "modified_at", "credit_officer"],
        "min(total_amt_credit_txn) AS min_credit",
        "max(total_amt_credit_txn) AS max_credit",
    )
    return aggregate(
        per_file_df,
        month_keys,
        "count(*) AS n_files",
        "count(DISTINCT credit_officer) AS n_officers",
        "min(min_credit) AS min_credit",
        "max(max_credit) AS max_credit",
        "max(struct(modified_at, path)).path AS latest_path",
    ).filter("n_files > 1")


def reconcile(
    statements_df: DataFrame,
    workbooks_df: DataFrame,
    tolerance: float = AGREEMENT_TOLERANCE,
) -> DataFrame:
    """Compare statement deposits with workbook credits per loan and lookback month; both inputs need ``month_offset``."""
    month_keys = ["loan_code", "month_offset"]
    combined_df = union_all(
        [
            statements_df.select(*month_keys, "deposit_sgd"),
            workbooks_df.select(*month_keys, "total_amt_credit_txn_sgd"),
        ]
    )
    max_amount_expr = "greatest(abs(statement_deposit), abs(workbook_credit))"
    outcome_expr = case_when(
        [
            ("workbook_credit IS NULL", "'statement_only'"),
            ("statement_deposit IS NULL", "'workbook_only'"),
            (
                f"abs(statement_deposit - workbook_credit) <= {literal(tolerance)} * {max_amount_expr}",
                "'agree'",
            ),
        ],
        "'differ'",
    )
    return aggregate(
        combined_df.filter(CALENDAR_HALVES.either),
        month_keys,
        "sum(deposit_sgd) AS statement_deposit",
        "sum(total_amt_credit_txn_sgd) AS workbook_credit",
    ).selectExpr("*", f"{outcome_expr} AS outcome")
