"""Aggregate workbook months per borrower and compute six-month features for each loan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creditloom.functions.dates import month_start, calendar_months_between
from creditloom.functions.numbers import OnZero, divide, to_sgd
from creditloom.operators.grouping import aggregate, sum_by_key
from creditloom.operators.joins import join_features, salted_join
from creditloom.operators.lookback import (
    CALENDAR_HALVES,
    average_exprs,
    profile_exprs,
    sum_exprs,
)
from creditloom.workbooks.holders import resolve_aliases
from creditloom.workbooks.layout import AMOUNT_LABELS, COUNT_LABELS

SUM_COLUMNS = (
    *(f"{amount}_sgd" for amount in AMOUNT_LABELS.values()),
    *COUNT_LABELS.values(),
)
SHARE_COLUMNS = {
    f"pct_{channel}_deposit_to_total_credit": f"total_amt_{channel}_deposits_sgd"
    for channel in ("cash", "cheque", "card")
}
DECISION_KEYS = ["borrower_id", "decision_month"]

# Each loan fans out to one row per prior month, so a borrower becomes a hot key with far fewer loans than usual.
LOANS_PER_SALT = 2_000


def merge_partial_sums(months_df: DataFrame) -> DataFrame:
    """Combine partial sums into one row per borrower and date."""
    count_expr = "sum(n_account_months) AS n_account_months"
    return sum_by_key(
        months_df,
        ["borrower_id", "date"],
        {name: name for name in SUM_COLUMNS},
        count_expr,
    )


def with_shares(months_df: DataFrame, on_zero: OnZero = "inf") -> DataFrame:
    """Add cash, cheque and card deposits as shares of total credits."""
    share_exprs = (
        f"{divide(numerator, 'total_amt_credit_txn_sgd', on_zero)} AS {name}"
        for name, numerator in SHARE_COLUMNS.items()
    )
    return months_df.selectExpr("*", *share_exprs)


def sum_by_borrower_month(
    accounts_df: DataFrame, aliases_df: DataFrame, rates: Mapping[str, float]
) -> DataFrame:
    """Sum SGD amounts and counts per borrower and date, over all accounts whose holder resolves to a borrower."""
    measures = {
        f"{amount}_sgd": to_sgd(amount, "currency", rates)
        for amount in AMOUNT_LABELS.values()
    }
    measures |= {count: count for count in COUNT_LABELS.values()}
    per_name_df = sum_by_key(
        accounts_df, ["borrower_name", "date"], measures, "count(*) AS n_account_months"
    )
    return merge_partial_sums(
        per_name_df.join(resolve_aliases(aliases_df), "borrower_name")
    )


def _with_decision_month(cohort: DataFrame) -> DataFrame:
    return cohort.selectExpr("*", f"{month_start('created_at')} AS decision_month")


def _join_prior_months(loans_df: DataFrame, months_df: DataFrame) -> DataFrame:
    """Join each of a borrower's decision months to that borrower's prior months.

    Loans decided in the same month share a window, so the fan-out per borrower is bounded by months, not loans.
    """
    return (
        loans_df.select(*DECISION_KEYS)
        .distinct()
        .join(months_df, "borrower_id")
        .selectExpr(
            "*", f"{calendar_months_between('date', 'decision_month')} AS month_offset"
        )
        .filter("month_offset >= 1")
    )


def build_loan_months(cohort: DataFrame, months_df: DataFrame) -> DataFrame:
    """Return every borrower month before each cohort loan's decision month, with its ``month_offset``."""
    loans_df = _with_decision_month(cohort).select("loan_code", *DECISION_KEYS)
    prior_months_df = _join_prior_months(loans_df, months_df)
    joined_df = salted_join(
        loans_df, prior_months_df, DECISION_KEYS, rows_per_salt=LOANS_PER_SALT
    )
    return joined_df.selectExpr(
        "loan_code", "borrower_id", "date", "month_offset", *SUM_COLUMNS, *SHARE_COLUMNS
    )


def build_feature_exprs(on_zero: OnZero = "inf") -> dict[str, str]:
    """Map the 35 workbook feature names to aggregate expressions over a borrower's months."""
    return {
        **average_exprs("total_no_credit_txn", "total_no_debit_txn"),
        **profile_exprs(
            ["total_amt_credit_txn_sgd", "total_amt_debit_txn_sgd"], on_zero
        ),
        **sum_exprs(
            "total_no_inward_cheque_bounces", "total_no_outward_cheque_bounces"
        ),
        **profile_exprs(
            ["average_eod_balance_sgd", "average_bank_balance_sgd"], on_zero
        ),
        **average_exprs(*SHARE_COLUMNS),
    }


def with_workbook_features(
    cohort: DataFrame, months_df: DataFrame, on_zero: OnZero = "inf"
) -> DataFrame:
    """Add the 35 workbook features to the cohort; they are null for loans with no months in the lookback window."""
    loans_df = _with_decision_month(cohort)
    lookback_df = _join_prior_months(loans_df, months_df).filter(CALENDAR_HALVES.either)
    features_df = aggregate(lookback_df, DECISION_KEYS, **build_feature_exprs(on_zero))
    return join_features(loans_df, features_df, DECISION_KEYS, shared=True).drop(
        "decision_month"
    )
