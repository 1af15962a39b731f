"""Accounting consistency checks. A failure suggests a data entry error or an incorrectly mapped label."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions.dates import to_day
from creditloom.operators.grouping import aggregate
from creditloom.operators.joins import asof_join, join_features

# Figures are reported in whole units, so rounding alone can cause a difference of this size.
TOLERANCE = 1


class ConsistencyCheck(NamedTuple):
    """A check that ``reported`` equals the first of ``terms`` minus the rest, or is at most that if ``is_limit``."""

    reported: str
    terms: tuple[str, ...]
    is_limit: bool = False


CONSISTENCY_CHECKS = {
    "net_worth": ConsistencyCheck(
        "total_net_worth", ("total_assets", "total_liabilities")
    ),
    "gross_profit": ConsistencyCheck("gross_profit", ("revenue", "cost_of_sales")),
    "interest": ConsistencyCheck("interest_expenses", ("ebit", "ebt")),
    "current_assets": ConsistencyCheck(
        "current_assets", ("total_assets",), is_limit=True
    ),
    "current_liabilities": ConsistencyCheck(
        "current_liabilities", ("total_liabilities",), is_limit=True
    ),
}


def _build_check_struct(name: str, check: ConsistencyCheck) -> str:
    all_finite = " AND ".join(
        f"abs({metric}) < double('inf')" for metric in (check.reported, *check.terms)
    )
    return f"""struct('{name}' AS check_name, {check.reported} AS reported,
        {' - '.join(check.terms)} AS expected, {check.is_limit} AS is_limit, {all_finite} AS is_checked)"""


def find_failed_checks(periods: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return one row per borrower, period and failed check, with the number of cohort loans that use the period.

    A check is skipped if any of its inputs is missing or infinite.
    """
    check_structs = ", ".join(
        _build_check_struct(*item) for item in CONSISTENCY_CHECKS.items()
    )
    failures = (
        periods.selectExpr("borrower_id", "date", f"inline(array({check_structs}))")
        .selectExpr("*", "reported - expected AS difference")
        .filter(
            f"is_checked AND IF(is_limit, difference, abs(difference)) > {TOLERANCE}"
        )
        .drop("is_limit", "is_checked")
    )
    period_keys = ["borrower_id", "date"]
    daily_counts = aggregate(
        cohort, ["borrower_id", f"{to_day('created_at')} AS day"], n_loans="count(*)"
    )
    matched = asof_join(
        daily_counts, periods.select(*period_keys), "borrower_id", "day", "date"
    )
    return join_features(
        failures,
        aggregate(matched, period_keys, n_cohort_loans="sum(n_loans)"),
        period_keys,
    ).fillna({"n_cohort_loans": 0})
