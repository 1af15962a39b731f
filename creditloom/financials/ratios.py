"""Liquidity, leverage, coverage, margin, return, growth and turnover ratios."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.dates import to_day
from creditloom.functions.numbers import divide, nan_to_null, zero_if_missing
from creditloom.operators.joins import asof_join, join_features

# Return null on division by zero: unlike a trend, a ratio with a zero denominator carries no signal.
_safe_divide = partial(divide, on_zero="null")

NET_WORTH = "total_assets - total_liabilities"
INTEREST = "ebit - ebt"
EBITDA = f"ebit + {zero_if_missing('depreciation_and_or_amortisation')}"

RATIOS = {
    "current_ratio": _safe_divide("current_assets", "current_liabilities"),
    "quick_ratio": _safe_divide(
        f"current_assets - {zero_if_missing('inventory')}", "current_liabilities"
    ),
    "cash_ratio": _safe_divide("cash_and_cash_equivalent", "current_liabilities"),
    "debt_ratio": _safe_divide("total_liabilities", "total_assets"),
    "debt_to_equity_ratio": _safe_divide("total_liabilities", NET_WORTH),
    "total_net_worth": nan_to_null(NET_WORTH),
    "interest_coverage_ratio_ebitda": _safe_divide(EBITDA, INTEREST),
    "interest_coverage_ratio_ebit": _safe_divide("ebit", INTEREST),
    "interest_coverage_ratio_op": _safe_divide("operating_profit", INTEREST),
    "net_profit_margin": _safe_divide("net_profit_or_loss", "revenue"),
    "gross_margin": _safe_divide("gross_profit", "revenue"),
    "ebitda_margin": _safe_divide(EBITDA, "revenue"),
    "ebit_margin": _safe_divide("ebit", "revenue"),
    "return_on_assets": _safe_divide("net_profit_or_loss", "total_assets"),
    "return_on_equity": _safe_divide("net_profit_or_loss", NET_WORTH),
    "sales_growth": f"{_safe_divide('revenue', 'revenue_previous')} - 1",
    "profit_growth": f"{_safe_divide('net_profit_or_loss', 'net_profit_or_loss_previous')} - 1",
    "inventory_turnover": _safe_divide(
        "cost_of_sales", "(inventory + inventory_previous) / 2"
    ),
    "receivables_turnover": _safe_divide(
        "revenue", "(trade_receivables + trade_receivables_previous) / 2"
    ),
}


def with_ratios(periods: DataFrame) -> DataFrame:
    """Add the 19 ratios. The computed net worth overwrites the figure that the borrower reported."""
    return periods.withColumns(
        {name: expr(formula) for name, formula in RATIOS.items()}
    )


def with_financial_features(
    cohort: DataFrame, periods: DataFrame, drop_future_only: bool = False
) -> DataFrame:
    """As-of join each cohort loan to its borrower's latest period up to the loan date, and add the ratios.

    All loans are kept by default. ``drop_future_only`` drops those whose borrower reports only later periods.
    """
    features = with_ratios(
        asof_join(cohort, periods, "borrower_id", to_day("created_at"), "date")
    )
    if not drop_future_only:
        return features
    reporting_borrowers = periods.selectExpr(
        "borrower_id", "TRUE AS reports"
    ).distinct()
    flagged = join_features(features, reporting_borrowers, ["borrower_id"], shared=True)
    return flagged.filter("date IS NOT NULL OR reports IS NULL").drop("reports")
