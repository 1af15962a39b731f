"""Pivot financial figures to one row per borrower and reporting period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.literals import literal
from creditloom.operators.grouping import aggregate, build_pivot_exprs


@dataclass(frozen=True)
class Panel:
    """The output columns for one statement type. Metrics in ``compared`` also get a lagged ``_previous`` column."""

    statement: str
    recency: str
    metrics: tuple[str, ...]
    compared: tuple[str, ...]

    @property
    def owns_row(self) -> str:
        """The SQL predicate that matches rows of this statement type."""
        return f"statement = {literal(self.statement)}"


BALANCE_SHEET = Panel(
    statement="balance",
    recency="recency_order_balance_sheet",
    metrics=(
        "current_assets",
        "current_liabilities",
        "trade_receivables",
        "trade_payables",
        "inventory",
        "total_liabilities",
        "total_assets",
        "total_net_worth",
        "property_plant_equipment",
        "cash_and_cash_equivalent",
        "retained_earnings",
        "share_capital",
    ),
    compared=("inventory", "trade_receivables", "trade_payables"),
)
INCOME_STATEMENT = Panel(
    statement="income",
    recency="recency_order_income_statement",
    metrics=(
        "revenue",
        "ebit",
        "ebt",
        "operating_profit",
        "cost_of_sales",
        "depreciation_and_or_amortisation",
        "gross_profit",
        "interest_and_taxes",
        "interest_expenses",
        "net_profit_or_loss",
        "taxes",
    ),
    compared=("revenue", "net_profit_or_loss"),
)
PANELS = (BALANCE_SHEET, INCOME_STATEMENT)


def pivot_to_periods(figures: DataFrame, panels: Sequence[Panel] = PANELS) -> DataFrame:
    """Pivot the non-null figures of ``panels`` to one row per borrower and date. A missing statement's columns are null.

    The recency rank starts at 0 for the latest period. Both it and the ``_previous`` columns consider only periods
    reported by the same statement type, regardless of gaps. The pivot and the windows of all panels share one
    shuffle, and skew is limited because a borrower's row count is bounded by the number of calendar dates.
    """
    agg_exprs, select_exprs = [], []
    window_spec = "OVER (PARTITION BY borrower_id ORDER BY date DESC)"
    for panel in panels:
        is_reported = f"has_{panel.statement}"
        agg_exprs += [f"bool_or({panel.owns_row}) AS {is_reported}"]
        agg_exprs += build_pivot_exprs(
            "financial_metric", f"IF({panel.owns_row}, value, NULL)", panel.metrics
        )
        previous = f"lead(IF({is_reported}, struct({', '.join(panel.compared)}), NULL)) IGNORE NULLS {window_spec}"
        select_exprs += panel.metrics
        select_exprs += [
            f"IF({is_reported}, int(count_if({is_reported}) {window_spec}) - 1, NULL) AS {panel.recency}"
        ]
        select_exprs += [
            f"IF({is_reported}, ({previous}).{name}, NULL) AS {name}_previous"
            for name in panel.compared
        ]
    non_null_figures = figures.filter(
        f"value IS NOT NULL AND ({' OR '.join(panel.owns_row for panel in panels)})"
    )
    by_period = aggregate(
        non_null_figures.repartition("borrower_id"), ["borrower_id", "date"], *agg_exprs
    )
    return by_period.selectExpr("borrower_id", "date", *select_exprs)
