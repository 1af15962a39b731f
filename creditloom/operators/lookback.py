"""Six-month lookback features as named aggregate expressions, so that they can share a single ``groupBy``.

The suffix ``l6m`` is the six-month window, ``f3m`` its older half and ``l3m`` its newer half. Callers must pass
only observations inside the window. Missing months are not imputed.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from creditloom.functions.numbers import OnZero, divide, nan_to_null

WINDOW_MONTHS = 6


class WindowHalves(NamedTuple):
    """SQL predicates that select the older and the newer half of the lookback window."""

    older: str
    newer: str

    @property
    def either(self) -> str:
        """The predicate that selects the whole window."""
        return f"({self.older} OR {self.newer})"


# By calendar months before the decision date; the decision month is incomplete and therefore excluded.
CALENDAR_HALVES = WindowHalves(
    older="month_offset BETWEEN 4 AND 6", newer="month_offset BETWEEN 1 AND 3"
)
# By position in a list of months.
OLDEST_FIRST = WindowHalves(
    older="month_position BETWEEN 0 AND 2", newer="month_position BETWEEN 3 AND 5"
)
NEWEST_FIRST = WindowHalves(older=OLDEST_FIRST.newer, newer=OLDEST_FIRST.older)


def average_exprs(*measures: str) -> dict[str, str]:
    """Build an ``_avg_l6m`` expression for the mean of each measure."""
    return {
        f"{measure}_avg_l6m": nan_to_null(f"avg({measure})") for measure in measures
    }


def sum_exprs(*measures: str) -> dict[str, str]:
    """Build a ``_sum_l6m`` expression for the sum of each measure."""
    return {
        f"{measure}_sum_l6m": nan_to_null(f"sum({measure})") for measure in measures
    }


def growth_expr(older_avg: str, newer_avg: str, on_zero: OnZero = "inf") -> str:
    """Build an expression for the growth rate from ``older_avg`` to ``newer_avg``."""
    return f"{divide(newer_avg, older_avg, on_zero)} - 1"


def relative_range_expr(max_expr: str, min_expr: str, on_zero: OnZero = "inf") -> str:
    """Build an expression for the range (maximum minus minimum) divided by the maximum."""
    return divide(f"{max_expr} - {min_expr}", max_expr, on_zero)


def trend_exprs(
    measure: str, halves: WindowHalves = CALENDAR_HALVES, on_zero: OnZero = "inf"
) -> dict[str, str]:
    """Build the ``_f3m`` and ``_l3m`` means and their growth rate, ``_trend_l6m``; all null if the older half is empty."""
    older_avg = nan_to_null(f"avg(IF({halves.older}, {measure}, NULL))")
    newer_avg = nan_to_null(f"avg(IF({halves.newer}, {measure}, NULL))")
    return {
        f"{measure}_f3m": older_avg,
        f"{measure}_l3m": f"IF(bool_or({halves.older}), {newer_avg}, NULL)",
        f"{measure}_trend_l6m": growth_expr(older_avg, newer_avg, on_zero),
    }


def volatility_exprs(measure: str, on_zero: OnZero = "inf") -> dict[str, str]:
    """Build expressions for ``_max``, ``_min`` and ``_vol_l6m``, the range divided by the maximum."""
    max_expr = f"max({measure})"
    min_expr = f"min({measure})"
    return {
        f"{measure}_max": max_expr,
        f"{measure}_min": min_expr,
        f"{measure}_vol_l6m": relative_range_expr(max_expr, min_expr, on_zero),
    }


def profile_exprs(measures: Iterable[str], on_zero: OnZero = "inf") -> dict[str, str]:
    """Build the trend, volatility and average expressions for each measure over the calendar window."""
    features: dict[str, str] = {}
    for measure in measures:
        features |= (
            trend_exprs(measure, CALENDAR_HALVES, on_zero)
            | volatility_exprs(measure, on_zero)
            | average_exprs(measure)
        )
    return features
