"""Safe arithmetic that never raises or returns NaN. Missing numbers are always null."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from creditloom.functions.literals import literal, lookup

OnZero = Literal["inf", "null"]

PLAIN_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
COMPARISON_DECIMALS = 6


def nan_to_null(number: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({number}, NULL)"


def zero_if_missing(number: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce({nan_to_null(number)}, 0D)"


def divide(numerator: str, denominator: str, on_zero: OnZero = "inf") -> str:
    """Divide two numbers, returning null where the result is undefined.

    Dividing a non-zero number by zero gives infinity with the numerator's sign, since growth from zero is a
    useful signal. Pass ``on_zero="null"`` to get null instead.
    """
    quotient = f"try_divide({numerator}, {denominator})"
    if on_zero == "inf":
        quotient = f"IF(({denominator}) = 0, ({numerator}) * double('inf'), {quotient})"
    return nan_to_null(quotient)


def exchange_rate(currency: str, rates: Mapping[str, float]) -> str:
    """Return the SGD rate per unit of ``currency``. Codes with no exact match in ``rates`` are treated as SGD."""
    return lookup(
        currency, {code: float(rate) for code, rate in rates.items()}, default=1.0
    )


def to_sgd(amount: str, currency: str, rates: Mapping[str, float]) -> str:
    """Convert ``amount`` to SGD; null if it is missing."""
    return f"({nan_to_null(amount)} * {exchange_rate(currency, rates)})"


def to_number(text: str) -> str:
    """Parse a plain decimal string as a double. Placeholders, ranges and "1,200" become null."""
    return f"IF({text} RLIKE {literal(PLAIN_DECIMAL_PATTERN)}, try_cast({text} AS double), NULL)"


def worse_of(first: str, second: str, skip_missing: bool = False) -> str:
    """Return the higher of two scores; null if ``first`` is null, unless ``skip_missing`` is set."""
    max_score = f"greatest({first}, {second})"
    return max_score if skip_missing else f"IF({first} IS NULL, NULL, {max_score})"


def round_for_comparison(number: str) -> str:
    """Round ``number`` for comparison, so that summation order can't create or break a tie.

    Rounds half away from zero. ``round`` does a slow conversion through a decimal string, so it is only used
    for values too close to the midpoint to round reliably in floating point.
    """
    scale = f"1e{COMPARISON_DECIMALS}"
    scaled = f"({number} * {scale})"
    is_unambiguous = f"abs({scaled} - rint({scaled})) + abs({scaled}) * 1e-15 < 0.5D"
    return f"IF({is_unambiguous}, rint({scaled}) / {scale}, round({number}, {COMPARISON_DECIMALS}))"


def exact_product(left: str, right: str) -> str:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return f"(CAST({left} AS decimal(18, 0)) * CAST({right} AS decimal(18, 0)))"


def sigmoid(log_odds: str) -> str:
    """Convert ``log_odds`` to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"
