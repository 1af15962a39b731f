"""String predicates and conversions, including helpers for history strings with one character per month."""

from __future__ import annotations

from creditloom.functions.literals import literal


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only spaces."""
    return f"(coalesce(trim({text}), '') = '')"


def contains_flag(text: str, substring: str) -> str:
    """Return 1 if ``text`` contains ``substring`` (case-sensitive), else 0."""
    return f"IF(contains({text}, {literal(substring)}), 1, 0)"


def recent_history(history: str, months: int) -> str:
    """Return the latest ``months`` entries of a newest-first history string; empty if it is null."""
    return f"substring(coalesce({history}, ''), 1, {months})"


def month_flag(history: str, position: int, code: str) -> str:
    """Return 1 if ``history`` has ``code`` at the 1-based ``position``, else 0 (also when out of range)."""
    return f"IF(substring({history}, {position}, 1) = {literal(code)}, 1, 0)"


def descending_key(text: str) -> str:
    """Build a sort key that reverses the code point order of ``text`` and always sorts below "Z".

    This lets a single ``max`` over a struct order one string field ascending and another descending.
    """
    return (
        f"concat(translate(hex({text}), '0123456789ABCDEF', 'FEDCBA9876543210'), 'G')"
    )


def format_plain_decimal(number: str) -> str:
    """Format a double without scientific notation or a trailing ".0", e.g. "12" rather than "12.0"."""
    abs_text = f"string(abs({number}))"
    digits = (
        f"trim(TRAILING '0' FROM replace(substring_index({abs_text}, 'E', 1), '.', ''))"
    )
    decimal_pos = f"(try_cast(substring_index({abs_text}, 'E', -1) AS int) + 1)"
    return f"""concat(IF({number} < 0, '-', ''), CASE
        WHEN NOT contains({abs_text}, 'E') THEN regexp_replace({abs_text}, '[.]0$', '')
        WHEN {decimal_pos} <= 0 THEN concat('0.', repeat('0', -{decimal_pos}), {digits})
        WHEN {decimal_pos} >= length({digits}) THEN rpad({digits}, {decimal_pos}, '0')
        ELSE concat(left({digits}, {decimal_pos}), '.', substring({digits}, {decimal_pos} + 1))
    END)"""


def trigrams(text: str) -> str:
    """Extract the distinct character trigrams of ``text`` in one pass; empty if it has under three characters."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).', 1))"
