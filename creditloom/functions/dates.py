"""Date arithmetic and parsing. All functions are independent of the session time zone."""

from __future__ import annotations

from creditloom.functions.literals import literal

MONTH_NAMES = "january february march april may june july august september october november december".split()
MONTH_NUMBERS = {
    alias: n
    for n, name in enumerate(MONTH_NAMES, start=1)
    for alias in (name[:3], name)
}
MONTH_YEAR_PATTERN = r"\A(?:[A-Za-z]++ (?!0000)[0-9]{4}|(?!0000)[0-9]{4}-[0-9]{2})\z"

# Spreadsheet serial dates for 0001-01-01 and 9999-12-31.
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465


def to_day(timestamp: str) -> str:
    """Cast ``timestamp`` to a date."""
    return f"CAST({timestamp} AS date)"


def month_start(date: str) -> str:
    """Truncate ``date`` to the first day of its month."""
    return f"trunc({to_day(date)}, 'month')"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months between two dates, ignoring the day: 28 February to 1 March is 1."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def not_after(observed_at: str, decided_at: str) -> str:
    """Check that ``observed_at`` is no later than ``decided_at``; true if either is null."""
    return f"coalesce({observed_at} <= {decided_at}, TRUE)"


def parse_month(text: str) -> str:
    """Parse "mar 2019", "March 2019" or "2019-03" to the first day of the month; null for other formats."""
    map_entries = ", ".join(
        f"'{alias}', {number}" for alias, number in MONTH_NUMBERS.items()
    )
    month = (
        f"try_element_at(map({map_entries}), lower(substring_index({text}, ' ', 1)))"
    )
    date_from_name = (
        f"make_date(try_cast(substring_index({text}, ' ', -1) AS int), {month}, 1)"
    )
    return f"IF({text} RLIKE {literal(MONTH_YEAR_PATTERN)}, coalesce({date_from_name}, try_cast({text} AS date)), NULL)"


def from_day_serial(serial: str) -> str:
    """Convert a spreadsheet serial date to a date; null if out of range."""
    in_range = f"{serial} >= {FIRST_SERIAL} AND {serial} < {LAST_SERIAL + 1}"
    return f"date_add(DATE '1899-12-30', int(floor(IF({in_range}, {serial}, NULL))))"
