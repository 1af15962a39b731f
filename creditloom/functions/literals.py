"""Render Python values as SQL literals. Settings and fitted values only enter expressions through this module."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

Value = str | int | float | bool | date | None


def literal(value: Value) -> str:
    """Return the SQL literal for ``value``. Floats become doubles and datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # "${" would trigger variable substitution, so its dollar sign is written as a Unicode escape.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def is_in(column: str, values: Iterable[Value]) -> str:
    """Check whether ``column`` equals one of ``values``; false if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "FALSE"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def lookup(column: str, mapping: Mapping[Value, Value], default: Value = None) -> str:
    """Look up ``column`` in a small ``mapping`` by exact match, falling back to ``default``."""
    branches = (
        (f"{column} = {literal(key)}", literal(value)) for key, value in mapping.items()
    )
    return case_when(branches, literal(default))
