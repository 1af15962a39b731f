"""Reference implementations of the jobs in plain DuckDB SQL.

The files in each package's ``sql`` folder favour clarity over scale and share no code with the Spark jobs.
The tests compare the two. Each file declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

# SQL can't read workbooks, so definitions that depend on them expect the decoded data in these two tables.
DECODED_TABLES = ("workbook_register", "workbook_account_months")


def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_files())


def build_definition_query(name: str) -> str:
    """Build a single query over the input tables for the definition ``name``, with its dependencies as CTEs."""
    sql_by_name = _load_sql_files()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(r"^-- uses: (.*)$", sql_by_name[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
