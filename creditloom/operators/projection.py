"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame


def compute_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row.

    The optimizer inlines a projected expression into every downstream filter and lambda that uses it, which
    would parse a document or scan an array repeatedly. Expressions inside a generator are never inlined.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")
