"""Folders of spreadsheets as tables. Files are rows of ``path``, ``modified_at`` and ``content``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions.literals import case_when, literal
from creditloom.functions.text import format_plain_decimal
from creditloom.operators.grouping import aggregate, build_pivot_exprs
from creditloom.operators.parallel import repartition_small_scan
from creditloom.sources.xlsx import read_sheets

# Named *xlsx, and not the lock file of an open workbook.
_IS_WORKBOOK_EXPR = "path RLIKE " + literal(r"(?:\A|/)(?!~\$)[^/]*xlsx\z")
FOLDER_EXPR = "left(path, length(path) - length(substring_index(path, '/', -1)) - 1)"

_CELL_SCHEMA = (
    "struct<row_no: int, col_no: int, text_value: string, number_value: double>"
)
_DECODED_SCHEMA = f"""path string, modified_at timestamp_ntz, owner string, skipped string, error string,
    sheets array<struct<name: string, cells: array<{_CELL_SCHEMA}>>>"""
_FILES_PER_BATCH = 64


def cell_text_expr(cell: str) -> str:
    """The value of a cell as text, whether it was typed as text or as a number."""
    return (
        f"coalesce({cell}.text_value, {format_plain_decimal(f'{cell}.number_value')})"
    )


def with_owners(files: DataFrame) -> DataFrame:
    """Add each file's ``owner``, and why it is ``skipped`` if it is not eligible.

    Unless the owners are stated, a file belongs to the first folder in its path and must lie directly in it.
    """
    faults = [(f"NOT {_IS_WORKBOOK_EXPR}", "'a lock file, or not named *xlsx'")]
    if "owner" not in files.columns:
        files = files.selectExpr("*", "substring_index(path, '/', 1) AS owner")
        faults.append(
            ("size(split(path, '/')) != 2", "'not directly in the folder of an owner'")
        )
    return files.selectExpr("*", f"{case_when(faults)} AS skipped")


def _decode_file(
    content: bytes | None, tab: int | str | None, whole: bool
) -> tuple[str | None, list | None]:
    if content is None:
        return None, None
    try:
        return None, read_sheets(content, tab, whole)
    except MemoryError:
        # The executor is at fault, not the file, so the task must fail and be retried.
        raise
    except Exception as error:
        # Damage surfaces as almost any error of the zip, compression and XML readers.
        return f"{type(error).__name__}: {error}", None


def decode(
    files: DataFrame, tab: int | str | None = None, whole: bool = True
) -> DataFrame:
    """One row per file, with its ``sheets`` or the ``error`` that makes it unreadable.

    ``tab`` and ``whole`` are as for ``read_sheets``. Files that are ``skipped`` are not opened and have neither.
    """
    schema = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                *described, contents = batch.slice(start, _FILES_PER_BATCH).columns
                errors, sheets = zip(
                    *(
                        _decode_file(content, tab, whole)
                        for content in contents.to_pylist()
                    )
                )
                yield pa.record_batch([*described, errors, sheets], schema=arrow_schema)

    content = "IF(skipped IS NULL, content, NULL) AS content"
    opened = with_owners(files).selectExpr(
        "path", "modified_at", "owner", "skipped", content
    )
    return repartition_small_scan(opened).mapInArrow(decode_batches, schema)


def explode_cells(decoded: DataFrame) -> DataFrame:
    """One row per cell with a value, in every tab of every readable file."""
    return decoded.selectExpr("path", "inline(sheets)").selectExpr(
        "path", "name AS sheet", "inline(cells)"
    )


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """The eligible files that are no workbook, with the reason."""
    return decoded.where("error IS NOT NULL").selectExpr(
        "path", "'unreadable' AS status", "error AS reason"
    )


def locate_columns(decoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find ``columns`` by their names in row 1 of each eligible file's first tab; the leftmost wins.

    ``status`` is "ok", "unreadable" or "missing_column", and ``reason`` gives the details.
    """
    headers = f"""transform(array({', '.join(map(literal, columns))}), name -> named_struct(
        'name', name, 'col_no', array_min(filter(first_row, cell -> cell.text_value = name).col_no)))"""
    missing = "nullif(array_join(filter(headers, header -> header.col_no IS NULL).name, ', '), '')"
    return (
        decoded.where("skipped IS NULL")
        .selectExpr("path", "modified_at", "error", "get(sheets, 0).cells AS cells")
        .selectExpr("*", "filter(cells, cell -> cell.row_no = 1) AS first_row")
        .selectExpr("*", f"{headers} AS headers")
        .selectExpr("*", f"coalesce(error, {missing}) AS reason")
        .selectExpr(
            "path",
            "modified_at",
            "IF(error IS NULL, IF(reason IS NULL, 'ok', 'missing_column'), 'unreadable') AS status",
            "reason",
            "headers",
            "cells",
        )
    )


def extract_table_rows(located: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows below the header that have a value in one of the located ``columns``, as text."""
    header = "get(filter(headers, header -> header.col_no = cell.col_no), 0).name"
    named = f"""transform(filter(cells, cell -> cell.row_no > 1),
        cell -> named_struct('header', {header}, 'cell', cell))"""
    values = (
        located.where("status = 'ok'")
        .selectExpr("path", "modified_at", f"inline({named})")
        .where("header IS NOT NULL")
        .selectExpr(
            "path",
            "modified_at",
            "cell.row_no",
            "header",
            f"{cell_text_expr('cell')} AS value",
        )
    )
    return aggregate(
        values,
        ["path", "modified_at", "row_no"],
        *build_pivot_exprs("header", "value", columns),
    )


def get_rejected_files(inspected: DataFrame) -> DataFrame:
    """The files that should have been usable and aren't, with ``status`` and ``reason``."""
    return inspected.where("status NOT IN ('ok', 'skipped')").selectExpr(
        "path", "status", "reason"
    )
