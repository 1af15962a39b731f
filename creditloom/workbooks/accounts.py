"""Transform decoded workbooks into one row per account and month.

Each workbook describes one account, so all of its values are computed with array expressions on that
file's row. This avoids shuffling cells.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from creditloom.functions.dates import from_day_serial
from creditloom.functions.literals import case_when, literal
from creditloom.operators.lineage import materialise
from creditloom.operators.ordered import add_row_numbers
from creditloom.operators.projection import compute_once
from creditloom.sources.spreadsheets import (
    FOLDER_EXPR,
    cell_text_expr,
    decode,
    with_owners,
)
from creditloom.workbooks.layout import (
    ANALYSIS_SHEET,
    ANCHOR_LABEL,
    FIRST_VALUE_COLUMN,
    HEADER_LABELS,
    LABEL_COLUMN,
    METRIC_LABELS,
    TEXT_LABELS,
)


def _array_literal(labels: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, labels))})"


def _column_cells_expr(col_no: int | str) -> str:
    """Return a SQL expression for the cells in one column of the sheet."""
    return f"filter(cells, cell -> cell.col_no = {col_no})"


def _labels_expr(cells: str) -> str:
    return f"transform({cells}, cell -> trim(cell.text_value))"


def _lookup_cells_expr(cells: str, keys: str, lookup_keys: str) -> str:
    """Return a SQL expression mapping each of ``lookup_keys`` to the first matching cell; ``keys`` parallels ``cells``."""
    return f"transform({lookup_keys}, key -> get({cells}, int(array_position({keys}, key)) - 1))"


def validate_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Add a validation ``status`` and ``reason`` to each file, and the account header if the status is "ok"."""
    analysis_cells_expr = f"get(filter(sheets, sheet -> sheet.name = {literal(ANALYSIS_SHEET)}), 0).cells AS cells"
    files_df = compute_once(
        decoded_df.selectExpr("*", analysis_cells_expr),
        label_cells=f"sort_array({_column_cells_expr(LABEL_COLUMN)})",
        beside=_column_cells_expr(FIRST_VALUE_COLUMN),
    )
    files_df = compute_once(
        files_df, labels=_labels_expr("label_cells"), beside_rows="beside.row_no"
    )
    header_cells_expr = _lookup_cells_expr(
        "beside",
        "beside_rows",
        _lookup_cells_expr("label_cells", "labels", _array_literal(HEADER_LABELS))
        + ".row_no",
    )
    files_df = compute_once(
        files_df,
        irregular=f"filter({_array_literal(HEADER_LABELS)}, label -> size(filter(labels, found -> found = label)) != 1)",
        header=f"transform({header_cells_expr}, cell -> {cell_text_expr('cell')})",
        month_row=f"{_lookup_cells_expr('label_cells', 'labels', _array_literal([ANCHOR_LABEL]))}[0].row_no - 1",
    )
    validation_rules = [
        ("skipped IS NOT NULL", "skipped", "skipped"),
        ("error IS NOT NULL", "unreadable", "error"),
        ("labels IS NULL", "no_sheet", literal(f"no tab named {ANALYSIS_SHEET}")),
        (
            "size(irregular) > 0",
            "bad_header",
            "concat('absent or repeated: ', array_join(irregular, ', '))",
        ),
        ("month_row IS NULL", "no_anchor", literal(f"no row labelled {ANCHOR_LABEL}")),
    ]
    status_expr = case_when(
        ((condition, literal(status)) for condition, status, _ in validation_rules),
        "'ok'",
    )
    return files_df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        "path",
        "modified_at",
        "owner AS credit_officer",
        "status",
        f"{case_when((condition, reason) for condition, _, reason in validation_rules)} AS reason",
        *(
            f"IF(status = 'ok', header[{index}], NULL) AS {name}"
            for index, name in enumerate(HEADER_LABELS.values())
        ),
        "cells",
        "label_cells",
        "month_row",
    )


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode and validate each file's analysis sheet, which describes the account."""
    return validate_workbooks(decode(files_df, ANALYSIS_SHEET))


def _unpivot_months(validated_df: DataFrame) -> DataFrame:
    """Unpivot the metric-by-month block of each "ok" file into one row per month; other files keep a single row.

    A month column has a date in the month row. The sheet's last column holds remarks and is always excluded.
    """
    files_df = compute_once(
        validated_df,
        last_column="array_max(cells.col_no)",
        below="filter(label_cells, cell -> cell.row_no > month_row)",
    )
    is_month_expr = f"""status = 'ok' AND cell.row_no = month_row AND cell.number_value IS NOT NULL
        AND cell.col_no >= {FIRST_VALUE_COLUMN} AND cell.col_no < last_column"""
    files_df = compute_once(
        files_df,
        months=f"filter(cells, cell -> {is_month_expr})",
        labels=_labels_expr("below"),
    )
    files_df = compute_once(
        files_df,
        metric_rows=_lookup_cells_expr("below", "labels", _array_literal(METRIC_LABELS))
        + ".row_no",
        month_columns=f"""transform(months, month -> struct(
            {from_day_serial('month.number_value')} AS date,
            array_max(months.col_no) - month.col_no AS period_order,
            {_column_cells_expr('month.col_no')} AS figures))""",
    )
    months_df = files_df.selectExpr(
        "*", "posexplode_outer(month_columns) AS (month_no, month)"
    ).selectExpr("*", "month.*")
    months_df = compute_once(months_df, figure_rows="figures.row_no")
    months_df = compute_once(
        months_df, metrics=_lookup_cells_expr("figures", "figure_rows", "metric_rows")
    )

    def metric_expr(index: int, label: str) -> str:
        return (
            cell_text_expr(f"metrics[{index}]")
            if label in TEXT_LABELS
            else f"metrics[{index}].number_value"
        )

    return months_df.selectExpr(
        "path",
        "modified_at",
        "credit_officer",
        "status",
        "reason",
        *HEADER_LABELS.values(),
        "month_no",
        "date",
        "period_order",
        *(
            f"{metric_expr(index, label)} AS {name}"
            for index, (label, name) in enumerate(METRIC_LABELS.items())
        ),
    )


def _filter_month_rows(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.filter("month_no IS NOT NULL").drop(
        "status", "reason", "month_no"
    )


def extract_account_months(validated_df: DataFrame) -> DataFrame:
    """Return one row per "ok" file and month, with the account header and the 30 metrics."""
    return _filter_month_rows(_unpivot_months(validated_df))


def extract_files_and_months(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's status and header, and the account months, decoding once without materialising cells."""
    unpivoted_df = materialise(_unpivot_months(decode_workbooks(files_df)))
    file_columns = [
        "path",
        "credit_officer",
        "status",
        "reason",
        *HEADER_LABELS.values(),
    ]
    return unpivoted_df.filter("coalesce(month_no, 0) = 0").select(
        *file_columns
    ), _filter_month_rows(unpivoted_df)


def assign_file_numbers(files_df: DataFrame) -> DataFrame:
    """Assign a 1-based ``file_no`` to each folder's eligible files, ordered by path. File content is not read."""
    eligible_df = (
        with_owners(files_df.drop("content"))
        .filter("skipped IS NULL")
        .selectExpr("path", f"{FOLDER_EXPR} AS folder")
    )
    return add_row_numbers(
        eligible_df, ["folder"], ["path"], "file_no", start=1
    ).select("path", "file_no")


def with_file_numbers(months_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``file_no`` to the account months and select the published columns."""
    account_columns = ["path", "credit_officer", "file_no", *HEADER_LABELS.values()]
    numbered_df = months_df.join(assign_file_numbers(files_df), "path", "left")
    return numbered_df.selectExpr(
        *account_columns, "date", "period_order", *METRIC_LABELS.values()
    )
