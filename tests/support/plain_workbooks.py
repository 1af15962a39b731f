"""Sequential pure-Python workbook parser, used as a reference implementation for the Spark jobs."""

import io
import zipfile
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from xml.dom import minidom

import pyarrow as pa

from creditloom.workbooks.layout import (
    ANCHOR_LABEL,
    HEADER_LABELS,
    METRIC_LABELS,
    TEXT_LABELS,
)

_FILE_FIELDS = [
    ("path", pa.string()),
    ("credit_officer", pa.string()),
    ("file_no", pa.int32()),
]
_HEADER_FIELDS = [(name, pa.string()) for name in HEADER_LABELS.values()]
_METRIC_FIELDS = [
    (name, pa.string() if label in TEXT_LABELS else pa.float64())
    for label, name in METRIC_LABELS.items()
]
REGISTER_SCHEMA = pa.schema([*_FILE_FIELDS, ("status", pa.string()), *_HEADER_FIELDS])
ACCOUNT_MONTHS_SCHEMA = pa.schema(
    [
        *_FILE_FIELDS,
        *_HEADER_FIELDS,
        ("date", pa.date32()),
        ("period_order", pa.int32()),
        *_METRIC_FIELDS,
    ]
)


def is_eligible(path):
    return (
        path.count("/") == 1
        and path.endswith("xlsx")
        and not path.split("/")[1].startswith("~$")
    )


def as_text(value):
    return (
        format(Decimal(repr(value)).normalize(), "f")
        if isinstance(value, float)
        else value
    )


def _extract_text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def read_grids(content):
    """Parse each sheet into a dict mapping (row, column) to text or a number. Return None for non-ZIP content."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    shared_strings = [
        _extract_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    parts_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    grids = {}
    for sheet in read_elements("workbook.xml", "sheet"):
        grid = grids[sheet.getAttribute("name")] = {}
        for cell in read_elements(parts_by_id[sheet.getAttribute("r:id")], "c"):
            cell_type = cell.getAttribute("t")
            cell_ref = cell.getAttribute("r")
            value = _extract_text(cell, "v") or _extract_text(cell, "t")
            if value and cell_type in ("s", "", "b"):
                value = shared_strings[int(value)] if cell_type == "s" else float(value)
            if value != "":
                grid[int(cell_ref[1:]), ord(cell_ref[0]) - ord("A") + 1] = value
    return grids


def _get_status(path, grids):
    if not is_eligible(path):
        return "skipped"
    if grids is None:
        return "unreadable"
    if "Analysis" not in grids:
        return "no_sheet"
    if any(
        len(_find_label_rows(grids["Analysis"], label)) != 1 for label in HEADER_LABELS
    ):
        return "bad_header"
    return "ok" if _find_label_rows(grids["Analysis"], ANCHOR_LABEL) else "no_anchor"


def _find_label_rows(grid, label):
    return sorted(
        row
        for (row, column), value in grid.items()
        if column == 2 and str(value).strip() == label
    )


def _parse_months(grid):
    month_row = _find_label_rows(grid, ANCHOR_LABEL)[0] - 1
    last_column = max(column for _, column in grid)
    month_columns = [
        column
        for column in range(3, last_column)
        if isinstance(grid.get((month_row, column)), float)
    ]
    metric_rows = {
        label: min(
            (n for n in _find_label_rows(grid, label) if n > month_row), default=None
        )
        for label in METRIC_LABELS
    }
    for column in month_columns:
        record = {
            "date": date(1899, 12, 30) + timedelta(grid[month_row, column]),
            "period_order": month_columns[-1] - column,
        }
        for label, name in METRIC_LABELS.items():
            value = grid.get((metric_rows[label], column))
            record[name] = (
                as_text(value)
                if label in TEXT_LABELS
                else value if isinstance(value, float) else None
            )
        yield record


def read_folders(files):
    """Build the workbook register and account-month tables from (path, content) pairs."""
    register = []
    account_months = []
    file_counts = Counter()
    for path, content in sorted(files):
        grids = read_grids(content)
        officer = path.split("/")[0]
        entry = {
            "path": path,
            "credit_officer": officer,
            "status": _get_status(path, grids),
        }
        if entry["status"] != "skipped":
            file_counts[officer] += 1
            entry["file_no"] = file_counts[officer]
        if entry["status"] == "ok":
            grid = grids["Analysis"]
            entry |= {
                name: as_text(grid.get((_find_label_rows(grid, label)[0], 3)))
                for label, name in HEADER_LABELS.items()
            }
            account_months += [entry | month for month in _parse_months(grid)]
        register.append(entry)
    return pa.Table.from_pylist(register, REGISTER_SCHEMA), pa.Table.from_pylist(
        account_months, ACCOUNT_MONTHS_SCHEMA
    )


def read_table_rows(files, columns):
    """Yield data rows for the named columns from the first sheet of each eligible (path, content) pair."""
    for path, content in files:
        grid = next(iter((read_grids(content) or {}).values()), {})
        first_column_by_header = {
            value: column
            for (row, column), value in sorted(grid.items(), reverse=True)
            if row == 1
        }
        column_indices = {name: first_column_by_header.get(name) for name in columns}
        if is_eligible(path) and all(column_indices.values()):
            for row in sorted(
                {
                    row
                    for row, column in grid
                    if row > 1 and column in column_indices.values()
                }
            ):
                yield {
                    "path": path,
                    "row_no": row,
                    **{
                        name: as_text(grid.get((row, c)))
                        for name, c in column_indices.items()
                    },
                }
