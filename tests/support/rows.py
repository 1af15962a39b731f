"""Builders for test input rows and files. All names, IDs and reports built with them are synthetic."""

import io
import json
import zipfile
from collections import defaultdict
from datetime import date, datetime
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.inputs import create_literal_df
from creditloom.sources.schemas import SCHEMAS, get_schema_ddl
from creditloom.workbooks.layout import ANCHOR_LABEL, HEADER_LABELS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dicts using an input table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
        ),
    )


def create_input_df(spark, table_name, rows):
    return create_literal_df(
        spark,
        [[row.get(name) for name in SCHEMAS[table_name]] for row in rows],
        get_schema_ddl(table_name),
    )


def write_inputs(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def loan(number, created_at="2019-07-15 10:00", **others):
    """Build a loan row that defaults to a repaid cohort loan with the code "L<number>"."""
    return {
        "id": number,
        "loan_code": f"L{number}",
        "borrower_id": 1,
        "country_code": "SG",
        "product_id": 8,
        "status": "SET-COMPLETE",
        "created_at": created_at and datetime.fromisoformat(created_at),
        **others,
    }


def report(person_id="P1", accounts=(), balances=(), **others):
    """Build a credit bureau report as a JSON string. ``balances`` contains (month, amount) pairs."""
    return json.dumps(
        {
            "cbs_individual_id_number": person_id,
            "cbs_account_status": list(accounts),
            "cbs_unsecured_balances_interest_bearing_l6m": [
                {"year_month": month, "unsecured_bal_int_bearing": amount}
                for month, amount in balances
            ],
            **others,
        }
    )


def build_xlsx_from_xml(sheets, shared_strings_xml=""):
    """Build an xlsx file from each sheet's row XML and the shared strings XML."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    relationships_xml = "".join(
        f'<Relationship Id="s{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/tab{n}.xml"/>'
        for n in range(len(sheets))
    )
    relationships_xml += f'<Relationship Id="t" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for n, rows_xml in enumerate(sheets.values()):
        parts[f"worksheets/tab{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def rows_to_xml(rows):
    cells_by_row = defaultdict(str)
    for row_no, row in enumerate(rows, start=1):
        for column_letter, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", row):
            if isinstance(value, str):
                cells_by_row[
                    row_no
                ] += f'<c r="{column_letter}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            elif value is not None:
                number = (
                    (value - date(1899, 12, 30)).days
                    if isinstance(value, date)
                    else value
                )
                cells_by_row[
                    row_no
                ] += f'<c r="{column_letter}{row_no}"><v>{number}</v></c>'
    return "".join(
        f'<row r="{row_no}">{xml}</row>' for row_no, xml in cells_by_row.items()
    )


def build_xlsx(**sheets):
    """Build an xlsx file from a list of rows per sheet."""
    return build_xlsx_from_xml(
        {name: rows_to_xml(rows) for name, rows in sheets.items()}
    )


def build_analysis_rows(months, metrics, holder="ACME", account="001", currency="SGD"):
    """Build the rows of an Analysis sheet. ``metrics`` maps each label to one value per month."""
    header = zip(HEADER_LABELS, [holder, "1 Test Lane", "Test Bank", account, currency])
    values_by_label = {ANCHOR_LABEL: [1] * len(months)} | metrics
    return [
        *([None, label, value] for label, value in header),
        [],
        [None, None, *months, "Remarks"],
        *([None, label, *values] for label, values in values_by_label.items()),
    ]


def make_file_row(path, content, modified_at="2019-01-01"):
    return {
        "path": path,
        "modified_at": datetime.fromisoformat(modified_at),
        "content": content,
    }


def write_files(folder, contents):
    """Write files under ``folder`` from a path-to-content mapping or (path, content) pairs."""
    for path, content in dict(contents).items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)
