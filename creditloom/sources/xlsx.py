"""Parse the cell values of a single xlsx file. This runs inside Spark tasks; all reshaping is left to Spark."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

# Row number, column number, text value, numeric value.
Cell = tuple[int, int, str | None, float | None]

_SHEETS_XPATH = "{*}sheets/{*}sheet"
_SERIAL_EPOCH = datetime(1899, 12, 30)
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384
_STREAM_ABOVE_BYTES = 4 << 20
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def read_sheets(
    content: bytes, tab: int | str | None = None, whole: bool = True
) -> list[tuple[str, list[Cell]]]:
    """Return the name and non-empty cells of every sheet in order, or only of ``tab`` (a name or zero-based index).

    If ``whole`` is true, the other sheets are checked for corruption, but their cells are not extracted.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts, shared = {}, []
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(
                posixpath.join("xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared = [
                    _parse_rich_text(item)
                    for item in ElementTree.fromstring(archive.read(part))
                ]
        sheets = []
        for index, sheet in enumerate(
            ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
                _SHEETS_XPATH
            )
        ):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            if tab in (None, index, attributes.get("name", "")):
                sheets.append(
                    (
                        attributes["name"],
                        list(
                            _parse_cells(
                                _rows(archive, parts[attributes["id"]]), shared
                            )
                        ),
                    )
                )
            elif whole:
                with archive.open(parts[attributes["id"]]) as xml:
                    expat.ParserCreate(namespace_separator="}").ParseFile(xml)
        return sheets


def _parse_rich_text(item: Element) -> str:
    """Concatenate the rich-text runs of a string item, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _ESCAPED_CHARACTER.sub(
                lambda match: chr(int(match[1], 16)), child.text or ""
            )
        elif child.tag.endswith("}r"):
            text += _parse_rich_text(child)
    return text


def _rows(archive: zipfile.ZipFile, part: str) -> Iterator[Element]:
    """Yield the row elements of a sheet. Large sheets are streamed, which is slower but uses little memory."""
    if archive.getinfo(part).file_size <= _STREAM_ABOVE_BYTES:
        yield from ElementTree.fromstring(archive.read(part)).iterfind(
            "{*}sheetData/{*}row"
        )
        return
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith("}row"):
                yield element
                element.clear()


def _parse_column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _parse_cells(rows: Iterator[Element], shared: list[str]) -> Iterator[Cell]:
    row_no, column_numbers = 0, {}
    for row in rows:
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        # A row or cell without an explicit reference takes the position after the previous one.
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.findall(namespace + "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_numbers:
                column_numbers[letters] = _parse_column_number(letters)
            col_no = column_numbers[letters] or col_no + 1
            if not (0 < row_no <= _LAST_ROW and 0 < col_no <= _LAST_COLUMN):
                raise ValueError("a cell lies outside the sheet")

            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                raw_value = "".join(
                    map(_parse_rich_text, cell.findall(namespace + "is"))
                )
            elif cell_type == "s" and raw_value:
                raw_value = shared[int(raw_value)]
            if not raw_value:
                continue
            if cell_type not in ("n", "b", "d"):
                yield row_no, col_no, raw_value, None
            elif not math.isnan(
                number := (
                    _to_excel_serial(raw_value)
                    if cell_type == "d"
                    else float(raw_value)
                )
            ):
                yield row_no, col_no, None, number


def _to_excel_serial(iso_date: str) -> float:
    return (
        datetime.fromisoformat(iso_date).replace(tzinfo=None) - _SERIAL_EPOCH
    ) / timedelta(days=1)
