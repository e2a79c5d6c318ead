"""Extract raw order rows from XLSX files. Type casting and cleaning are left to Spark."""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa

Cell = str | Decimal | None

# Offset for workbooks in the 1904 date system, whose epoch is 1904-01-01 instead of 1899-12-30.
_DAYS_BEFORE_1904 = 1462

_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(
    batches: Iterable[pa.RecordBatch], headings: Mapping[str, str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each file's sheet rows as strings, or a single row with the error in ``problem`` if it is unreadable.

    ``headings`` maps header cells to output columns. Numeric serial dates are written to ``invoice_day``.
    """
    for batch in batches:
        for file_name, content in zip(
            batch["file_name"].to_pylist(), batch["file_bytes"]
        ):
            try:
                rows = [
                    {"file_name": file_name, **row}
                    for row in _read_order_rows(content.as_py(), headings)
                ]
            except _READ_ERRORS as error:
                rows = [
                    {
                        "file_name": file_name,
                        "problem": f"{type(error).__name__}: {error}",
                    }
                ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _read_order_rows(content: bytes, headings: Mapping[str, str]) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        uses_1904_epoch = any(
            element.get("date1904") in ("1", "true") for element in workbook
        )
        rows = _read_first_sheet(archive, workbook)
        columns: dict[str, int] = {}
        for position, header in next(rows, {}).items():
            if header in headings:
                columns.setdefault(headings[header], position)
        for cells in rows:
            row = {name: cells.get(position) for name, position in columns.items()}
            if isinstance(row.get("invoice_date"), Decimal):
                row["invoice_day"] = (
                    row.pop("invoice_date") + uses_1904_epoch * _DAYS_BEFORE_1904
                )
            yield {
                "has_amount": "sales_amount" in columns,
                **{name: _as_text(cell) for name, cell in row.items()},
            }


def _read_first_sheet(
    archive: zipfile.ZipFile, workbook: ElementTree.Element
) -> Iterator[dict[int, Cell]]:
    """Yield each row of the workbook's first listed sheet as a mapping from column number to cell value."""
    part_paths, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        part_paths[rel.attrib["Id"]] = path
        if rel.attrib["Type"].endswith("/sharedStrings") and path in archive.namelist():
            shared_strings = [
                _rich_text(item) for item in _iter_elements(archive, path, "si")
            ]
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    rel_id = [value for key, value in sheet.items() if key.endswith("}id")][0]

    for row in _iter_elements(archive, part_paths[rel_id], "row"):
        cells, position = {}, 0
        for cell in row:
            position = _column_number(cell.get("r", "")) or position + 1
            cells[position] = _cell_value(cell, shared_strings)
        yield cells


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with archive.open(path) as xml_file:
        for _, element in ElementTree.iterparse(xml_file):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell))
    raw_value = cell.findtext(cell.tag[:-1] + "v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "n":
        return Decimal(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value[:19].replace("T", " ") if cell_type == "d" else raw_value


def _rich_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's rich text runs, skipping phonetic hints."""
    if item.tag.endswith("}t"):
        return item.text or ""
    return "".join(
        _rich_text(child) for child in item if not child.tag.endswith("}rPh")
    )


def _as_text(cell: Cell) -> str | None:
    if isinstance(cell, Decimal):
        rounded = cell.to_integral_value()
        return (
            format(rounded, "f")
            if cell == rounded and cell.adjusted() < 400
            else str(cell)
        )
    return cell or None
