"""Row-by-row reference readers for the CSV, Excel and API order sources, built on the standard library."""

import csv
import io
import json
import math
import re
import zipfile
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from xml.dom import minidom

from ebbline.sources.order_fields import HEADER_ALIASES


def number(value):
    text = str(value).strip(" ")
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return Decimal(text) if is_decimal and math.isfinite(float(text)) else None


def real(value):
    return None if number(value) is None else float(number(value))


def parse_long(value):
    parsed = number(value)
    return (
        int(parsed)
        if parsed is not None and parsed == int(parsed) and -(2**63) <= parsed < 2**63
        else None
    )


def parse_file_timestamp(value):
    if isinstance(value, Decimal):
        return datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400))
    for timestamp_format in ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return datetime.strptime(str(value).strip(" "), timestamp_format)
        except ValueError:
            continue
    return None


def parse_order_line(file_name, header, cells):
    fields = {
        HEADER_ALIASES.get(name): cells.get(position)
        for position, name in reversed(header.items())
    }
    strings = {
        name: None if value in (None, "") else str(value)
        for name, value in fields.items()
    }
    quantity = real(strings.get("quantity"))
    price = real(strings.get("unit_price"))
    amount = (
        real(strings["sales_amount"])
        if "sales_amount" in strings
        else (quantity or 0) * (price or 0)
    )
    return (
        *(
            file_name,
            strings.get("invoice_no"),
            strings.get("stock_code"),
            strings.get("description"),
            quantity,
        ),
        *(
            parse_file_timestamp(fields.get("invoice_date")),
            price,
            parse_long(strings.get("customer_id")),
            strings.get("country"),
        ),
        float(amount or 0),
    )


def is_kept(line):
    return line[5] is not None and line[7] is not None and line[9] >= 0


def read_csv_lines(files):
    lines = []
    for file in files:
        reader = csv.reader(
            io.StringIO(file["file_bytes"].decode("latin-1"), newline="")
        )
        records = [dict(enumerate(record)) for record in reader if record]
        lines += [
            parse_order_line(file["file_name"], records[0], record)
            for record in records[1:]
        ]
    return lines


def read_workbook_lines(files):
    lines = []
    for file in files:
        if zipfile.is_zipfile(io.BytesIO(file["file_bytes"])):
            rows = _read_sheet_rows(zipfile.ZipFile(io.BytesIO(file["file_bytes"])))
            lines += [
                parse_order_line(file["file_name"], rows[0], row) for row in rows[1:]
            ]
    return lines


def _read_sheet_rows(archive):
    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        if cell_type == "s":
            return get_text(shared_strings[int(get_text(cell, "v"))], "t")
        return (
            get_text(cell, "t")
            if cell_type == "inlineStr"
            else Decimal(get_text(cell, "v"))
        )

    shared_strings = (
        find_elements("sharedStrings.xml", "si")
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets_by_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    rows = find_elements(
        targets_by_id[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")],
        "row",
    )
    return [
        {
            cell.getAttribute("r")[0]: parse_cell(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in rows
    ]


def replay_pagination(responses):
    """Yield the audit row and accepted records for each API pull."""
    pages = {(row["pull_id"], row["page_no"]): row for row in responses}
    for pull_id in {pull_id for pull_id, _ in pages}:
        page_no, records, stop_reason = 0, [], None
        while stop_reason is None and page_no < 10_000:
            page_no += 1
            stop_reason, page_records = _classify_page(pages.get((pull_id, page_no)))
            records += page_records
        n_accepted_pages = page_no if stop_reason in (None, "short") else page_no - 1
        yield (
            pull_id,
            stop_reason or "max_pages",
            page_no,
            n_accepted_pages,
            len(records),
        ), records


def _classify_page(page):
    if page is None:
        return "missing", []
    if (page["http_status"] or 400) >= 400:
        return "failed", []
    try:
        body = json.loads(page["response_body"] or "", parse_float=Decimal)
    except ValueError:
        return "malformed", []
    records = body.get("data") if isinstance(body, dict) else body
    if not isinstance(records, list):
        return "malformed", []
    return (
        "empty"
        if not records
        else "short" if len(records) < page["page_limit"] else None
    ), records


def read_api_transactions(responses):
    rows = []
    for (pull_id, *_), records in replay_pagination(responses):
        for record in records:
            if not isinstance(record, dict):
                continue
            nested_id = (
                record["customer"].get("id")
                if isinstance(record.get("customer"), dict)
                else None
            )
            customer_id = parse_long(
                _first_non_null(
                    nested_id, record.get("customer.id"), record.get("customer_id")
                )
            )
            timestamp = _parse_utc_timestamp(
                _first_non_null(record.get("created_at"), record.get("order_date"))
            )
            amount = real(_first_non_null(record.get("total"), record.get("amount")))
            if customer_id is not None and timestamp is not None:
                rows.append((pull_id, customer_id, timestamp, max(amount or 0.0, 0.0)))
    return rows


def _first_non_null(*values):
    return next((value for value in values if value is not None), None)


def _parse_utc_timestamp(value):
    try:
        timestamp = datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
