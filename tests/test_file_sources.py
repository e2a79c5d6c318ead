"""Tests for CSV and workbook sources, using reference readers and deliberately malformed synthetic files."""

import io
import random
import zipfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from ebbline.plans import ingest
from ebbline.queries import orders
from ebbline.session import create_local_dataframe
from ebbline.sinks.tables import ParquetTables
from ebbline.sources import csv_files
from ebbline.sources.csv_folder import read_csv_folder
from ebbline.sources.folders import read_folder
from ebbline.sources.loader import OrderSources, load_orders
from ebbline.sources.workbooks import read_workbooks
from tests import plain_readers
from tests.support import assert_same_rows, read_report_rows, read_table_rows

# Synthetic files, each covering different edge cases.
CSV_FILES = {
    "usual.csv": (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
        '1,A," Tray, 9"" \r\nround ",2,3/7/2024 9:05,1.5e1, 417.0 ,Åland\r\n'
        "\r\n"
        '2,B,9" pan 40\\60,-1,2024-03-07 09:05:00,2,418,"",extra\r\n'
        '3,"C\\",$1,1,2/30/2024 9:05,"3,50",419,NULL\r\n'
        ",,,,,,,\r\n"
        "End of export,4"
    ),
    "reordered.csv": (
        "CustomerID,Till,UnitPrice,Quantity,sales_amount,InvoiceDate\n5,t,2,3,,1/2/2024 0:00\nguest,t,2,3,9,x\n"
    ),
    "with space.csv": '\n"customer_id",invoice_date,sales_amount\n7,2024-01-01 00:00:00,4.25\n',
    "header only.csv": "InvoiceNo,CustomerID\n",
    "no bytes.csv": "",
}


def make_file_rows(contents):
    return [
        {"file_name": name, "file_bytes": content} for name, content in contents.items()
    ]


def make_file_table(spark, contents):
    return create_local_dataframe(
        spark, contents.items(), "file_name string, file_bytes binary"
    )


def write_drop_folder(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture
def csv_bytes():
    return {name: text.encode("latin-1") for name, text in CSV_FILES.items()}


def make_workbook(
    rows_xml, shared_strings="", target="worksheets/sheet2.xml", date1904="false"
):
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{date1904}"/>'
            '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="{target}"/>'
            f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
        ),
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def text_cells(*texts):
    return "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)


SHEET = (
    f"<row>{text_cells('InvoiceNo', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID')}</row>"
    '<row><c r="A2"><v>3E+10</v></c><c r="B2" t="s"><v>0</v></c><c r="C2"><f>1+1</f><v>2</v></c>'
    '<c r="D2"><v>45292.499999</v></c><c r="E2" t="str"><v> 1.5 </v></c><c r="F2"><v>417.0</v></c></row>'
    f'<row><c r="C3" t="e"><v>#N/A</v></c>{text_cells("3/7/2024 9:05")}<c r="F3"><v>417.5</v></c></row>'
    '<row><c r="B4" s="1"/><c r="D4"><v>1E+300</v></c><c r="F4"><v>5</v></c></row>'
)
SHARED_TEXT = "<si><r><t> 茶</t></r><r><t>碗 </t></r><rPh><t>chawan</t></rPh></si>"


def test_stored_csv_files_match_reference_reader(spark, data_dir):
    expected = plain_readers.read_csv_lines(
        read_table_rows(data_dir, "order_csv_files")
    )
    assert_same_rows(orders.read_order_files(spark, data_dir), expected)


def test_csv_ingest_audit_and_output_match_reference_reader(spark, data_dir, tmp_path):
    files = read_table_rows(data_dir, "order_csv_files")
    expected = []
    for file in files:
        lines = plain_readers.read_csv_lines([file])
        valid_amounts = [line[9] for line in lines if plain_readers.is_kept(line)]
        expected.append(
            (
                file["file_name"],
                len(lines),
                len(valid_amounts),
                float(sum(valid_amounts)),
            )
        )
    audit = orders.ingest_csv_orders(spark, data_dir, tmp_path)
    assert_same_rows(
        audit.select("file_name", "records", "kept", "kept_amount"), expected
    )
    transactions = spark.read.parquet(ParquetTables(tmp_path).path("transactions"))
    assert_same_rows(
        transactions,
        list(filter(plain_readers.is_kept, plain_readers.read_csv_lines(files))),
    )


def test_single_large_csv_blob_is_parsed_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1000)
    content = (
        b"\n" * 20_000
        + b"CustomerID,Description\n"
        + b"".join(b'%d,"a\n""b"\n' % n for n in range(80_000))
    )
    result = csv_files.read_order_files(make_file_table(spark, {"f": content}))
    pdf = result.select(
        "customer_id", "description", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(pdf.customer_id) == list(range(80_000)) and set(pdf.description) == {
        'a\n"b'
    }
    assert pdf.task.value_counts().max() <= 40_000


def test_csv_edge_cases_match_reference_reader(spark, csv_bytes):
    expected = plain_readers.read_csv_lines(make_file_rows(csv_bytes))
    assert expected[0][3:] == (
        ' Tray, 9" \r\nround ',
        2.0,
        datetime(2024, 3, 7, 9, 5),
        15.0,
        417,
        "Åland",
        30.0,
    )
    assert_same_rows(
        csv_files.read_order_files(make_file_table(spark, csv_bytes)), expected
    )


@pytest.fixture
def scrambled_csv():
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", "\\", "é", "\x85", "7"]
    header = "InvoiceNo,StockCode,Description,Country\n"
    return {
        f"{n}.csv": (header + "".join(rng.choices(tokens, k=3 * n))).encode("latin-1")
        for n in range(120)
    }


def test_fuzzed_quotes_and_line_breaks_match_reference_reader(spark, scrambled_csv):
    expected = plain_readers.read_csv_lines(make_file_rows(scrambled_csv))
    assert_same_rows(
        csv_files.read_order_files(make_file_table(spark, scrambled_csv)), expected
    )


def test_large_csv_files_read_in_blocks_match_reference_reader(
    spark, monkeypatch, scrambled_csv
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 150)
    monkeypatch.setattr(csv_files, "BLOCK_RECORDS", 4)
    expected = plain_readers.read_csv_lines(make_file_rows(scrambled_csv))
    assert_same_rows(
        csv_files.read_order_files(make_file_table(spark, scrambled_csv)), expected
    )


def test_large_files_in_folder_can_be_split_at_any_byte_offset(
    spark, configure, tmp_path, scrambled_csv, csv_bytes
):
    configure("spark.sql.files.maxPartitionBytes", "150")
    configure("spark.sql.files.openCostInBytes", "0")
    contents = {
        **csv_bytes,
        **{f"+% {name}": content for name, content in list(scrambled_csv.items())[::5]},
    }
    files = read_csv_folder(
        spark, write_drop_folder(tmp_path, contents), large_bytes=60, block_lines=2
    )
    assert files.count() > 3 * len(contents)
    assert_same_rows(
        csv_files.read_order_files(files),
        plain_readers.read_csv_lines(make_file_rows(contents)),
    )


def test_long_quoted_field_is_not_truncated(spark):
    content = b'Description\n"' + b'a"",\n' * 200_000 + b'"'
    assert (
        csv_files.read_order_files(make_file_table(spark, {"f": content}))
        .first()
        .description
        == 'a",\n' * 200_000
    )


def test_csv_folder_ingest_is_audited_and_idempotent(spark, tmp_path, csv_bytes):
    folder = write_drop_folder(
        tmp_path / "drop", {**csv_bytes, "notes.txt": b"not,orders\n1,2"}
    )
    for _ in range(2):
        audit = ingest.ingest_csv_orders(
            read_csv_folder(spark, folder), tmp_path / "out"
        )
    expected = [
        ("usual.csv", 5, 1, 2, 1, 1, 30.0),
        ("reordered.csv", 2, 0, 1, 0, 1, 0.0),
        ("with space.csv", 1, 0, 0, 0, 1, 4.25),
        ("header only.csv", 0, 0, 0, 0, 0, 0.0),
        ("no bytes.csv", 0, 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(audit, expected)
    tables = ParquetTables(tmp_path / "out")
    assert spark.read.parquet(tables.path("transactions")).count() == 3
    reject_counts = Counter(
        row.outcome for row in spark.read.parquet(tables.path("rejects")).collect()
    )
    assert reject_counts == {"negative_amount": 1, "no_customer": 3, "no_date": 1}


def test_stored_workbooks_match_reference_reader(spark, data_dir):
    lines = plain_readers.read_workbook_lines(
        read_table_rows(data_dir, "order_workbooks")
    )
    assert_same_rows(
        orders.ingest_workbook_orders(spark, data_dir),
        list(filter(plain_readers.is_kept, lines)),
    )


@pytest.mark.parametrize(
    "target", ["worksheets/sheet2.xml", "/xl/worksheets/sheet2.xml"]
)
def test_reads_all_cell_types_from_first_sheet(spark, target):
    result = read_workbooks(
        make_file_table(spark, {"f": make_workbook(SHEET, SHARED_TEXT, target)})
    )
    expected = [
        (
            "f",
            "30000000000",
            None,
            " 茶碗 ",
            2.0,
            datetime(2024, 1, 1, 12),
            1.5,
            417,
            None,
            3.0,
        ),
        (
            "f",
            None,
            None,
            None,
            None,
            datetime(2024, 3, 7, 9, 5),
            None,
            None,
            None,
            0.0,
        ),
        ("f", None, None, None, None, None, None, 5, None, 0.0),
    ]
    assert_same_rows(result.orders, expected)


def test_workbook_reader_supports_1904_date_system(spark):
    result = read_workbooks(
        make_file_table(spark, {"f": make_workbook(SHEET, SHARED_TEXT, date1904="1")})
    )
    assert result.orders.where("customer_id = 417").first().invoice_date == datetime(
        2028, 1, 2, 12
    )


def test_corrupt_workbooks_do_not_fail_the_job(spark, small_data_dir):
    # Simulate corruption by overwriting a few random bytes of a valid workbook.
    rng = random.Random(9)
    valid_workbook = read_table_rows(small_data_dir, "order_workbooks")[0]["file_bytes"]
    files = {}
    for index in range(300):
        content = bytearray(valid_workbook)
        for _ in range(3):
            content[-rng.randrange(1, rng.choice([600, len(valid_workbook)]))] = (
                rng.randrange(256)
            )
        files[str(index)] = bytes(content)
    result = read_workbooks(make_file_table(spark, files))
    assert result.unreadable.count() + result.orders.select(
        "file_name"
    ).distinct().count() == len(files)


def test_unreadable_workbooks_are_reported_and_skipped(spark, tmp_path):
    valid_workbook = make_workbook(SHEET, SHARED_TEXT)
    corrupt_files = {
        "cut off.xlsx": valid_workbook[:400],
        "no bytes.xlsx": b"",
        "broken halfway.xlsx": make_workbook(SHEET + "<row>", SHARED_TEXT),
        "lost text.xlsx": make_workbook(SHEET),
    }
    folder = write_drop_folder(
        tmp_path / "drop",
        {
            "good.xlsx": valid_workbook,
            "no rows.xlsx": make_workbook(""),
            **corrupt_files,
        },
    )
    transactions = ingest.ingest_workbook_orders(
        read_folder(spark, folder, "*.xlsx"), tmp_path / "out"
    )
    assert [row.file_name for row in transactions.collect()] == ["good.xlsx"]
    assert {
        row["file_name"]
        for row in read_report_rows(tmp_path / "out", "unreadable_workbooks")
    } == set(corrupt_files)

    assert (
        load_orders(OrderSources.open(spark, folder), tmp_path / "run").source == "xlsx"
    )
    assert len(read_report_rows(tmp_path / "run", "unreadable_workbooks")) == len(
        corrupt_files
    )
