"""Tests for byte-exact WARC archive round trips and corruption detection. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from ebbline.errors import InvalidInputError
from ebbline.llm import queries, warc
from ebbline.session import create_local_dataframe
from tests.awkward_data import write_table
from tests.llm.support import pages
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
PAGES = [
    *[
        (page_id, f"https://a.example/{page_id}", "<p>Not found</p>")
        for page_id in range(10, 30)
    ],
    (1, "https://a.example/é b\r\nPage-ID: 9", "茶碗\r\n\r\nWARC/1.1\r\n\x00"),
    (2, None, None),
    (3, "", ""),
    (-4, "https://b.example/", "x" * 300_000),
]


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_warc_record(record):
    """Validate a record's framing and return its header fields and payload."""
    header, rest = bytes(record).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4].split(b"\r\n\r\n", 1)[1]


def expected_record_metadata(rows):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    max_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    return [
        (
            page_id,
            len(body),
            sha1(body),
            *(
                ("response", None)
                if max_ids[body] == page_id
                else ("revisit", max_ids[body])
            ),
        )
        for page_id, body in payloads.items()
    ]


def test_page_archive_has_valid_records_and_deduplicated_payloads(
    spark, tmp_path, configure, tiny_blocks
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [*PAGES, PAGES[0], (None, "https://c.example/", PAGES[0][2])]
    warc.write_page_archive(
        pages(spark, rows), str(tmp_path / "it's"), NOON, min_revisit_bytes=1
    )
    archive = warc.read_archive(spark, str(tmp_path / "it's"))
    records = [
        (*parse_warc_record(row.record), bytes(row.payload))
        for row in archive.collect()
    ]
    actual = [(fields.get("Page-ID"), payload) for fields, _, payload in records]
    assert_same_rows(
        actual,
        [
            (page_id and str(page_id), (html or "").encode())
            for page_id, _, html in rows
        ],
    )

    responses = {
        fields["WARC-Record-ID"]: (fields, inline_body)
        for fields, inline_body, _ in records
        if fields["WARC-Type"] == "response"
    }
    assert sorted(int(fields["Page-ID"]) for fields, _ in responses.values()) == [
        -4,
        1,
        2,
        3,
        29,
    ]
    for fields, inline_body, payload in records:
        assert (fields["WARC-Payload-Digest"], fields["WARC-Date"]) == (
            f"sha1:{sha1(payload)}",
            "2024-05-01T12:00:00Z",
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        assert inline_body == (payload if fields["WARC-Type"] == "response" else b"")
        assert (
            payload
            == responses[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])][1]
        )
    assert pq.read_table(tmp_path / "it's" / "payloads").num_rows == 4
    assert not re.search("Python|Arrow", get_physical_plan(archive))


def test_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    def make_record(warc_type, content_type, block):
        header = f"WARC/1.0\r\nwarc-type:  {warc_type}\r\ncontent-type: {content_type}\r\nCONTENT-LENGTH:{len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    image = bytes(range(256)) + b"\r\n\r\n"
    records = [
        make_record(
            "response", "application/http", b"HTTP/1.0 200 \xff%d\r\n\r\n" % n + image
        )
        for n in range(3)
    ]
    records += [
        make_record("resource", "image/png", image),
        make_record("warcinfo", "text/plain", b""),
        records[0],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )

    warc.write_record_archive(
        warc.read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    warc.write_warc_files(
        warc.read_archive(spark, str(tmp_path / "archive")), str(tmp_path / "out")
    )
    round_tripped = warc.read_warc_files(spark, str(tmp_path / "out")).collect()
    assert sorted(
        row.header + row.payload + b"\r\n\r\n" for row in round_tripped
    ) == sorted(records)
    assert sorted(
        pq.read_table(tmp_path / "archive" / "payloads")["payload"].to_pylist()
    ) == [b"", image]

    # Deliberately truncate a file to simulate corruption.
    (tmp_path / "cut.warc").write_bytes(records[0][:-9])
    with pytest.raises(Exception, match="damaged record"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


@pytest.mark.parametrize("column", ["payload", "digest"])
def test_corrupt_or_missing_payload_raises(spark, tmp_path, column):
    warc.write_page_archive(pages(spark, PAGES[:1]), str(tmp_path), NOON)
    for file in (tmp_path / "payloads").glob("*.parquet"):
        stored = pq.read_table(file).to_pydict()
        pq.write_table(pa.table({**stored, column: [b"changed by the test"]}), file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or altered payload"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_digest_collision_raises_instead_of_merging_payloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "_sha256", lambda payload: substring(payload, 1, 1))
    records = create_local_dataframe(
        spark,
        [(b"", b"same start"), (None, b"same first byte")],
        "header binary, payload binary",
    )
    with pytest.raises(Exception, match="different payloads share the digest"):
        warc.write_record_archive(records, str(tmp_path))
    with pytest.raises(InvalidInputError, match="not a complete archive"):
        warc.read_archive(spark, str(tmp_path))
    with pytest.raises(InvalidInputError, match="already"):
        warc.write_record_archive(records, str(tmp_path))


@pytest.mark.parametrize("extra", [PAGES, None], ids=["pages", "no pages"])
def test_query_returns_metadata_for_every_record(
    spark, small_data_dir, tmp_path, extra
):
    sample_rows = [
        (row["page_id"] + 100, row["url"], row["html"])
        for row in read_table_rows(small_data_dir, "pages")
    ]
    rows = [*sample_rows, *extra] if extra else []
    write_table(
        tmp_path,
        "pages",
        [dict(zip(["page_id", "url", "html"], row)) for row in rows],
        small_data_dir,
    )
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)), expected_record_metadata(rows)
    )
