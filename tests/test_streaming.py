"""Streaming results must match batch results regardless of arrival order or where a run is interrupted."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ebbline.queries import streams, streams_sql
from ebbline.sinks import batch_tables
from ebbline.sinks.batch_tables import BatchTable, KeyedTable
from ebbline.sources.folders import watch_folder
from ebbline.streaming.ingest import CsvIngestStream
from tests import plain_readers
from tests.awkward_data import write_table
from tests.support import assert_matches_sql, assert_same_rows, read_table_rows


def run_incrementally(spark, query, table, batches, work_dir, template_dir):
    """Write input batches one at a time, restarting the query for each, and return the final result."""
    for batch_id, rows in enumerate(batches):
        write_table(work_dir / "data", table, rows, template_dir, part=batch_id)
        result_df = query(spark, work_dir / "data", work_dir / "out")
    return result_df


def shuffled_thirds(rows):
    rows = random.Random(2).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def fail_at_commit(monkeypatch, after_marker):
    """Inject a failure just before the commit marker is written, or after it but before the stream checkpoints."""
    write_marker = batch_tables.touch

    def failing_touch(*args):
        if after_marker:
            write_marker(*args)
        raise OSError("stopped by the test")

    monkeypatch.setattr(batch_tables, "touch", failing_touch)


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (streams.stream_customer_totals, "order_lines", streams_sql.CUSTOMER_TOTALS),
        (streams.stream_monthly_volume, "order_lines", streams_sql.MONTHLY_SALES),
        (streams.stream_activity_spells, "order_lines", streams_sql.ACTIVITY_SESSIONS),
        (streams.stream_model_monitor, "model_outputs", streams_sql.MONITORED_METRICS),
        (streams.stream_api_orders, "order_api_pages", None),
    ],
    ids=["totals", "months", "spells", "monitor", "api"],
)
def test_interrupted_batches_are_committed_exactly_once(
    spark, small_data_dir, tmp_path, query, table, sql
):
    rows = read_table_rows(small_data_dir, table)
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    for batch_id, batch in enumerate(shuffled_thirds(rows)):
        write_table(input_dir, table, batch, small_data_dir, part=batch_id)
        if batch_id < 2:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="by the test"
            ):
                fail_at_commit(patch, after_marker=batch_id == 1)
                query(spark, input_dir, output_dir)
        result_df = query(spark, input_dir, output_dir)
    if sql:
        assert_matches_sql(result_df, small_data_dir, sql)
    else:
        assert_same_rows(result_df, plain_readers.read_api_transactions(rows))


def test_clean_orders_stream_resumes_after_restart(spark, small_data_dir, tmp_path):
    batches = [*shuffled_thirds(read_table_rows(small_data_dir, "order_lines")), []]
    result_df = run_incrementally(
        spark,
        streams.stream_clean_orders,
        "order_lines",
        batches,
        tmp_path,
        small_data_dir,
    )
    assert_matches_sql(result_df, small_data_dir, streams_sql.LINE_OUTCOMES)


def test_each_stored_csv_file_is_ingested_once(spark, data_dir, tmp_path):
    files = read_table_rows(data_dir, "order_csv_files")
    batches = shuffled_thirds(files)
    result_df = run_incrementally(
        spark, streams.stream_csv_ingest, "order_csv_files", batches, tmp_path, data_dir
    )
    valid_lines = filter(plain_readers.is_kept, plain_readers.read_csv_lines(files))
    assert_same_rows(
        result_df, [(line[0], line[7], line[5], line[9]) for line in valid_lines]
    )


def test_ingests_csv_files_from_watched_directory(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    job = CsvIngestStream(spark, tmp_path / "out")
    (query,) = job.start(
        watch_folder(spark, landing_dir, "*.csv"), every="100 milliseconds"
    )
    try:
        for name, text in {
            "a": "",
            "b": "CustomerID,InvoiceDate\n1,1/1/2024 0:00",
            "c": "InvoiceDate\n",
        }.items():
            (landing_dir / f"{name}.partial").write_text(text)
            (landing_dir / f"{name}.csv").hardlink_to(landing_dir / f"{name}.partial")
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        (row.file_name, row.customer_id) for row in job.transactions().collect()
    ] == [("b.csv", 1)]


def test_late_order_line_merges_two_sessions(spark, small_data_dir, tmp_path):
    def make_order_line(day):
        timestamp = datetime(2024, 1, 1) + timedelta(days=day)
        return {
            "customer_id": 1,
            "invoice_date": timestamp,
            "received_at": timestamp,
            "quantity": 1.0,
            "unit_price": 2.0,
        }

    for batch_id, (days, expected_frequencies) in enumerate(
        [([0, 91, 182], [1, 1, 1]), ([1], [3, 1])]
    ):
        write_table(
            tmp_path / "data",
            "order_lines",
            [make_order_line(day) for day in days],
            small_data_dir,
            part=batch_id,
        )
        sessions = sorted(
            streams.stream_activity_spells(
                spark, tmp_path / "data", tmp_path / "out"
            ).collect()
        )
        assert [row.frequency for row in sessions] == expected_frequencies
    assert [row.lapsed for row in sessions] == [True, False]


def test_buffers_out_of_order_pages_and_stops_at_final_page(
    spark, small_data_dir, tmp_path
):
    def make_page(page_no, size=2):
        body = json.dumps(
            [{"customer_id": page_no, "order_date": "2024-01-01 00:00:00"}] * size
        )
        return {
            "pull_id": 1,
            "page_no": page_no,
            "page_limit": 2,
            "http_status": 200,
            "response_body": body,
        }

    batches = [
        ([make_page(2), make_page(5), make_page(2)], []),
        ([make_page(1), make_page(2), make_page(4, size=1)], [1, 1, 2, 2]),
        ([make_page(3), make_page(1)], [1, 1, 2, 2, 3, 3, 4]),
        ([make_page(4, size=1), make_page(5), make_page(6)], [1, 1, 2, 2, 3, 3, 4]),
    ]
    for batch_id, (pages, expected_ids) in enumerate(batches):
        write_table(
            tmp_path / "data", "order_api_pages", pages, small_data_dir, part=batch_id
        )
        result_df = streams.stream_api_orders(
            spark, tmp_path / "data", tmp_path / "out"
        )
        assert sorted(row.customer_id for row in result_df.collect()) == expected_ids


def test_pages_blocked_by_missing_page_are_buffered_once(
    spark, small_data_dir, tmp_path
):
    full_page = {
        "pull_id": 1,
        "page_limit": 1,
        "http_status": 200,
        "response_body": "[1]",
    }
    batches = [[{**full_page, "page_no": page_no}] for page_no in (2, 3, 2)]
    assert run_incrementally(
        spark,
        streams.stream_api_orders,
        "order_api_pages",
        batches,
        tmp_path,
        small_data_dir,
    ).isEmpty()
    buffered_df = spark.read.parquet(
        *map(str, tmp_path.glob("out/tables/waiting_pages/data/*"))
    )
    assert sorted(row.page_no for row in buffered_df.collect()) == [2, 3]


def test_append_is_idempotent_and_earlier_versions_stay_readable(spark, tmp_path):
    table = BatchTable(spark, tmp_path, "id long")
    assert table.read().count() == 0
    for batch_id, row_count in [(0, 2), (1, 3), (1, 99)]:
        table.append(spark.range(row_count), batch_id)
    table.replace(spark.range(1), 2)
    assert [
        table.read(before_batch_id).count() for before_batch_id in (1, 2, None)
    ] == [2, 5, 1]


def test_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id long, batch int", ["id"], compact_after=2)
    for batch_id in range(6):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
            batch_id,
        )
        assert_same_rows(
            table.read(), [(key, min(key, batch_id)) for key in range(batch_id + 2)]
        )
    assert [commit.kind for commit in table.commits()].count("whole") == 2
    assert [
        int(folder.rpartition("/")[2][:12]) for folder in table.expired_folders()
    ] == [0, 1, 2, 3]
