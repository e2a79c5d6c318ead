"""Tests for the paginated order API: logged responses, live pulls with a stub transport, and source selection."""

import io
import json
from dataclasses import replace
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark.sql.functions import coalesce, col, concat, lit, repeat, when

from ebbline.errors import NoSourceError, IncompleteFetchError
from ebbline.kernels.paging import http_get
from ebbline.operators import joins
from ebbline.plans.ingest import ingest_api_orders
from ebbline.queries import orders
from ebbline.session import create_local_dataframe
from ebbline.sinks.reports import (
    API_SNAPSHOT,
    PULL_AUDIT,
    UNREADABLE_WORKBOOKS,
    read_report,
)
from ebbline.sources.api_client import ApiSettings, pull_responses
from ebbline.sources.api_pages import audit_pulls, read_api_orders
from ebbline.sources.loader import OrderSources, load_orders
from tests import plain_readers
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_report_rows,
    read_table_rows,
)

RESPONSE_SCHEMA = (
    "pull_id long, page_no int, page_limit int, http_status int, response_body string"
)
ORDER = {"customer": {"id": 1}, "created_at": "2024-01-01T00:00:00Z", "total": 2.5}
FULL = json.dumps([ORDER] * 2)
SHORT = json.dumps({"page": 1, "data": [ORDER]})

# Dummy URL and token; these tests make no network requests.
URL = "https://shop.invalid/"
TOKEN = "made-up-token"


def test_logged_responses_match_reference_client(spark, data_dir, tmp_path):
    responses = read_table_rows(data_dir, "order_api_pages")
    assert_same_rows(
        orders.api_pull_audit(spark, data_dir),
        [row for row, _ in plain_readers.replay_pagination(responses)],
    )
    transactions = orders.ingest_api_orders(spark, data_dir, tmp_path)
    assert_same_rows(transactions, plain_readers.read_api_transactions(responses))
    expected_snapshot = transactions.drop("pull_id")
    assert_same_rows(
        read_report(spark, tmp_path, API_SNAPSHOT, expected_snapshot.schema),
        expected_snapshot,
    )


def test_audit_reports_pagination_stop_reasons(spark):
    pulls = {
        ("short", 2, 2, 3): [
            (2, 200, SHORT),
            (1, 200, FULL),
            (1, 200, FULL),
            (3, 200, FULL),
        ],
        ("missing", 2, 1, 2): [(0, 200, FULL), (1, 302, FULL), (3, 200, FULL)],
        ("missing", 1, 0, 0): [(-1, 500, None), (0, 200, FULL), (9, 200, FULL)],
        ("failed", 2, 1, 2): [(1, 200, FULL), (2, 400, FULL), (3, 200, SHORT)],
        ("failed", 1, 0, 0): [(1, None, None)],
        ("empty", 1, 0, 0): [(1, 200, ' {"data": []} '), (2, 200, FULL)],
        ("max_pages", 3, 3, 6): [(page, 200, FULL) for page in (1, 2, 3, 4)],
        ("missing", 2, 1, 3): [(1, 200, '[null, 5, "x"]')],
    }
    rows = [
        (pull, page, 2, status, body)
        for pull, pages in enumerate(pulls.values())
        for page, status, body in pages
    ]
    audit = audit_pulls(
        create_local_dataframe(spark, rows, RESPONSE_SCHEMA), max_pages=3
    )
    assert_same_rows(audit, [(pull, *outcome) for pull, outcome in enumerate(pulls)])


def test_pagination_stops_at_max_pages(spark, tmp_path):
    responses = create_local_dataframe(
        spark,
        [(1, page, 2, 200, FULL) for page in range(10_050, 0, -1)],
        RESPONSE_SCHEMA,
    )
    response_rows = [row.asDict() for row in responses.collect()]
    assert_same_rows(audit_pulls(responses), [(1, "max_pages", 10_000, 10_000, 20_000)])
    assert_same_rows(
        ingest_api_orders(responses, tmp_path),
        plain_readers.read_api_transactions(response_rows),
    )


def test_body_without_valid_record_array_is_malformed(spark):
    # Synthetic response bodies, each malformed in a different way.
    bodies = [
        None,
        "",
        "null",
        "7",
        '"[1]"',
        FULL[:-1],
        SHORT[:-1],
        "[1] x",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
    ]
    bodies += [
        '{"data": {"id": 1}}',
        '{"data": null}',
        '{"Data": [1]}',
        '{"data": "[1]"}',
        "<html>",
    ]
    bodies += [
        '[1],"end"',
        "[1]]",
        '{"data": [1]}}',
        r'"\u005b1]"',
        r'{"data": "\u005B1]"}',
        '["a\tb"]',
        "[01]",
    ]
    audit = audit_pulls(
        create_local_dataframe(
            spark,
            [(pull, 1, 2, 200, body) for pull, body in enumerate(bodies)],
            RESPONSE_SCHEMA,
        )
    )
    assert [
        bodies[row.pull_id] for row in audit.collect() if row.stop_reason != "malformed"
    ] == []


def test_parses_pages_with_duplicate_keys_deep_nesting_and_large_values(spark):
    order = '"customer_id": 7, "order_date": "2024-01-01 00:00:00"'
    notes = ['"a", "note": "b", "total": 1', "[" * 900 + "]" * 900, "9" * 2000]
    bodies = [
        lit(f'{{"data": 5, "data": [{{"note": {note}, {order}, "total": 2}}]}}')
        for note in notes
    ]
    large_note = repeat(col("id").cast("string"), 140 << 20)
    bodies.append(concat(lit('[{"note": "'), large_note, lit(f'", {order}}}]')))
    body = coalesce(
        *[when(col("id") == pull, body) for pull, body in enumerate(bodies)]
    )
    page_exprs = [
        "id AS pull_id",
        "1 AS page_no",
        "2 AS page_limit",
        "200 AS http_status",
        "response_body",
    ]
    result = read_api_orders(
        spark.range(len(bodies))
        .withColumn("response_body", body)
        .selectExpr(*page_exprs)
    )
    assert sorted(result.drop("invoice_date").collect()) == [
        (0, 7, 2.0),
        (1, 7, 2.0),
        (2, 7, 2.0),
        (3, 7, 0.0),
    ]


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_skipping_pages_avoids_shuffle_within_broadcast_limit(
    spark, monkeypatch, configure, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = read_api_orders(
        create_local_dataframe(
            spark, [(0, page, 2, 200, FULL) for page in (1, 1, 2, 4)], RESPONSE_SCHEMA
        )
    )
    assert result.count() == 4 and (
        "hashpartitioning" in get_physical_plan(result)
    ) == (broadcast_limit == 0)


def test_record_fields_are_coalesced_in_priority_order(spark, tmp_path):
    time = "2024-01-01 12:00:00"
    zoned_time = "2024-01-01T14:00:00+02:00"
    records = [
        {
            "customer": {"id": 1},
            "customer.id": 9,
            "created_at": zoned_time,
            "total": "3.5",
            "amount": 9,
        },
        {
            "customer": None,
            "customer.id": 2.0,
            "customer_id": 9,
            "order_date": time,
            "total": None,
            "amount": 4,
        },
        {
            "customer": "guest",
            "customer_id": " 3 ",
            "created_at": None,
            "order_date": time,
            "total": -1,
        },
        {"customer_id": 2**63 - 1, "order_date": time, "total": "n/a", "amount": 9},
        {"customer_id": 5, "order_date": time, "total": True, "Total": 9},
        {"customer": {"id": "guest"}, "customer_id": 9, "order_date": time},
        {"customer_id": 9, "created_at": "pending", "order_date": time},
        {"Customer_ID": 9, "order_date": time},
        json.dumps({"customer_id": 9, "order_date": time}),
        {"customer": json.dumps({"id": 9}), "order_date": time},
    ]
    responses = create_local_dataframe(
        spark, [(0, 1, 99, 200, json.dumps(records))], RESPONSE_SCHEMA
    )
    result = ingest_api_orders(responses, tmp_path)
    assert read_api_orders(responses).count() == len(records)
    amounts = {1: 3.5, 2: 4.0, 3: 0.0, 2**63 - 1: 0.0, 5: 0.0}
    assert_same_rows(
        result,
        [
            (0, customer, datetime(2024, 1, 1, 12), amount)
            for customer, amount in amounts.items()
        ],
    )


def test_empty_input_produces_empty_typed_result_and_snapshot(spark, tmp_path):
    ingest_api_orders(
        create_local_dataframe(spark, [(0, 1, 2, 200, SHORT)], RESPONSE_SCHEMA),
        tmp_path,
    )
    result = ingest_api_orders(
        create_local_dataframe(spark, [], RESPONSE_SCHEMA), tmp_path
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "timestamp_ntz",
        "double",
    ]
    assert result.count() == len(read_report_rows(tmp_path, API_SNAPSHOT)) == 0


def test_live_pull_sends_expected_requests_retries_and_stops(spark, tmp_path):
    log_dir = str(tmp_path)
    bodies = {"full": FULL, "short": SHORT}

    def stub_transport(url, headers, timeout):
        page = int(url.rpartition("=")[2])
        with open(f"{log_dir}/{page}.log", "a") as log:
            is_first_attempt = log.tell() == 0
            print(json.dumps([url, headers, timeout]), file=log)
        return (
            (503, None)
            if page == 2 and is_first_attempt
            else (200, bodies["full" if page < 5 else "short"])
        )

    api = ApiSettings(
        URL,
        TOKEN,
        "2024-01-01",
        page_size=2,
        connections=3,
        retry_waits=(0,),
        transport=stub_transport,
    )
    responses = pull_responses(spark, api)
    assert tuple(audit_pulls(responses).first())[1:] == ("short", 5, 5, 9)

    calls = {
        int(path.stem): path.read_text().splitlines() for path in tmp_path.glob("*.log")
    }
    assert {page: len(lines) for page, lines in calls.items()} == {
        1: 1,
        2: 2,
        3: 1,
        4: 1,
        5: 1,
        6: 1,
    }
    url, headers, timeout = json.loads(calls[3][0])
    assert urlsplit(url)[:3] == ("https", "shop.invalid", "/v1/orders")
    assert parse_qs(urlsplit(url).query) == {
        "limit": ["2"],
        "from": ["2024-01-01"],
        "page": ["3"],
    }
    assert (headers, timeout) == ({"Authorization": f"Bearer {TOKEN}"}, 30)
    assert TOKEN not in repr(api) + repr(responses.collect())


@pytest.mark.parametrize("max_pages, reason", [(2, "max_pages"), (9, "failed")])
def test_incomplete_pull_is_logged_and_raises_with_require_complete(
    spark, caplog, max_pages, reason
):
    body = FULL
    api = ApiSettings(URL, TOKEN, page_size=2, max_pages=max_pages, connections=2)
    api = replace(
        api,
        transport=lambda url, *_: (
            (404, None) if url.endswith("page=3") else (200, body)
        ),
    )
    assert audit_pulls(pull_responses(spark, api), max_pages).first().records == 4
    assert reason in caplog.text
    with pytest.raises(IncompleteFetchError, match=reason):
        pull_responses(spark, replace(api, require_complete=True))


@pytest.mark.parametrize(
    "failure, expected",
    [
        (None, (200, SHORT)),
        (HTTPError(URL, 429, "slow down", None, None), (429, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_default_transport_converts_errors_to_responses(monkeypatch, failure, expected):
    def stub_urlopen(request, timeout):
        assert (request.full_url, request.unredirected_hdrs, timeout) == (
            URL,
            {"Authorization": TOKEN},
            30,
        )
        if failure:
            raise failure
        return addinfourl(io.BytesIO(SHORT.encode()), {}, URL, 200)

    monkeypatch.setattr("urllib.request.urlopen", stub_urlopen)
    assert http_get(URL, {"Authorization": TOKEN}, 30) == expected


def test_each_configuration_loads_first_usable_source(spark, data_dir):
    def summarize(setup, source, rows):
        customers, timestamps, amounts = zip(*rows)
        return (
            setup,
            source,
            len(rows),
            len(set(customers)),
            min(timestamps),
            max(timestamps),
            sum(amounts),
        )

    def get_valid_transactions(lines):
        return [
            (line[7], line[5], line[9]) for line in lines if plain_readers.is_kept(line)
        ]

    api_transactions = plain_readers.read_api_transactions(
        read_table_rows(data_dir, "order_api_pages")
    )
    expected = [
        summarize("all", "api", [row[1:] for row in api_transactions]),
        summarize(
            "files",
            "csv",
            get_valid_transactions(
                plain_readers.read_csv_lines(
                    read_table_rows(data_dir, "order_csv_files")
                )
            ),
        ),
        summarize(
            "workbooks",
            "xlsx",
            get_valid_transactions(
                plain_readers.read_workbook_lines(
                    read_table_rows(data_dir, "order_workbooks")
                )
            ),
        ),
    ]
    assert_same_rows(orders.load_orders(spark, data_dir), expected)


@pytest.mark.parametrize(
    "url, key, status, source",
    [
        (URL, TOKEN, 200, "api"),
        (URL, TOKEN, 401, "csv"),
        (URL, None, 200, "csv"),
        ("", TOKEN, 200, "csv"),
    ],
)
def test_falls_back_to_csv_when_api_is_unconfigured_or_fails(
    spark, tmp_path, url, key, status, source
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "orders.csv").write_text(
        "CustomerID,InvoiceDate\n1,1/1/2024 0:00"
    )
    response = (status, SHORT)
    sources = OrderSources.open(
        spark, tmp_path / "drop", ApiSettings(url, key, transport=lambda *_: response)
    )
    loaded = load_orders(sources, tmp_path / "out")
    assert (loaded.source, loaded.orders.count()) == (source, 1)
    assert (tmp_path / "out").exists() == bool(url and key)
    if url and key:
        assert read_report_rows(tmp_path / "out", PULL_AUDIT)[0]["stop_reason"] == (
            "short" if source == "api" else "failed"
        )


def test_switching_source_clears_stale_reports(spark, tmp_path):
    files = create_local_dataframe(
        spark, [("orders", b"CustomerID\n1")], "file_name string, file_bytes binary"
    )
    api_sources = OrderSources(
        api_responses=create_local_dataframe(
            spark, [(0, 1, 2, 200, SHORT)], RESPONSE_SCHEMA
        )
    )
    load_orders(OrderSources(workbooks=files), tmp_path)
    for sources, row_counts in [
        (api_sources, [1, 1, 0]),
        (OrderSources(csv_files=files), [0, 0, 0]),
    ]:
        load_orders(sources, tmp_path)
        assert [
            len(read_report_rows(tmp_path, name))
            for name in (API_SNAPSHOT, PULL_AUDIT, UNREADABLE_WORKBOOKS)
        ] == row_counts


@pytest.mark.parametrize("folder", [".", "absent"])
def test_raises_when_no_source_is_available(spark, tmp_path, folder):
    with pytest.raises(NoSourceError, match="no orders found"):
        load_orders(OrderSources.open(spark, tmp_path / folder), tmp_path / "out")
