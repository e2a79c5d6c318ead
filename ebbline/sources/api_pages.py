"""Parse responses from the paginated order API, decide which pages to accept and extract their transactions.

A pull is read as a sequential client would paginate it: from page 1 up to the first page that is missing, failed,
malformed, empty or short. Logged responses may be out of order or duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from ebbline.functions.columns import evaluate_once
from ebbline.functions.json_text import list_items, object_fields, parse_json_value
from ebbline.functions.parsing import parse_id, parse_instant, parse_number
from ebbline.operators.joins import GroupStats
from ebbline.session import spread
from ebbline.storage import materialize, stage

MAX_PAGES = 10_000
DATE_FIELD = "created_at"
PAGE_KEY = ["pull_id", "page_no"]
FULL_PAGE = "full"
PAGE_SCHEMA = (
    "pull_id long, page_no int, verdict string, size int, "
    "records array<struct<id: string, time: string, amount: string>>"
)


def parse_pages(
    responses: DataFrame, date_field: str = DATE_FIELD, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Parse each response into a row with its ``records``, their count ``size`` and a per-page status ``verdict``.

    The verdict is independent of the session configuration. Page numbers outside 1 to ``max_pages`` become null.
    """
    valid_page_no = when(col("page_no").between(1, max_pages), col("page_no"))
    metadata_columns = [*PAGE_KEY, "page_limit", "http_status"]
    value = col("value")
    orders_json = when(
        value.startswith("{"), object_fields(value, ["data"])["data"]
    ).otherwise(value)
    pages = (
        spread(responses, *PAGE_KEY)
        .withColumn("page_no", valid_page_no)
        .select(
            *metadata_columns,
            evaluate_once(value=parse_json_value(col("response_body"))),
        )
        .select(*metadata_columns, evaluate_once(value=orders_json))
        .select(
            *metadata_columns,
            evaluate_once(records=_extract_records(list_items(value), date_field)),
        )
    )

    record_count = array_size("records")
    http_status = col("http_status")
    verdict = (
        when(http_status.isNull() | (http_status >= 400), "failed")
        .when(record_count.isNull(), "malformed")
        .when(record_count == 0, "empty")
        .when(record_count < col("page_limit"), "short")
        .otherwise(FULL_PAGE)
    )
    return pages.select(
        *PAGE_KEY, verdict.alias("verdict"), record_count.alias("size"), "records"
    )


def resolve_pagination(pages: DataFrame, first_page: Column | int = 1) -> DataFrame:
    """Drop ``records``, deduplicate the pages and flag whether a client ``reached`` and ``accepted`` each one.

    A page is reached if every preceding page is present and full. The window processes one narrow row per
    page number, so its size is bounded by the maximum page count regardless of response size.
    """
    preceding_window = (
        Window.partitionBy("pull_id")
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_full_count = count(when(col("verdict") == FULL_PAGE, col("page_no"))).over(
        preceding_window
    )
    reached = prior_full_count.eqNullSafe(col("page_no") - first_page)
    resolved_pages = pages.drop("records").distinct().withColumn("reached", reached)
    return resolved_pages.withColumn(
        "accepted", col("reached") & col("verdict").isin(FULL_PAGE, "short")
    )


def audit_pulls(responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return each pull's stop reason, stop page and counts of accepted pages and records."""
    return _build_pull_audit(
        resolve_pagination(parse_pages(responses, max_pages=max_pages)), max_pages
    )


def extract_orders(pages: DataFrame) -> DataFrame:
    """Explode parsed pages into rows of ``pull_id``, ``customer_id``, UTC ``invoice_date`` and ``sales_amount``.

    An unparseable ID or timestamp becomes null, and a missing, unparseable or negative amount becomes 0.
    """
    typed_columns = evaluate_once(
        customer_id=parse_id(col("id")),
        invoice_date=parse_instant(col("time")),
        sales_amount=greatest(lit(0.0), parse_number(col("amount"))),
    )
    return pages.select("pull_id", inline("records")).select("pull_id", typed_columns)


@dataclass(frozen=True)
class ParsedPulls:
    """Parsed API responses and their resolved pagination, computed once for reuse.

    Attributes:
        pages: One row per response, with a unique ID in ``response``.
        walked: One row per distinct page, with its response count (``copies``) and lowest response ID (``first``).
    """

    pages: DataFrame
    walked: DataFrame
    max_pages: int

    @classmethod
    def of(
        cls,
        responses: DataFrame,
        date_field: str = DATE_FIELD,
        max_pages: int = MAX_PAGES,
    ) -> ParsedPulls:
        """Parse and materialize live or logged responses."""
        parsed = parse_pages(responses, date_field, max_pages)
        pages = stage(parsed.withColumn("response", monotonically_increasing_id()))
        aggs = count("*").alias("copies"), F.min("response").alias("first")
        return cls(
            pages,
            materialize(
                resolve_pagination(
                    pages.groupBy(*PAGE_KEY, "verdict", "size").agg(*aggs)
                )
            ),
            max_pages,
        )

    def audit(self) -> DataFrame:
        """See :func:`audit_pulls`."""
        return _build_pull_audit(self.walked, self.max_pages)

    def orders(self) -> DataFrame:
        """Deduplicate the accepted pages and return their orders.

        Only rejected and duplicate pages need a lookup. It is usually small enough to broadcast, avoiding a shuffle.
        """
        kept_response_id = (
            when(col("accepted"), col("first")).otherwise(-1).alias("kept")
        )
        page_stats = GroupStats.compute(
            self.walked.filter("NOT accepted OR copies > 1").select(
                *PAGE_KEY, kept_response_id
            ),
            PAGE_KEY,
        )
        lookup = (
            broadcast(page_stats.table) if page_stats.is_small else page_stats.table
        )
        joined = self.pages.dropna(subset=PAGE_KEY).join(lookup, PAGE_KEY, "left")
        return extract_orders(joined.filter("kept IS NULL OR kept = response"))


def read_api_orders(
    responses: DataFrame, date_field: str = DATE_FIELD, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the orders from the accepted pages; see :func:`extract_orders`."""
    return ParsedPulls.of(responses, date_field, max_pages).orders()


def _build_pull_audit(resolved_pages: DataFrame, max_pages: int) -> DataFrame:
    reached = col("reached")
    accepted = col("accepted")
    verdict = col("verdict")
    full_page_count = count_if(reached & (verdict == FULL_PAGE))
    fallback_reason = when(full_page_count == max_pages, "max_pages").otherwise(
        "missing"
    )
    return resolved_pages.groupBy("pull_id").agg(
        coalesce(
            F.max(when(reached & (verdict != FULL_PAGE), verdict)), fallback_reason
        ).alias("stop_reason"),
        least(full_page_count + 1, lit(max_pages)).cast("int").alias("stop_page"),
        count_if(accepted).alias("pages_accepted"),
        F.sum(when(accepted, col("size")).otherwise(0)).alias("records"),
    )


def _extract_records(items: Column, date_field: str) -> Column:
    """Extract each order's customer ID, timestamp and amount as strings, using the first non-null source field."""
    field_names = dict.fromkeys(
        [
            "customer",
            "customer.id",
            "customer_id",
            date_field,
            "order_date",
            "total",
            "amount",
        ]
    )

    def coalesce_fields(order: Column) -> Column:
        nested_id = object_fields(order["customer"], ["id"])["id"]
        return struct(
            coalesce(nested_id, order["customer.id"], order["customer_id"]).alias("id"),
            coalesce(order[date_field], order["order_date"]).alias("time"),
            coalesce(order["total"], order["amount"]).alias("amount"),
        )

    return transform(
        transform(items, lambda item: object_fields(item, field_names)), coalesce_fields
    )
