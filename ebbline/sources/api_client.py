"""Pull orders from a live endpoint into a response log, which is then read like any other response log."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from ebbline.errors import IncompleteFetchError
from ebbline.functions.temporal import to_utc_ntz
from ebbline.kernels.paging import Transport, fetch_pages, http_get
from ebbline.sources.api_pages import DATE_FIELD, FULL_PAGE, MAX_PAGES, parse_pages
from ebbline.sources.tables import SCHEMAS
from ebbline.storage import join_path, new_shared_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ApiSettings:
    """Connection settings for the order API.

    Attributes:
        base_url: Scheme and host of the API.
        api_key: Bearer token. Never included in query plans, logs or stored responses.
        from_date: Optional start of the period to pull.
        to_date: Optional end of the period to pull.
        require_complete: Fail if a pull is incomplete, instead of continuing with the pages before it stopped.
        connections: Maximum number of concurrent requests.
        retry_waits: Backoff in seconds before each retry of a page.
        transport: Sends one request. Override it to use a proxy or another HTTP client.
    """

    base_url: str | None = None
    api_key: str | None = field(default=None, repr=False)
    from_date: str | None = None
    to_date: str | None = None
    path: str = "/v1/orders"
    page_size: int = 5_000
    max_pages: int = MAX_PAGES
    date_field: str = DATE_FIELD
    timeout_seconds: float = 30
    require_complete: bool = False
    connections: int = 8
    retry_waits: tuple[float, ...] = (1, 5)
    transport: Transport = http_get

    @property
    def enabled(self) -> bool:
        """Whether the API is enabled, which requires both a base URL and an API key."""
        return bool(self.base_url and self.api_key)

    @property
    def url(self) -> str:
        """The request URL with every query parameter except the page number."""
        params = {"limit": self.page_size, "from": self.from_date, "to": self.to_date}
        return f"{self.base_url.rstrip('/')}{self.path}?{urlencode({k: v for k, v in params.items() if v})}"


def pull_responses(spark: SparkSession, api: ApiSettings) -> DataFrame:
    """Fetch pages on the executors until a page is not full, and return the logged responses.

    The page count is unknown, so pages are requested in batches of increasing size. Each batch is persisted
    to the shared folder immediately, so downstream stages and their retries never call the API again.
    """
    fetch = partial(
        fetch_pages,
        url=api.url,
        headers={"Authorization": f"Bearer {api.api_key}"},
        timeout=api.timeout_seconds,
        retry_waits=api.retry_waits,
        transport=api.transport,
    )
    pull_metadata = {
        "pull_id": lit(time.time_ns()),
        "page_limit": lit(api.page_size),
        "fetched_at": to_utc_ntz(current_timestamp()),
    }
    reader = spark.read.schema(SCHEMAS["order_api_pages"])
    folder = new_shared_path(spark, "api-pull")
    batch_paths = []
    start_page = 1
    stop_row = None
    while stop_row is None and start_page <= api.max_pages:
        end_page = min(
            start_page + max(api.connections, start_page // 4), api.max_pages + 1
        )
        page_numbers = spark.range(
            start_page, end_page, numPartitions=api.connections
        ).selectExpr("int(id) AS page_no")
        responses = page_numbers.mapInArrow(
            fetch, "page_no int, http_status int, response_body string"
        )
        batch_paths.append(join_path(folder, f"from-page-{start_page}"))
        responses.withColumns(pull_metadata).write.parquet(batch_paths[-1])

        pages = parse_pages(
            reader.parquet(batch_paths[-1]), api.date_field, api.max_pages
        )
        stop_row = (
            pages.filter(col("verdict") != FULL_PAGE)
            .select("page_no", "verdict")
            .orderBy("page_no")
            .first()
        )
        start_page = end_page

    stop_page, stop_reason = stop_row or (api.max_pages, "max_pages")
    if stop_reason not in ("short", "empty"):
        if api.require_complete:
            raise IncompleteFetchError(
                f"the pull broke off at page {stop_page}: {stop_reason}"
            )
        log.warning(
            "The pull broke off at page %d (%s), so later orders are missing",
            stop_page,
            stop_reason,
        )
    return reader.parquet(*batch_paths)
