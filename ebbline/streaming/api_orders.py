"""Emit API orders in page order, handling out-of-order and duplicate responses.

Pending pages are buffered in a table, one row per page, rather than in per-pull state, which would send all
records of a large pull to a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if
from pyspark.sql.streaming import DataStreamWriter

from ebbline.operators.cleaning import clean_orders
from ebbline.plans.ingest import TRANSACTIONS_TABLE
from ebbline.session import run_concurrently
from ebbline.sinks.batch_tables import BatchTable, KeyedTable
from ebbline.sources.api_client import ApiSettings
from ebbline.sources.api_pages import (
    FULL_PAGE,
    PAGE_KEY,
    PAGE_SCHEMA,
    extract_orders,
    parse_pages,
    resolve_pagination,
)
from ebbline.storage import materialize
from ebbline.streaming.job import StreamJob

_TRANSACTION_SCHEMA = (
    "pull_id long, customer_id long, invoice_date timestamp_ntz, sales_amount double"
)
_PROGRESS_SCHEMA = "pull_id long, next_page long, stopped boolean"


class ApiOrderStream(StreamJob):
    """Appends each page's transactions once all earlier pages of its pull have arrived and are full.

    Attributes:
        transactions: The transactions emitted so far.
        progress: The next expected page of each pull, and whether the pull has ``stopped``.
        waiting: Buffer of parsed out-of-order pages. Pages that ``progress`` has moved past are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, api: ApiSettings = ApiSettings()
    ) -> None:
        super().__init__(spark, folder)
        self.api = api
        self.transactions = BatchTable(
            spark, self._path(TRANSACTIONS_TABLE), _TRANSACTION_SCHEMA
        )
        self.progress = KeyedTable(
            spark, self._path("pulls"), _PROGRESS_SCHEMA, ["pull_id"]
        )
        self.waiting = BatchTable(spark, self._path("waiting_pages"), PAGE_SCHEMA)

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [self._per_batch(stream_df, "api_orders", self._store)]

    def _store(self, responses_df: DataFrame, batch_id: int) -> None:
        """Advance each pull's pagination. Tables are read as of before this batch, so replays are idempotent."""
        buffered_df = self.waiting.read(before=batch_id)
        pages_df = materialize(
            parse_pages(responses_df, self.api.date_field, self.api.max_pages)
        ).unionByName(buffered_df)
        unprocessed_df = (
            pages_df.join(self.progress.read(before=batch_id), "pull_id", "left")
            .fillna({"next_page": 1, "stopped": False})
            .filter(~col("stopped") & (col("page_no") >= col("next_page")))
        )
        resolved_df = materialize(resolve_pagination(unprocessed_df, col("next_page")))

        is_reached = col("reached")
        is_full = col("verdict") == FULL_PAGE
        progress_df = resolved_df.groupBy("pull_id").agg(
            (F.min("next_page") + count_if(is_reached & is_full)).alias("next_page"),
            bool_or(is_reached & ~is_full).alias("stopped"),
        )
        pending_df = resolved_df.filter(~is_reached).join(
            progress_df.filter("stopped"), "pull_id", "left_anti"
        )
        transactions_df = clean_orders(
            extract_orders(
                _select_distinct_pages(pages_df, resolved_df.filter("accepted"))
            )
        )
        writes = [
            partial(self.transactions.append, transactions_df, batch_id),
            partial(self.progress.upsert, progress_df, batch_id),
            partial(self._keep_waiting, pages_df, pending_df, buffered_df, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def _keep_waiting(
        self,
        pages_df: DataFrame,
        pending_df: DataFrame,
        buffered_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Append new pending pages to the buffer, compacting it only when most of its rows are no longer pending."""
        new_pending_df = pending_df.join(buffered_df, PAGE_KEY, "left_anti")
        if (
            buffered_df.count()
            > 2 * buffered_df.join(pending_df, PAGE_KEY, "left_semi").count()
        ):
            self.waiting.replace(_select_distinct_pages(pages_df, pending_df), batch_id)
        elif not new_pending_df.isEmpty():
            self.waiting.append(
                _select_distinct_pages(pages_df, new_pending_df), batch_id
            )


def _select_distinct_pages(pages_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return pages_df.join(keys_df, PAGE_KEY, "left_semi").dropDuplicates(PAGE_KEY)
