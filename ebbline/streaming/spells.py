"""Sessionize purchases: an inactivity gap longer than the churn period starts a new session (spell).

Spark's session windows need a watermark to emit results, and would drop a late order line that bridges two
sessions. Instead, each micro-batch is merged with the stored sessions of the customers it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter

from ebbline.config import CHURN_DAYS
from ebbline.functions.numeric import money_sum
from ebbline.functions.temporal import timestamp_ntz_literal, full_days_between
from ebbline.operators.anchors import compute_anchors
from ebbline.operators.cleaning import clean_orders
from ebbline.sinks.batch_tables import KeyedTable
from ebbline.storage import materialize
from ebbline.streaming.job import StreamJob

_NAME = "activity_spells"
_SCHEMA = "customer_id long, spell_start timestamp_ntz, spell_end timestamp_ntz, frequency long, monetary double"


class ActivitySessionStream(StreamJob):
    """Maintains a table with one row per customer and session from a stream of order lines."""

    def __init__(
        self, spark: SparkSession, folder: str, churn_days: int = CHURN_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self.churn_days = churn_days
        self.table = KeyedTable(spark, self._path(_NAME), _SCHEMA, ["customer_id"])

    def spells(self) -> DataFrame:
        """Return the stored sessions with a ``lapsed`` flag, as of the latest transaction across all customers."""
        sessions_df = self.table.read()
        reference_time = compute_anchors(
            sessions_df, self.churn_days, "spell_end", allow_empty=True
        ).reference
        return sessions_df.withColumn(
            "lapsed",
            full_days_between(col("spell_end"), timestamp_ntz_literal(reference_time))
            > self.churn_days,
        )

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        event_time = col("invoice_date")
        purchases_df = clean_orders(stream_df).select(
            "customer_id",
            event_time.alias("spell_start"),
            event_time.alias("spell_end"),
            lit(1).alias("frequency"),
            col("sales_amount").alias("monetary"),
        )
        return [self._per_batch(purchases_df, _NAME, self._store)]

    def _store(self, purchases_df: DataFrame, batch_id: int) -> None:
        # Purchases in the same date bucket are close enough to always share a session. Pre-aggregating them
        # leaves only a few rows per year for the window below, even for the most active customer.
        date_bucket = floor(
            unix_date(col("spell_start").cast("date")) / (self.churn_days + 1)
        )
        partial_sessions_df = materialize(
            _merge_sessions(purchases_df.withColumn("part", date_bucket))
        )
        existing_sessions_df = self.table.read(before=batch_id).join(
            partial_sessions_df, "customer_id", "left_semi"
        )

        customer_window = Window.partitionBy("customer_id").orderBy("spell_start")
        previous_end = F.max("spell_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            full_days_between(previous_end, col("spell_start")) > self.churn_days
        )
        flagged_df = partial_sessions_df.unionByName(existing_sessions_df).withColumn(
            "follows_lapse", is_new_session
        )
        self.table.upsert(
            _merge_sessions(
                flagged_df.withColumn(
                    "part", count_if("follows_lapse").over(customer_window)
                )
            ),
            batch_id,
        )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge rows into one session per customer and ``part``."""
    merged_df = sessions_df.groupBy("customer_id", "part").agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("frequency").alias("frequency"),
        money_sum(col("monetary")).alias("monetary"),
    )
    return merged_df.drop("part")
