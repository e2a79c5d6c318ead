"""Running totals per customer, month and model.

Each is a streaming aggregation: rows are partially aggregated before the shuffle, the state store holds one
small row per key, and only the keys updated by a micro-batch are upserted into the table.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from ebbline.config import CHURN_DAYS
from ebbline.functions.numeric import money_sum
from ebbline.functions.temporal import month_label, month_number
from ebbline.operators.activity import customer_totals
from ebbline.operators.cleaning import clean_orders
from ebbline.operators.metrics import threshold_metrics
from ebbline.operators.profiling import with_recency_status
from ebbline.operators.scores import filter_labelled, probability_scores
from ebbline.sinks.batch_tables import KeyedTable
from ebbline.streaming.job import StreamJob


class AggregateStream(StreamJob):
    """Maintains ``table`` as a running aggregation of all input received so far."""

    name: str
    key: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, self._path(self.name), self.schema, [self.key])

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def _writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [self._upserting(self._aggregate(stream_df), self.name, self.table)]


class CustomerTotalsStream(AggregateStream):
    """Aggregates order lines into each customer's first and last purchase, line count and total spend."""

    name, key = "customer_totals", "customer_id"
    schema = "customer_id long, first_purchase timestamp_ntz, last_purchase timestamp_ntz, frequency long, monetary double"

    def status(self, churn_days: int = CHURN_DAYS) -> DataFrame:
        """Return the totals with ``recency`` and ``churned``.

        These are computed on read because any new order can change them for every customer.
        """
        return with_recency_status(self.table.read(), churn_days)

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return customer_totals(clean_orders(stream_df))


class MonthlyVolumeStream(AggregateStream):
    """Aggregates transactions and sales by invoice month; ``late_rows`` counts rows received in a later month."""

    name, key = "monthly_volume", "year_month"
    schema = "year_month string, n long, sales_amount double, late_rows long"

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        month = month_number(col("invoice_date"))
        monthly_df = (
            clean_orders(stream_df)
            .groupBy(month.alias("month"))
            .agg(
                count("*").alias("n"),
                money_sum(col("sales_amount")).alias("sales_amount"),
                count_if(month_number(col("received_at")) > month).alias("late_rows"),
            )
        )
        return monthly_df.withColumn("year_month", month_label(col("month")))


class ModelMonitorStream(AggregateStream):
    """Aggregates labelled model outputs into each model's confusion matrix, F1 and calibration."""

    name, key = "model_metrics", "model_name"
    schema = "model_name string, tp long, fp long, fn long, tn long, f1_05 double, mean_score double, churn_share double"

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return threshold_metrics(
            filter_labelled(probability_scores(stream_df)), [self.key]
        )
