"""Per-customer activity, labels, segments and features at the cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from ebbline.config import CHURN_DAYS, FREQUENCY_THRESHOLD
from ebbline.functions.temporal import timestamp_ntz_literal
from ebbline.operators import activity, features, rfm
from ebbline.operators.anchors import compute_anchors
from ebbline.plans.incremental import CustomerRefresh
from ebbline.queries import inputs
from ebbline.sources.tables import read_table
from ebbline.storage import materialize


def customer_table(
    spark: SparkSession,
    data_dir: str,
    churn_days: int = CHURN_DAYS,
    frequency_threshold: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Return activity, seasonal shares, RFM scores, segment and churn labels per customer with purchase history."""
    transactions = inputs.transactions(spark, data_dir)
    return features.customer_table(
        transactions, compute_anchors(transactions, churn_days), frequency_threshold
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime, recent and future purchases, seasonal shares, tenure and order value."""
    return inputs.load_activity(spark, data_dir).drop("churned")


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each customer churned after the cutoff, and whether they had already lapsed before it."""
    return activity.churn_labels(inputs.load_activity(spark, data_dir), CHURN_DAYS)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 model features and the churn label per customer. Raise if there are no transactions."""
    return features.feature_matrix(
        activity.customer_activity(
            *inputs.load_transactions_and_anchors(spark, data_dir, allow_empty=False)
        )
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary scores and segment using exact quintiles."""
    return rfm.rfm_scores(
        materialize(rfm.rfm_base(inputs.load_activity(spark, data_dir)))
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments using approximate quintiles, for a very large customer base."""
    return rfm.approx_rfm_scores(
        materialize(rfm.rfm_base(inputs.load_activity(spark, data_dir)))
    ).drop("RFM_sum")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of customers in each RFM segment."""
    return rfm.segment_distribution(rfm_segments(spark, data_dir))


def incremental_customer_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer activity table incrementally, one load per ``received_at`` year, skipping committed loads."""
    refresh = CustomerRefresh(spark, inputs.resolve_output_dir(spark, output_dir))
    order_lines = read_table(spark, data_dir, "order_lines")
    received_at = col("received_at")
    for year in sorted(order_lines.agg(collect_set(F.year(received_at))).first()[0]):
        in_year = received_at.between(
            timestamp_ntz_literal(datetime(year, 1, 1)),
            timestamp_ntz_literal(datetime.max.replace(year=year)),
        )
        refresh.merge(str(year), order_lines.filter(in_year))
    return refresh.customers.read()
