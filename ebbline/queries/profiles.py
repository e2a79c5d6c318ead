"""Profile orders using exact aggregations or approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import profiling, sketches
from ebbline.queries import inputs


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary: row and customer counts, date range, median monthly volume and amount statistics."""
    return profiling.dataset_profile(
        inputs.transactions(spark, data_dir), "order_lines"
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per calendar month, empty months included."""
    return profiling.monthly_volume(inputs.transactions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by month for each monthly acquisition cohort."""
    return profiling.cohort_retention(inputs.transactions(spark, data_dir))


def recency_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency and churn status as of the reference date."""
    return profiling.recency_status(inputs.transactions(spark, data_dir))


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of days since the last purchase, with 40 equal-width bins."""
    return profiling.recency_histogram(recency_status(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and churned customers as of the reference date."""
    return profiling.class_balance(recency_status(spark, data_dir))


def approx_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile orders per month and overall, approximating customer counts and median amounts to reduce cost."""
    return sketches.approx_order_profile(inputs.transactions(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers with a purchase in the trailing 90 days, for each date."""
    return sketches.approx_active_customers(inputs.transactions(spark, data_dir))
