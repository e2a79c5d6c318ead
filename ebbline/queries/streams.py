"""Run each streaming job over the available files of its source table and return the stored output.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run.
"""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline.operators.cleaning import VALID_OUTCOME, TRANSACTION_COLUMNS
from ebbline.queries import inputs
from ebbline.sources.tables import stream_table
from ebbline.streaming.aggregates import (
    CustomerTotalsStream,
    ModelMonitorStream,
    MonthlyVolumeStream,
)
from ebbline.streaming.api_orders import ApiOrderStream
from ebbline.streaming.ingest import CleanOrderStream, CsvIngestStream
from ebbline.streaming.job import StreamJob
from ebbline.streaming.spells import ActivitySessionStream

Job = TypeVar("Job", bound=StreamJob)


def stream_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every ingested order line with its outcome, as the union of the transactions and rejects tables."""
    job = _run_until_caught_up(
        CleanOrderStream, "order_lines", spark, data_dir, output_dir
    )
    order_lines = (
        job.transactions()
        .withColumn("outcome", lit(VALID_OUTCOME))
        .unionByName(job.rejects())
    )
    id_columns = [
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "received_at",
    ]
    return order_lines.select(*id_columns, "sales_amount", "outcome")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each available CSV file exactly once and return all transactions."""
    job = _run_until_caught_up(
        CsvIngestStream, "order_csv_files", spark, data_dir, output_dir
    )
    return job.transactions().select("file_name", *TRANSACTION_COLUMNS)


def stream_api_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the transactions emitted from API responses, which may be out of order or duplicated."""
    return _run_until_caught_up(
        ApiOrderStream, "order_api_pages", spark, data_dir, output_dir
    ).transactions.read()


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's purchases, spend and churn status, updated incrementally from order lines."""
    return _run_until_caught_up(
        CustomerTotalsStream, "order_lines", spark, data_dir, output_dir
    ).status()


def stream_monthly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly transaction counts and sales, with past months updated for late-arriving order lines."""
    return _run_until_caught_up(
        MonthlyVolumeStream, "order_lines", spark, data_dir, output_dir
    ).table.read()


def stream_activity_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's activity sessions, showing when they were active, lapsed and reactivated."""
    return _run_until_caught_up(
        ActivitySessionStream, "order_lines", spark, data_dir, output_dir
    ).spells()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's confusion matrix, F1 and calibration, updated incrementally from labelled scores."""
    return _run_until_caught_up(
        ModelMonitorStream, "model_outputs", spark, data_dir, output_dir
    ).table.read()


def _run_until_caught_up(
    kind: type[Job],
    table: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> Job:
    job = kind(spark, inputs.resolve_output_dir(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, table))
    return job
