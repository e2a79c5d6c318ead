"""Ingest each order source as clean transactions and track rejected input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from ebbline.functions.numeric import money_sum
from ebbline.operators.cleaning import (
    VALID_OUTCOME,
    OUTCOMES,
    clean_orders,
    validation_outcome,
)
from ebbline.session import run_concurrently
from ebbline.sinks.reports import UNREADABLE_WORKBOOKS, snapshot_orders, write_report
from ebbline.sinks.tables import ParquetTables
from ebbline.sources.api_client import ApiSettings
from ebbline.sources.api_pages import ParsedPulls
from ebbline.sources.csv_files import read_order_files
from ebbline.sources.workbooks import read_workbooks
from ebbline.storage import stage

TRANSACTIONS_TABLE = "transactions"
REJECTS_TABLE = "rejects"


def ingest_api_orders(
    responses: DataFrame, output_dir: str, api_settings: ApiSettings = ApiSettings()
) -> DataFrame:
    """Return transactions from the accepted pages of live or logged responses. Write them and each pull's audit."""
    pulls = ParsedPulls.of(responses, api_settings.date_field, api_settings.max_pages)
    transactions = stage(clean_orders(pulls.orders()))
    snapshot_orders(transactions, pulls.audit(), output_dir)
    return transactions


def ingest_csv_orders(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the transactions and rejects tables, and return a per-file reconciliation of record counts."""
    records = stage(read_order_files(files).withColumn("outcome", validation_outcome()))
    outcome = col("outcome")
    store = ParquetTables(output_dir)
    tables = {
        TRANSACTIONS_TABLE: records.filter(outcome == VALID_OUTCOME).drop("outcome"),
        REJECTS_TABLE: records.filter(outcome != VALID_OUTCOME),
    }
    run_concurrently(
        files.sparkSession, [partial(store.replace, *table) for table in tables.items()]
    )

    with_empty_files = records.unionByName(
        files.select("file_name"), allowMissingColumns=True
    )
    return with_empty_files.groupBy("file_name").agg(
        count(outcome).alias("records"),
        *[count_if(outcome == name).alias(name) for name in OUTCOMES],
        money_sum(when(outcome == VALID_OUTCOME, col("sales_amount"))).alias(
            "kept_amount"
        ),
    )


def ingest_workbook_orders(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite and return the transactions table. Unreadable files are listed in a report."""
    orders, unreadable_files = read_workbooks(files)
    write_tasks = [
        partial(
            ParquetTables(output_dir).replace, TRANSACTIONS_TABLE, clean_orders(orders)
        ),
        partial(write_report, unreadable_files, output_dir, UNREADABLE_WORKBOOKS),
    ]
    return run_concurrently(files.sparkSession, write_tasks)[0]
