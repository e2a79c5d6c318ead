"""Load, clean and validate orders."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline.operators import anchors, cleaning, profiling, validation
from ebbline.plans import ingest
from ebbline.queries import inputs
from ebbline.session import run_concurrently
from ebbline.sources import api_pages, csv_files, loader
from ebbline.sources.tables import read_table
from ebbline.storage import join_path


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API pull's pagination progress and stop reason to help detect incomplete pulls."""
    return api_pages.audit_pulls(read_table(spark, data_dir, "order_api_pages"))


def ingest_api_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract transactions from the logged API responses and write a CSV snapshot."""
    responses = read_table(spark, data_dir, "order_api_pages")
    return ingest.ingest_api_orders(
        responses, inputs.resolve_output_dir(spark, output_dir)
    )


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order CSV records into typed columns with standardized names."""
    return csv_files.read_order_files(read_table(spark, data_dir, "order_csv_files"))


def ingest_csv_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV files' transactions and rejected records, and return record counts by file and outcome."""
    files = read_table(spark, data_dir, "order_csv_files")
    return ingest.ingest_csv_orders(files, inputs.resolve_output_dir(spark, output_dir))


def ingest_workbook_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the workbooks' transactions, and report unreadable files."""
    files = read_table(spark, data_dir, "order_workbooks")
    return ingest.ingest_workbook_orders(
        files, inputs.resolve_output_dir(spark, output_dir)
    )


def load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the source selected under each configuration: all sources, files only, and workbooks only."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    sources = inputs.load_order_sources(spark, data_dir)
    source_configs = {
        "all": sources,
        "files": replace(sources, api_responses=None),
        "workbooks": replace(sources, api_responses=None, csv_files=None),
    }

    def load_and_summarize(config_name: str) -> DataFrame:
        source, orders = loader.load_orders(
            source_configs[config_name], join_path(output_path, config_name)
        )
        summary = profiling.source_summary(cleaning.clean_orders(orders))
        return summary.select(
            lit(config_name).alias("setup"), lit(source).alias("source"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [
                partial(load_and_summarize, config_name)
                for config_name in source_configs
            ],
        ),
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order lines with their sales amount. Raise an error if none remain after cleaning."""
    cleaned = cleaning.clean_orders(read_table(spark, data_dir, "order_lines"))
    return validation.require_rows(cleaned, "order lines left after cleaning")


def negative_amount_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's metrics when refunds are dropped, kept or clipped to zero."""
    return profiling.negative_amount_treatments(
        read_table(spark, data_dir, "order_lines")
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and customers after loading, cleaning and feature engineering."""
    return profiling.stage_counts(read_table(spark, data_dir, "order_lines"))


def split_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its period (earlier, recent or future) and the time anchors that define it."""
    return anchors.split_by_cutoff(
        *inputs.load_transactions_and_anchors(spark, data_dir)
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the order, feature and score tables. If ``strict``, raise an error listing any failed checks."""
    transactions, time_anchors = inputs.load_transactions_and_anchors(spark, data_dir)
    return validation.validate_inputs(
        transactions,
        history=anchors.filter_history(transactions, time_anchors),
        inputs=read_table(spark, data_dir, "model_inputs"),
        outputs=read_table(spark, data_dir, "model_outputs"),
        features=inputs.INPUT_FEATURES,
        strict=strict,
    )
