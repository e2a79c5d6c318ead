"""Read the Parquet tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.storage import join_path

_FILE_SCHEMA = "file_name string, received_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "order_lines": (
        "invoice_no string, stock_code string, description string, quantity double, invoice_date timestamp_ntz, "
        "unit_price double, customer_id bigint, country string, received_at timestamp_ntz"
    ),
    "order_csv_files": _FILE_SCHEMA,
    "order_workbooks": _FILE_SCHEMA,
    "order_api_pages": (
        "pull_id bigint, page_no int, page_limit int, fetched_at timestamp_ntz, http_status int, "
        "response_body string"
    ),
    "model_outputs": (
        "customer_id bigint, model_name string, fold int, probability double, margin double, predicted int, "
        "churned int"
    ),
    "campaign_playbook": "rule_id bigint, segment string, risk_band string, action string, cost double",
    "model_terms": "feature string, center double, spread double, weight double",
    "model_trees": (
        "tree_id bigint, nodes array<struct<feature: string, threshold: double, left_pos: int, right_pos: int, "
        "cover: double, leaf_value: double>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared (e.g. user features)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(join_path(data_dir, f"{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a streaming file source."""
    # The braces turn the path into a glob, which lets the file source accept a single file too.
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))
