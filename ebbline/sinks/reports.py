"""CSV reports with a header row, each stored in ``reports/<name>`` under a job's output folder."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.operators.cleaning import TRANSACTION_COLUMNS
from ebbline.session import run_concurrently, create_local_dataframe
from ebbline.storage import join_path, exists

API_SNAPSHOT = "orders_api_export"
PULL_AUDIT = "api_pull_audit"
UNREADABLE_WORKBOOKS = "unreadable_workbooks"

_SOURCE_REPORTS = {
    API_SNAPSHOT: TRANSACTION_COLUMNS,
    PULL_AUDIT: ("pull_id", "stop_reason", "stop_page", "pages_accepted", "records"),
    UNREADABLE_WORKBOOKS: ("file_name", "problem"),
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def report_path(output_dir: str, name: str) -> str:
    """Return the folder containing a report's CSV files."""
    return join_path(output_dir, "reports", name)


def write_report(rows: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite a report. If ``rows`` is sorted, reading the part files in name order preserves the sort order."""
    output_df = rows.coalesce(1) if rows.isLocal() else rows
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        report_path(output_dir, name)
    )


def write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> None:
    """Overwrite several reports concurrently."""
    if reports:
        spark = next(iter(reports.values())).sparkSession
        run_concurrently(
            spark,
            [
                partial(write_report, df, output_dir, name)
                for name, df in reports.items()
            ],
        )


def read_report(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a report. All columns are strings unless a schema is given."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        report_path(output_dir, name), schema=schema
    )


def snapshot_orders(transactions: DataFrame, audit: DataFrame, output_dir: str) -> None:
    """Write the API order snapshot and pull audit outside the drop folder, so that neither is ingested as input."""
    write_reports(
        {API_SNAPSHOT: transactions.select(*TRANSACTION_COLUMNS), PULL_AUDIT: audit},
        output_dir,
    )


def clear_stale_source_reports(
    spark: SparkSession, output_dir: str, current_reports: Collection[str]
) -> None:
    """Truncate reports that an earlier run wrote for other sources, so that they are not mistaken for current output."""
    for name, columns in _SOURCE_REPORTS.items():
        if name not in current_reports and exists(spark, report_path(output_dir, name)):
            write_report(
                create_local_dataframe(
                    spark, [], ", ".join(f"{column} string" for column in columns)
                ),
                output_dir,
                name,
            )
