"""Stores for tables that each run fully overwrites, and the two reporting tables that dashboards read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbline.operators.bands import band_order
from ebbline.operators.validation import require_columns
from ebbline.session import run_concurrently
from ebbline.storage import join_path

SCORES_TABLE = "churn_scores"
TREND_TABLE = "churn_over_time"

# Maps score columns to the names that dashboards expect; unlisted columns are not renamed.
REPORTING_NAMES = {
    "customer_id": "CustomerID",
    "first_purchase": "FirstPurchase",
    "last_purchase": "LastPurchase",
    "frequency_lifetime": "FrequencyLifetime",
    "monetary_lifetime": "MonetaryLifetime",
    "frequency_recent": "FrequencyRecent",
    "monetary_recent": "MonetaryRecent",
    "share_Q1": "ShareQ1",
    "share_Q2": "ShareQ2",
    "share_Q3": "ShareQ3",
    "share_Q4": "ShareQ4",
    "frequency_future": "FrequencyFuture",
    "monetary_future": "MonetaryFuture",
    "recency": "Recency",
    "days_since_first_purchase": "DaysSinceFirstPurchase",
    "avg_order_value_lifetime": "AvgOrderValueLifetime",
    "avg_order_value_recent": "AvgOrderValueRecent",
    "is_weekly_buyer": "IsWeeklyBuyer",
    "churned": "Churned",
    "risk_score": "RiskScore",
    "risk_band": "RiskBand",
    "scored_at": "ScoredAt",
    "reference_date": "ReferenceDate",
}


class TableStore(Protocol):
    """A storage backend for named tables."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table."""


@dataclass(frozen=True)
class ParquetTables:
    """Tables stored as Parquet in ``tables/<name>`` under a job's output folder."""

    output_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return join_path(self.output_dir, "tables", name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))


@dataclass(frozen=True)
class CatalogTables:
    """Tables in a namespace of the session's catalog, in the catalog's default format."""

    namespace: str

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").saveAsTable(f"{self.namespace}.{name}")
        return df.sparkSession.table(f"{self.namespace}.{name}")


@dataclass(frozen=True)
class JdbcTables:
    """Tables in a SQL database. The JDBC driver must be on Spark's classpath."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        # Truncate instead of dropping the table to preserve its existing indexes and grants.
        df.write.option("truncate", True).jdbc(
            self.url, name, "overwrite", dict(self.properties)
        )
        return df.sparkSession.read.jdbc(
            self.url, name, properties=dict(self.properties)
        )


def to_bi_schema(scores: DataFrame) -> DataFrame:
    """Rename score columns to the names that dashboards expect. Values are unchanged."""
    return scores.withColumnsRenamed(REPORTING_NAMES)


def sort_by_date_and_band(trend: DataFrame) -> DataFrame:
    """Sort the monthly trend by date and risk band. It has four rows per month, so one partition is enough."""
    return trend.coalesce(1).sortWithinPartitions(
        "ReferenceDate", band_order(col("RiskBand"))
    )


def publish_tables(scores: DataFrame, trend: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite both reporting tables and return the stored scores.

    Sorting enables data skipping in place of indexes. Scores are sorted by band and customer, so file statistics prune
    a lookup by customer to one file per band and a lookup by score to its band. The trend is sorted by date.
    """
    require_columns(scores, ["customer_id", "risk_score", "risk_band"], "the scores")
    tables = {
        SCORES_TABLE: to_bi_schema(
            scores.orderBy(band_order(col("risk_band")), "customer_id")
        ),
        TREND_TABLE: sort_by_date_and_band(trend),
    }
    return run_concurrently(
        scores.sparkSession,
        [partial(store.replace, *table) for table in tables.items()],
    )[0]
