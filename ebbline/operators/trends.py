"""Compute the churn rate per risk band at each month end.

To avoid joining customers to months, each purchase is converted arithmetically into a span of month numbers:
the month ends at which it is the customer's latest purchase, plus the first at which the customer counts as
churned. Identical spans are counted, and only those counts are exploded into one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    last_day,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from ebbline.config import CHURN_DAYS
from ebbline.functions.columns import explode_rows
from ebbline.functions.temporal import (
    interval_literal,
    month_label,
    month_number,
    month_start,
)
from ebbline.operators.bands import BANDS

_DAY = timedelta(days=1)


@dataclass(frozen=True)
class MonthEnds:
    """Month-end timestamps between ``first`` and ``last``, each at the same time of day as ``first``."""

    first: datetime
    last: datetime

    @classmethod
    def covering(cls, df: DataFrame, start_col: str, end_col: str) -> MonthEnds:
        """Return the month ends from the earliest ``start_col`` to the latest ``end_col``; empty if ``df`` is empty."""
        return cls.between(*df.agg(F.min(start_col), F.max(end_col)).first())

    @classmethod
    def between(cls, first: datetime | None, last: datetime | None) -> MonthEnds:
        """Return the month ends between two timestamps, or an empty range if both are ``None``."""
        placeholder = datetime(2000, 1, 1)
        return cls(first or placeholder, last or placeholder)

    @property
    def time_of_day(self) -> timedelta:
        """Offset of each month-end timestamp from midnight."""
        return self.first - datetime.combine(self.first.date(), time())

    @property
    def last_month(self) -> int:
        """Month number of the latest month end at or before ``last``."""
        incomplete_month_ts = self.last - self.time_of_day + _DAY
        return incomplete_month_ts.year * 12 + incomplete_month_ts.month - 2

    def first_from(self, timestamp: Column) -> Column:
        """Return the month number of the first month end at or after ``timestamp``."""
        return month_number(
            timestamp
            + interval_literal(_DAY - self.time_of_day - timedelta(microseconds=1))
        )

    def end_of(self, month: Column) -> Column:
        """Return the month-end timestamp for a month number."""
        return last_day(month_start(month)).cast("timestamp_ntz") + interval_literal(
            self.time_of_day
        )


def churn_trend_snapshot(
    scores: DataFrame,
    churn_days: int = CHURN_DAYS,
    by: Sequence[str] = (),
    month_ends: MonthEnds | None = None,
) -> DataFrame:
    """Compute the churn trend from each customer's final ``last_purchase``, with all four bands per output month.

    Customers are counted from that purchase onward. By default, ``month_ends`` covers the range from
    ``first_purchase`` to ``last_purchase`` in ``scores``.
    """
    month_ends = month_ends or MonthEnds.covering(
        scores, "first_purchase", "last_purchase"
    )
    purchase_ts = col("last_purchase")
    spans = scores.withColumns(
        {
            "from_month": month_ends.first_from(purchase_ts),
            "to_month": lit(month_ends.last_month),
            "stale_month": _first_churned_month(purchase_ts, month_ends, churn_days),
        }
    )
    return _monthly_rates(spans, month_ends, by)


def churn_trend_asof(
    transactions: DataFrame,
    banded: DataFrame,
    churn_days: int = CHURN_DAYS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the churn trend as of each month end, so customers can reactivate. Empty bands are omitted."""
    month_ends = MonthEnds.covering(transactions, "invoice_date", "invoice_date")
    purchase_ts = col("invoice_date")
    customer_months = transactions.groupBy(
        "customer_id", month_ends.first_from(purchase_ts).alias("from_month")
    ).agg(
        _first_churned_month(F.max(purchase_ts), month_ends, churn_days).alias(
            "stale_month"
        )
    )
    next_purchase_month = lead("from_month").over(
        Window.partitionBy("customer_id").orderBy("from_month")
    )
    spans = customer_months.withColumn(
        "to_month", least(next_purchase_month - 1, lit(month_ends.last_month))
    )
    customer_bands = banded.select(*by, "customer_id", "risk_band")
    return _monthly_rates(
        spans.join(customer_bands, "customer_id"), month_ends, by
    ).filter(col("Customers") > 0)


def _first_churned_month(
    purchase_ts: Column, month_ends: MonthEnds, churn_days: int
) -> Column:
    return month_ends.first_from(
        purchase_ts + interval_literal((churn_days + 1) * _DAY)
    )


def _monthly_rates(
    spans: DataFrame, month_ends: MonthEnds, by: Sequence[str]
) -> DataFrame:
    span_counts = (
        spans.filter(col("from_month") <= col("to_month"))
        .groupBy(*by, "risk_band", "from_month", "to_month", "stale_month")
        .agg(count("*").alias("n"))
        .withColumn("month", explode(sequence("from_month", "to_month")))
    )
    month = col("month")

    def count_customers(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def build_band_row(band: str) -> dict:
        in_band = col("risk_band") == band
        total = count_customers(in_band)
        churned = count_customers(in_band & (month >= col("stale_month")))
        return {
            "RiskBand": band,
            "Customers": total,
            "ChurnRate": try_divide(churned, total),
        }

    return (
        span_counts.groupBy(*by, "month")
        .agg(explode_rows(map(build_band_row, BANDS)))
        .select(
            *by,
            month_ends.end_of(month).alias("ReferenceDate"),
            month_label(month).alias("YearMonth"),
            "RiskBand",
            "Customers",
            "ChurnRate",
        )
    )
