"""Per-customer activity aggregates before and after a cutoff.

Lifetime, recent, seasonal and future metrics are conditional aggregates in a single ``groupBy``. Order
lines are therefore combined map-side before the shuffle and no joins are needed. This also handles skew:
a customer with a third of all lines contributes only one row per task.

The input is a set of partial aggregates. Each summarizes ``lines`` order lines for one customer, from
``first_date`` to ``invoice_date``, within the same period and quarter of the year. A transaction is the
finest-grained partial aggregate; multi-cutoff snapshots and stored state use coarser ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from ebbline.config import FREQUENCY_THRESHOLD
from ebbline.functions.columns import explode_rows, alias_columns, reused
from ebbline.functions.numeric import money_sum, safe_divide
from ebbline.functions.temporal import timestamp_ntz_literal, full_days_between
from ebbline.operators.anchors import Anchors, is_future, is_history, is_recent

QUARTERS = (1, 2, 3, 4)


def customer_activity(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Return one row of activity metrics per customer with history, with the ``churned`` label as the last column.

    Frequencies count order lines, not invoices, and days are completed 24-hour periods.
    """
    return activity_from_partial_aggregates(
        to_partial_aggregates(transactions), anchors
    )


def activity_from_partial_aggregates(
    partials_df: DataFrame, anchors: Anchors
) -> DataFrame:
    """Compute :func:`customer_activity` from partial aggregates instead of individual transactions."""
    anchor_cols = anchors.columns()
    aggregated_df = _aggregate_activity(
        partials_df.withColumns(anchor_cols), ["customer_id"]
    )
    return aggregated_df.withColumns(anchor_cols).select(
        "customer_id", *_activity_columns()
    )


def activity_snapshots(
    transactions: DataFrame, snapshots: Sequence[Anchors]
) -> DataFrame:
    """Compute customer activity at multiple cutoffs, adding ``snapshot`` (the list index) and ``cutoff_time``.

    Transactions are scanned once and pre-aggregated into time buckets bounded by the anchors of all snapshots.
    Only the partial aggregates are replicated per snapshot.
    """
    invoice_date = col("invoice_date")
    period_ends = sorted(
        {end for anchors in snapshots for end in anchors.period_ends()}
    )
    time_bucket = sum(
        (invoice_date > timestamp_ntz_literal(end)).cast("int") for end in period_ends
    )
    anchor_rows = [
        {"snapshot": index, **anchors.columns()}
        for index, anchors in enumerate(snapshots)
    ]
    exploded_df = merge_partial_aggregates(
        to_partial_aggregates(transactions), time_bucket
    ).select("*", explode_rows(anchor_rows))
    keys = ["snapshot", "customer_id", "cutoff_time"]
    return _aggregate_activity(exploded_df, [*keys, "churn_days"]).select(
        *keys, *_activity_columns()
    )


def to_partial_aggregates(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a partial aggregate of one order line."""
    return transactions.selectExpr(
        "customer_id",
        "invoice_date AS first_date",
        "invoice_date",
        "1L AS lines",
        "sales_amount",
    )


def merge_partial_aggregates(partials_df: DataFrame, stretch: Column) -> DataFrame:
    """Merge partial aggregates by customer, quarter of the year and ``stretch``, a time bucket within one period."""
    return (
        partials_df.groupBy(
            "customer_id", F.quarter("invoice_date").alias("_q"), stretch.alias("_s")
        )
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("invoice_date").alias("invoice_date"),
            F.sum("lines").alias("lines"),
            money_sum(col("sales_amount")).alias("sales_amount"),
        )
        .drop("_q", "_s")
    )


def lapsed_before_cutoff(
    churn_days: int | Column, frequency_threshold: int = FREQUENCY_THRESHOLD
) -> Column:
    """Return 1 for low-frequency customers already inactive for more than ``churn_days`` at the cutoff, else 0."""
    return (
        (col("recency") > churn_days)
        & (col("frequency_lifetime") < frequency_threshold)
    ).cast("int")


def churn_labels(
    activity: DataFrame, churn_days: int, frequency_threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return two churn labels per customer: inactive after the cutoff, and already lapsed before it."""
    return activity.select(
        "customer_id",
        "frequency_future",
        col("churned").alias("churned_future"),
        lapsed_before_cutoff(churn_days, frequency_threshold).alias("churned_past"),
    )


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate all-time first and last purchase, line count and spend per customer. Supports streaming input."""
    return transactions.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count("*").alias("frequency"),
        money_sum(col("sales_amount")).alias("monetary"),
    )


def _aggregate_activity(
    partials_with_anchors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    quarter = when(is_history(), F.quarter("invoice_date"))
    aggregated_df = (
        partials_with_anchors.withColumn("history_quarter", quarter)
        .groupBy(*keys)
        .agg(*_activity_aggregates())
    )
    return aggregated_df.filter(col("frequency_lifetime") > 0)


@reused
def _activity_aggregates() -> list[Column]:
    def count_lines(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    aggregates = {
        "first_purchase": F.min(when(is_history(), col("first_date"))),
        "last_purchase": F.max(when(is_history(), col("invoice_date"))),
        **{
            f"lines_Q{quarter}": count_lines(col("history_quarter") == quarter)
            for quarter in QUARTERS
        },
    }
    for period, in_period in {
        "lifetime": is_history(),
        "recent": is_recent(),
        "future": is_future(),
    }.items():
        aggregates[f"frequency_{period}"] = count_lines(in_period)
        aggregates[f"monetary_{period}"] = money_sum(
            when(in_period, col("sales_amount"))
        )
    return alias_columns(aggregates)


@reused
def _activity_columns() -> list[Column | str]:
    """Return the output columns in order, derived from the aggregates and anchors."""
    cutoff = col("cutoff_time")
    lifetime_lines = col("frequency_lifetime")
    recent_lines = col("frequency_recent")
    return [
        "first_purchase",
        "last_purchase",
        "frequency_lifetime",
        "monetary_lifetime",
        "frequency_recent",
        "monetary_recent",
        *[
            safe_divide(col(f"lines_Q{quarter}"), lifetime_lines).alias(
                f"share_Q{quarter}"
            )
            for quarter in QUARTERS
        ],
        "frequency_future",
        "monetary_future",
        full_days_between(col("last_purchase"), cutoff).alias("recency"),
        full_days_between(col("first_purchase"), cutoff).alias(
            "days_since_first_purchase"
        ),
        safe_divide(col("monetary_lifetime"), lifetime_lines).alias(
            "avg_order_value_lifetime"
        ),
        safe_divide(col("monetary_recent"), recent_lines).alias(
            "avg_order_value_recent"
        ),
        (recent_lines >= floor(col("churn_days") / 7))
        .cast("int")
        .alias("is_weekly_buyer"),
        (col("frequency_future") == 0).cast("int").alias("churned"),
    ]
