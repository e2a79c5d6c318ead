"""Exploratory order statistics: row counts, date range, volume, recency and class balance."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ebbline.config import CHURN_DAYS
from ebbline.functions.columns import explode_rows, alias_columns
from ebbline.functions.numeric import money_sum, round_half_even, rounded_ratio
from ebbline.functions.temporal import (
    month_label,
    month_number,
    timestamp_ntz_literal,
    full_days_between,
)
from ebbline.operators.anchors import compute_anchors
from ebbline.operators.cleaning import (
    NegativeAmounts,
    clean_orders,
    is_valid_transaction,
    normalize_orders,
)
from ebbline.operators.quantiles import exact_quantiles
from ebbline.session import create_local_dataframe
from ebbline.storage import materialize

HISTOGRAM_BINS = 40


def stage_counts(
    orders: DataFrame, churn_days: int = CHURN_DAYS, negatives: NegativeAmounts = "drop"
) -> DataFrame:
    """Count rows and distinct customers after loading, cleaning and feature building, in a single scan."""
    valid_invoice_date = when(is_valid_transaction(negatives), col("invoice_date"))
    per_customer = materialize(
        normalize_orders(orders)
        .groupBy("customer_id")
        .agg(
            count("*").alias("loaded"),
            count(valid_invoice_date).alias("cleaned"),
            F.min(valid_invoice_date).alias("first_purchase"),
            F.max(valid_invoice_date).alias("last_purchase"),
        )
    )
    anchors = compute_anchors(
        per_customer, churn_days, "last_purchase", allow_empty=True
    )
    has_history = col("first_purchase") <= timestamp_ntz_literal(anchors.cutoff)
    counts_by_stage = {
        "loaded": col("loaded"),
        "cleaned": col("cleaned"),
        "features": has_history.cast("long"),
    }
    return per_customer.select(
        explode_rows(
            {
                "stage": stage,
                "row_count": coalesce(F.sum(row_count), lit(0)),
                "customers": count(when(row_count > 0, col("customer_id"))),
            }
            for stage, row_count in counts_by_stage.items()
        )
    )


def negative_amount_treatments(orders: DataFrame) -> DataFrame:
    """Compute each customer's line count, spend and last purchase with refunds dropped, kept or clipped to 0."""
    amount = col("sales_amount")
    invoice_date = col("invoice_date")
    per_customer = (
        clean_orders(orders, negatives="keep")
        .groupBy("customer_id")
        .agg(
            count("*").alias("lines"),
            count_if(amount >= 0).alias("sales"),
            round_half_even(money_sum(amount), 4).alias("net"),
            round_half_even(money_sum(when(amount >= 0, amount)), 4).alias("gross"),
            F.max(invoice_date).alias("last_line"),
            F.max(when(amount >= 0, invoice_date)).alias("last_sale"),
        )
    )
    treatments = {
        "drop": ("sales", "gross", "last_sale"),
        "keep": ("lines", "net", "last_line"),
        "clip": ("lines", "gross", "last_line"),
    }
    treatment_rows = explode_rows(
        {
            "treatment": treatment,
            "customer_id": col("customer_id"),
            "frequency": col(frequency),
            "monetary": col(monetary),
            "last_purchase": col(last_purchase),
        }
        for treatment, (frequency, monetary, last_purchase) in treatments.items()
    )
    return per_customer.select(treatment_rows).filter(col("frequency") > 0)


def source_summary(transactions: DataFrame) -> DataFrame:
    """Return one row with the transaction count, distinct customer count, time range and total amount."""
    return transactions.agg(
        count("*").alias("transactions"),
        count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("first_time"),
        F.max("invoice_date").alias("last_time"),
        money_sum(col("sales_amount")).alias("total_amount"),
    )


def monthly_volume(transactions: DataFrame) -> DataFrame:
    """Return the transaction count ``n`` per ``year_month`` over the full date range, including empty months."""
    counts = transactions.groupBy(month_number(col("invoice_date")).alias("month")).agg(
        count("*").alias("n")
    )
    return _with_empty_months(counts).select(
        month_label(col("month")).alias("year_month"), "n"
    )


def dataset_profile(transactions: DataFrame, source: str) -> DataFrame:
    """Return one row of exact statistics: counts, date range, median monthly volume, and mean and median amount.

    A single scan aggregates by customer, by month and by amount using grouping sets. All statistics are
    derived from those aggregates.
    """
    keyed = transactions.withColumns(
        {"month": month_number(col("invoice_date")), "amount": col("sales_amount")}
    )
    grouping_keys = ["customer_id", "month", "amount"]
    aggregated = materialize(
        keyed.groupingSets([[key] for key in grouping_keys], *grouping_keys).agg(
            count("*").alias("n"),
            money_sum(col("sales_amount")).alias("spend"),
            F.min("invoice_date").cast("date").alias("first_date"),
            F.max("invoice_date").cast("date").alias("last_date"),
        )
    )
    median_amount = exact_quantiles(
        aggregated, ["amount"], [Fraction(1, 2)], weight="n"
    )["amount"] or [None]
    median_volume = (
        _with_empty_months(aggregated.dropna(subset="month"))
        .agg(floor(median("n")))
        .first()[0]
    )
    profile = {
        "source": source,
        "row_count": coalesce(F.sum("n"), lit(0)),
        "customers": count("*"),
        "period_start": F.min("first_date"),
        "period_end": F.max("last_date"),
        "median_monthly_rows": lit(median_volume).cast("long"),
        "mean_amount": try_divide(money_sum(col("spend")), F.sum("n")),
        "median_amount": lit(median_amount[0]).cast("double"),
    }
    return aggregated.dropna(subset="customer_id").agg(*alias_columns(profile))


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute active customers, retention and sales by monthly cohort and months since first purchase."""
    month = month_number(col("invoice_date")).alias("month")
    spend = money_sum(col("sales_amount"))
    customer_months = transactions.groupBy("customer_id", month).agg(
        spend.alias("sales_amount")
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_stats = (
        customer_months.withColumn("joined", cohort_month)
        .groupBy("joined", (col("month") - col("joined")).alias("months_later"))
        .agg(count("*").alias("customers"), spend.alias("sales_amount"))
    )
    retention = col("customers") / F.max("customers").over(Window.partitionBy("joined"))
    cohort = month_label(col("joined")).alias("cohort")
    return cohort_stats.select(
        cohort,
        "months_later",
        "customers",
        retention.alias("retention"),
        "sales_amount",
    )


def recency_status(transactions: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Return each customer's last purchase, recency in days and current churn status."""
    last_purchases = transactions.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase")
    )
    return with_recency_status(materialize(last_purchases), churn_days)


def with_recency_status(
    customers: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Add ``recency`` and ``churned`` as of the day after the latest ``last_purchase`` in the dataset."""
    anchors = compute_anchors(customers, churn_days, "last_purchase", allow_empty=True)
    recency = full_days_between(
        col("last_purchase"), timestamp_ntz_literal(anchors.reference)
    )
    return customers.withColumns(
        {"recency": recency, "churned": (recency > churn_days).cast("int")}
    )


def recency_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count customers in equal-width ``recency`` bins. Bins include their lower edge; the last includes both."""
    low, high = df.agg(F.min("recency"), F.max("recency")).first()
    if low is None:
        return create_local_dataframe(
            df.sparkSession,
            [],
            "bin int, lower_edge double, upper_edge double, customers long",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    # Multiply before dividing so that rounding error cannot put a value on a bin edge into the previous bin.
    assigned_bin = least(
        floor((col("recency") - low) * bins / (high - low)), lit(bins - 1)
    )
    binned = df.select(assigned_bin.alias("id"), lit(1).alias("n"))
    counts = binned.union(
        df.sparkSession.range(bins, numPartitions=1).withColumn("n", lit(0))
    )
    bin_id = col("id")
    return (
        counts.groupBy("id")
        .agg(F.sum("n").alias("customers"))
        .select(
            (bin_id + 1).cast("int").alias("bin"),
            (low + bin_id * (high - low) / bins).alias("lower_edge"),
            (low + (bin_id + 1) * (high - low) / bins).alias("upper_edge"),
            "customers",
        )
    )


def class_balance(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the Active and Churned count, proportion and percentage per group, omitting empty classes."""
    labels = {"Active": 0, "Churned": 1}
    counts = customers.groupBy(*by).agg(
        *alias_columns(
            {
                status: count_if(col("churned") == label)
                for status, label in labels.items()
            }
        )
    )
    total = col("Active") + col("Churned")
    class_rows = explode_rows(
        {
            "status": status,
            "customers": col(status),
            "proportion": rounded_ratio(col(status), total, 3),
            "pct": rounded_ratio(col(status) * 100, total, 1),
        }
        for status in labels
    )
    return counts.select(*by, class_rows).filter(col("customers") > 0)


def _with_empty_months(monthly_counts: DataFrame) -> DataFrame:
    """Add a row with ``n`` = 0 for each missing ``month``. The collected list is bounded by the number of months."""
    calendar = monthly_counts.agg(
        sequence(F.min("month"), F.max("month")).alias("months"),
        map_from_entries(collect_list(struct("month", "n"))).alias("volumes"),
    )
    volume = coalesce(try_element_at("volumes", col("month")), lit(0))
    return calendar.select(explode("months").alias("month"), "volumes").select(
        "month", volume.alias("n")
    )
