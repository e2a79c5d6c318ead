"""Approximate aggregations that shuffle fixed-size sketches instead of individual customers or scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from ebbline.config import CHURN_DAYS
from ebbline.functions.numeric import money_sum
from ebbline.functions.temporal import month_label, month_number
from ebbline.operators.joins import join_group_stats
from ebbline.operators.search import count_below
from ebbline.storage import materialize

# 2^14 HyperLogLog buckets give a standard error of about 0.8%.
_HLL_LOG_BUCKETS = 14
_QUANTILE_ACCURACY = 2_000
_AUC_BINS = 254


def approx_order_profile(transactions: DataFrame) -> DataFrame:
    """Compute the exact row count and mean amount, and approximate customer count and median amount, per month.

    Each transaction is added only to its month's sketches, which are merged for the overall ``all`` row.
    """
    monthly_sketches = transactions.groupBy(
        month_number(col("invoice_date")).alias("month")
    ).agg(
        count("*").alias("n"),
        money_sum(col("sales_amount")).alias("spend"),
        hll_sketch_agg("customer_id", _HLL_LOG_BUCKETS).alias("buyers"),
        kll_sketch_agg_double("sales_amount", _QUANTILE_ACCURACY).alias("amounts"),
    )
    median = kll_sketch_get_quantile_double(
        kll_merge_agg_double("amounts", _QUANTILE_ACCURACY), lit(0.5)
    )
    period_stats = monthly_sketches.rollup("month").agg(
        F.sum("n").alias("row_count"),
        try_divide(money_sum(col("spend")), F.sum("n")).alias("mean_amount"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        when(F.sum("n") > 0, median).alias("approx_median_amount"),
    )
    period = coalesce(month_label(col("month")), lit("all"))
    return period_stats.filter(col("row_count") > 0).select(
        period.alias("period"), *period_stats.columns[1:]
    )


def approx_active_customers(
    transactions: DataFrame, window_days: int = CHURN_DAYS
) -> DataFrame:
    """Count transactions and approximate distinct customers over the trailing ``window_days`` for each date.

    Each transaction is added to one daily sketch. Only the sketches are replicated across overlapping windows.
    """
    daily_sketches = materialize(
        transactions.groupBy(col("invoice_date").cast("date").alias("day")).agg(
            count("*").alias("n"),
            hll_sketch_agg("customer_id", _HLL_LOG_BUCKETS).alias("buyers"),
        )
    )
    calendar = daily_sketches.agg(
        explode(sequence(F.min("day"), F.max("day"))).alias("as_of_date")
    )
    window_stats = (
        daily_sketches.withColumn(
            "as_of_date", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("as_of_date")
        .agg(
            F.sum("n").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
        )
    )
    return calendar.join(window_stats, "as_of_date", "left").fillna(0)


def approx_roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the ROC AUC from a histogram per group, with guaranteed lower and upper bounds.

    The bin edges are approximate quantiles of the churners' scores. Each edge gets its own bin, in which all
    pairs are tied, so only pairs that share a bin between two edges have an unknown order. Such a bin holds at
    most about 0.5% of the churners, which limits the gap between the bounds regardless of tied scores.
    """
    is_churned = col("churned") == 1
    score = col("score")
    levels = lit(np.linspace(0, 1, _AUC_BINS + 1))
    quantiles = percentile_approx(when(is_churned, score), levels, _QUANTILE_ACCURACY)
    edges = predictions.groupBy(*by).agg(quantiles.alias("edges"))

    binned = count_below(
        join_group_stats(predictions, edges, by),
        "below",
        "edges",
        "score",
        _AUC_BINS + 1,
    )
    on_edge = get("edges", col("below")).eqNullSafe(score)
    histogram = binned.groupBy(*by, "below", on_edge.alias("on_edge")).agg(
        count_if(is_churned).alias("churners"), count_if(~is_churned).alias("actives")
    )

    lower_actives = F.sum("actives").over(
        Window.partitionBy(*by).orderBy("below", "on_edge")
    ) - col("actives")
    churners = col("churners").cast("double")
    half_bin_pairs = churners * col("actives") / 2
    total_pairs = F.sum(churners) * F.sum("actives")
    u_statistic = F.sum(churners * col("lower_actives") + half_bin_pairs)
    error_bound = F.sum(when(col("on_edge"), 0.0).otherwise(half_bin_pairs))
    return (
        histogram.withColumn("lower_actives", lower_actives)
        .groupBy(*by)
        .agg(
            F.sum(col("churners") + col("actives")).alias("cases"),
            F.sum("churners").alias("churners"),
            try_divide(u_statistic, total_pairs).alias("approx_auc"),
            try_divide(u_statistic - error_bound, total_pairs).alias("auc_low"),
            try_divide(u_statistic + error_bound, total_pairs).alias("auc_high"),
        )
    )
