"""Compute ROC, precision-recall, reliability and gains curves. See the metrics module for the input schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from ebbline.functions.numeric import bin_index, safe_divide
from ebbline.operators.metrics import threshold_sweep
from ebbline.operators.ordering import running_totals
from ebbline.operators.scores import risk_sort_keys
from ebbline.storage import materialize

RELIABILITY_BINS = 10


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive rates per threshold, including the origin.

    Intermediate points with equal incoming and outgoing increments are collinear and are dropped. Each point
    is matched to its successor by a join on ``flagged``, which avoids a window over all of a model's rows.
    """
    increment = col("churners") + col("actives")
    points = materialize(threshold_sweep(predictions, by)).withColumn(
        "flagged", col("tp") + col("fp")
    )
    join_keys = [*by, "flagged", "churners", "actives"]
    next_points = points.withColumn("flagged", col("flagged") - increment).filter(
        col("flagged") > increment
    )
    vertices = points.join(next_points.select(*join_keys), join_keys, "left_anti")
    return _with_origin(vertices, by).select(
        *by,
        "flagged",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "tp_total").alias("tpr"),
        try_divide("fp", "fp_total").alias("fpr"),
    )


def pr_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every distinct score, plus the endpoint at precision 1 and recall 0."""
    tp, flagged = col("tp"), col("flagged")
    return _with_origin(threshold_sweep(predictions, by), by).select(
        *by,
        "flagged",
        "threshold",
        "tp",
        safe_divide(tp, flagged, otherwise=1.0).alias("precision"),
        when(flagged > 0, safe_divide(tp, col("tp_total"), otherwise=1.0))
        .otherwise(0.0)
        .alias("recall"),
    )


def reliability_curve(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = RELIABILITY_BINS
) -> DataFrame:
    """Compute the mean score and observed churn rate in equal-width, right-inclusive score bins."""
    return predictions.groupBy(
        *by, bin_index("score", [edge / bins for edge in range(1, bins)]).alias("bin")
    ).agg(
        count("*").alias("cases"),
        avg("score").alias("mean_score"),
        avg("churned").alias("churn_share"),
    )


def cumulative_gains(
    predictions: DataFrame, by: Sequence[str] = (), steps: int = 10
) -> DataFrame:
    """Compute churner count, ``lift`` and cumulative recall in ``steps`` equal-size buckets of descending risk."""
    projected_df = predictions.select(*by, "customer_id", "score", "churned")
    ranked_df = running_totals(
        projected_df, risk_sort_keys(), {"rank": lit(1), "reached": col("churned")}, by
    )
    bucket = expr(f"int((rank - 1) * {steps} div rank_total) + 1")
    return ranked_df.groupBy(*by, bucket.alias("step")).agg(
        count("*").alias("cases"),
        count_if(col("churned") == 1).alias("churners"),
        F.min("score").alias("lowest_score"),
        try_divide(avg("churned") * F.max("rank_total"), F.max("reached_total")).alias(
            "lift"
        ),
        try_divide(F.max("reached"), F.max("reached_total")).alias("churners_reached"),
    )


def _with_origin(sweep_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an origin point (no predicted positives) per group, derived from its highest-threshold row."""
    flagged = col("tp") + col("fp")
    is_highest = flagged == col("churners") + col("actives")
    exploded_df = sweep_df.withColumn(
        "real", explode(when(is_highest, lit([1, 0])).otherwise(lit([1])))
    )
    is_source_row = col("real")
    return exploded_df.select(
        *by,
        (flagged * is_source_row).alias("flagged"),
        when(is_source_row == 1, col("threshold")).alias("threshold"),
        (col("tp") * is_source_row).alias("tp"),
        (col("fp") * is_source_row).alias("fp"),
        "tp_total",
        "fp_total",
    )
