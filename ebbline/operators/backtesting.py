"""Backtest models and churn definitions by evaluating customers at multiple historical cutoffs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from ebbline.config import FREQUENCY_THRESHOLD
from ebbline.functions.temporal import timestamp_ntz_literal, full_days_between
from ebbline.operators.activity import activity_snapshots, lapsed_before_cutoff
from ebbline.operators.anchors import Anchors
from ebbline.operators.bands import mean_risk_score
from ebbline.operators.features import feature_matrix
from ebbline.operators.rfm import rfm_base, rfm_scores
from ebbline.session import run_concurrently, create_local_dataframe
from ebbline.storage import materialize

SNAPSHOTS = 4
CHURN_PERIODS = (30, 60, 90, 120, 180)
NEW_SEGMENT = "New"


def rolling_anchors(anchors: Anchors, snapshots: int = SNAPSHOTS) -> list[Anchors]:
    """Return the anchors for each snapshot, stepping back one churn period at a time from snapshot 0."""
    return [anchors.shifted(-snapshot) for snapshot in range(snapshots)]


def rolling_cutoff_features(
    transactions: DataFrame, anchors: Anchors, snapshots: int = SNAPSHOTS
) -> DataFrame:
    """Build point-in-time features for each snapshot, labelled with churn in the following period."""
    activity = activity_snapshots(transactions, rolling_anchors(anchors, snapshots))
    return feature_matrix(activity, keys=["snapshot", "customer_id", "cutoff_time"])


def band_outcomes(banded_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the observed churn rate per risk band and its ``lift`` over the group's overall rate."""
    band_stats = banded_df.groupBy(*by, "risk_band").agg(
        count("*").alias("customers"),
        count_if(col("churned") == 1).alias("churners"),
        avg("churned").alias("churn_rate"),
        mean_risk_score().alias("avg_score"),
    )
    group_window = Window.partitionBy(*by)
    overall_rate = F.sum("churners").over(group_window) / F.sum("customers").over(
        group_window
    )
    return band_stats.withColumn("lift", try_divide("churn_rate", overall_rate))


def churn_window_sensitivity(
    transactions: DataFrame,
    anchors: Anchors,
    periods: Sequence[int] = CHURN_PERIODS,
    frequency_threshold: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Compute the customer count, churner counts under both definitions and churn rate per period length."""
    period_anchors = [
        replace(anchors, churn_days=days) for days in dict.fromkeys(periods)
    ]
    churn_days = full_days_between(
        col("cutoff_time"), timestamp_ntz_literal(anchors.reference)
    ).cast("int")
    churned_future = col("churned") == 1
    churned_past = lapsed_before_cutoff(churn_days, frequency_threshold) == 1
    # A placeholder row per period keeps it in the result even if no customer has history at its cutoff.
    cutoffs = (
        [] if transactions.isEmpty() else [[anchor.cutoff] for anchor in period_anchors]
    )
    placeholders = create_local_dataframe(
        transactions.sparkSession, cutoffs, "cutoff_time timestamp_ntz"
    )
    activity = activity_snapshots(transactions, period_anchors).unionByName(
        placeholders, allowMissingColumns=True
    )
    return activity.groupBy(churn_days.alias("churn_days"), "cutoff_time").agg(
        count("customer_id").alias("customers"),
        count_if(churned_future).alias("churned_future"),
        count_if(churned_past).alias("churned_past"),
        count_if(churned_future & churned_past).alias("churned_both"),
        avg("churned").alias("churn_rate"),
    )


def segment_migration(transactions: DataFrame, anchors: Anchors) -> DataFrame:
    """Count customers and churners per segment transition over the churn period ending at the cutoff."""
    activity = activity_snapshots(transactions, rolling_anchors(anchors, 2))
    rfm_df = materialize(
        rfm_base(activity, keep=["snapshot", "customer_id", "churned"])
    )
    current_df, previous_df = run_concurrently(
        rfm_df.sparkSession,
        [
            partial(rfm_scores, rfm_df.filter(col("snapshot") == snapshot))
            for snapshot in (0, 1)
        ],
    )
    transitions = current_df.select(
        "customer_id", col("segment").alias("to_segment"), "churned"
    ).join(
        previous_df.select("customer_id", col("segment").alias("from_segment")),
        "customer_id",
        "left",
    )
    return (
        transitions.fillna({"from_segment": NEW_SEGMENT})
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            count_if(col("churned") == 1).alias("churners"),
            avg("churned").alias("churn_rate"),
        )
    )
