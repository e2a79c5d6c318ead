"""Build the customer table and model features, and sanitize external feature tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

from ebbline.config import FREQUENCY_THRESHOLD
from ebbline.functions.columns import alias_columns, quoted
from ebbline.functions.numeric import filled, is_missing
from ebbline.operators.activity import customer_activity, lapsed_before_cutoff
from ebbline.operators.anchors import Anchors
from ebbline.operators.rfm import SCORE_COLUMNS, rfm_base, rfm_scores
from ebbline.operators.validation import require_columns
from ebbline.storage import stage

log = logging.getLogger(__name__)

# Model inputs, in feature vector order.
ORDER_FEATURES = (
    "recency",
    "frequency_lifetime",
    "avg_order_value_lifetime",
    "avg_order_value_recent",
    "days_since_first_purchase",
    "frequency_recent",
    "monetary_recent",
    "is_weekly_buyer",
    "share_Q1",
    "share_Q2",
    "share_Q3",
    "share_Q4",
    "log_monetary_lifetime",
)

# Column names and substrings that indicate target leakage.
LEAKY_NAMES = ("frequency_churn", "monetary_churn", "avg_order_value_churn")
LEAKY_NAME_PARTS = ("future", "target", "label")


class SanitizedInputs(NamedTuple):
    """A sanitized training table, its feature names and the names of the removed columns."""

    rows: DataFrame
    features: list[str]
    removed: list[str]


def customer_table(
    transactions: DataFrame,
    anchors: Anchors,
    frequency_threshold: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Build the 30-column table of activity, RFM scores, segment and churn labels per customer with history."""
    # Stage as Parquet so that quantiles, checks and model fits benefit from column pruning.
    activity = stage(customer_activity(transactions, anchors))
    return rfm_scores(rfm_base(activity, keep=activity.columns)).select(
        *activity.columns,
        col("recency").alias("recency_rfm"),
        "frequency",
        "monetary",
        *SCORE_COLUMNS,
        col("frequency_future").alias("frequency_future_rfm"),
        col("churned").alias("churned_future"),
        lapsed_before_cutoff(anchors.churn_days, frequency_threshold).alias(
            "churned_past"
        ),
    )


def with_log_monetary(activity: DataFrame) -> DataFrame:
    """Add ``log_monetary_lifetime``, the log1p of lifetime spend with negative values clipped to 0."""
    return activity.withColumn(
        "log_monetary_lifetime", log1p(greatest("monetary_lifetime", lit(0.0)))
    )


def feature_matrix(
    activity: DataFrame,
    features: Sequence[str] = ORDER_FEATURES,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Select ``keys``, the non-leaky features as doubles with missing values set to 0, and ``churned``."""
    safe_features = drop_leaky_columns(features)
    columns = {name: filled(name) for name in safe_features}
    return with_log_monetary(activity).select(*keys, *alias_columns(columns), "churned")


def drop_leaky_columns(names: Iterable[str]) -> list[str]:
    """Filter out column names that indicate target leakage, preserving order."""
    safe_names = []
    for name in names:
        lowercase_name = name.lower()
        if lowercase_name in LEAKY_NAMES or any(
            substring in lowercase_name for substring in LEAKY_NAME_PARTS
        ):
            log.info("Leaving out %s, whose name marks a leak of the outcome", name)
        else:
            safe_names.append(name)
    return safe_names


def fill_missing(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Cast features to double and replace null and NaN with 0. Infinite values are preserved."""
    return df.withColumns({name: filled(name) for name in features})


def sanitize_model_inputs(df: DataFrame) -> SanitizedInputs:
    """Drop leaky columns and fill missing feature values; ``filled`` counts the imputed values per row.

    Every column except ``customer_id`` and ``churned`` is treated as a feature.
    """
    require_columns(df, ["customer_id", "churned"], "the feature table")
    candidates = [name for name in df.columns if name not in ("customer_id", "churned")]
    features = drop_leaky_columns(candidates)
    columns = {name: col(quoted(name)).cast("double") for name in features}
    missing_count = sum(
        (is_missing(column).cast("int") for column in columns.values()), lit(0)
    )
    typed_df = df.select(
        "customer_id", *alias_columns(columns), "churned", missing_count.alias("filled")
    )
    return SanitizedInputs(
        fill_missing(typed_df, features),
        features,
        [name for name in candidates if name not in features],
    )
