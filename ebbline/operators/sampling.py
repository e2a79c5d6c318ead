"""Prepare labelled customers for training: splits, folds, class weights and feature scaling.

Randomness comes from a hash of the seed and customer ID, so results do not depend on row order, partitioning
or task retries. Sample sizes are exact because customers are ranked by that hash, not sampled independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    xxhash64,
)

from ebbline.config import FOLDS, SEED, TEST_FRACTION
from ebbline.functions.columns import quoted
from ebbline.functions.numeric import filled, filled_sql
from ebbline.operators.ordering import with_rank
from ebbline.operators.validation import count_unique_customers


class ClassCounts(NamedTuple):
    """Row counts per class, with sample weights that correct for class imbalance."""

    active: int
    churned: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        """Count the rows of each class in ``df``."""
        return cls(*df.agg(*cls.aggregates()).first())

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the class count expressions, so callers can combine them with other aggregates in one pass."""
        return [count_if(col("churned") == label) for label in (0, 1)]

    @property
    def total(self) -> int:
        """Total number of labelled rows."""
        return self.active + self.churned

    def balanced_weight(self) -> Column:
        """Return sample weights that give both classes equal total weight and sum to the row count."""
        class_count = when(col("churned") == 1, self.churned).otherwise(self.active)
        return try_divide(lit(self.total / 2), class_count)

    def boost_weight(self) -> Column:
        """Return sample weights of 1 for active rows, with churned rows scaled to the same total weight."""
        return when(col("churned") == 1, self.active / max(self.churned, 1)).otherwise(
            1.0
        )


class ScalingParams(NamedTuple):
    """Parameters for standardising a feature as ``(value - center) / spread``."""

    center: float
    spread: float


def shuffle_key(seed: int, *salts: Column | str) -> Column:
    """Return a deterministic pseudorandom key per customer. Different salts give independent keys."""
    return xxhash64(
        lit(seed).cast("long"), *[lit(salt) for salt in salts], col("customer_id")
    )


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column, allocating test rows across classes by the largest remainder method."""
    (row_count,) = count_unique_customers(df, "customers to split")
    test_size = math.ceil(row_count * Fraction(str(test_fraction)))
    ranked = with_rank(
        df,
        [shuffle_key(seed, "split"), col("customer_id")],
        ["churned"],
        size=row_count,
    )
    # With two classes, largest remainder is equivalent to rounding to nearest. Ties go to the churned class.
    decimal_type = "decimal(19, 0)"
    scaled_quota = col("_rank_total").cast(decimal_type) * (2 * test_size) + col(
        "churned"
    )
    is_test = (2 * col("_rank") - 1).cast(decimal_type) * row_count < scaled_quota
    return ranked.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_rank", "_rank_total"
    )


def split_summary(df: DataFrame) -> DataFrame:
    """Return the customer count and churn rate for each split."""
    return df.groupBy("split").agg(
        count("*").alias("customers"), avg("churned").alias("churn_rate")
    )


def stratified_folds(
    df: DataFrame, folds: int = FOLDS, seed: int = SEED, row_count: int | None = None
) -> DataFrame:
    """Assign ``fold`` round-robin over each shuffled class in turn, balancing class counts and fold sizes."""
    ranked = with_rank(
        df,
        [col("churned"), shuffle_key(seed, "fold"), col("customer_id")],
        size=row_count,
    )
    return ranked.withColumn("fold", ((col("_rank") - 1) % folds).cast("int")).drop(
        "_rank", "_rank_total"
    )


def stratified_sample(
    df: DataFrame, max_rows: int, seed: int = SEED
) -> tuple[DataFrame, ClassCounts]:
    """Return a sample of at most ``max_rows`` labelled rows and its class counts.

    The sample preserves the class ratio and keeps at least one row of each class present.
    """
    counts = ClassCounts.of(df)
    if counts.total <= max_rows:
        return df, counts
    proportional_churned = round(max_rows * counts.churned / counts.total)
    churned = min(
        max(proportional_churned, min(counts.churned, 1)),
        max_rows - min(counts.active, 1),
    )
    quota = when(col("churned") == 1, churned).otherwise(max_rows - churned)
    row_hash = xxhash64(lit(seed).cast("long"), *map(quoted, df.columns))
    ranked = with_rank(df, [row_hash], ["churned"], size=counts.total)
    return ranked.filter(col("_rank") <= quota).drop(
        "_rank", "_rank_total"
    ), ClassCounts(max_rows - churned, churned)


def class_weights(df: DataFrame) -> DataFrame:
    """Add ``balanced_weight`` and ``boost_weight`` to labelled rows."""
    counts = ClassCounts.of(df)
    return df.withColumns(
        {
            "balanced_weight": counts.balanced_weight(),
            "boost_weight": counts.boost_weight(),
        }
    )


def training_summaries(
    train_df: DataFrame, features: Sequence[str], group_col: Column | str
) -> dict[Any, tuple[ClassCounts, dict[str, ScalingParams]]]:
    """Compute the class counts and each feature's mean and population standard deviation per group.

    Results are collected to the driver, so the number of groups should be small. Missing values are treated
    as 0. A constant feature gets a spread of 1, so it scales to 0.
    """
    filled_exprs = [filled_sql(name) for name in features]
    stat_exprs = [
        F.expr(f"array(min({expr}), max({expr}), avg({expr}), stddev_pop({expr}))")
        for expr in filled_exprs
    ]
    summaries = {}
    for key, active, churned, *stats in (
        train_df.groupBy(group_col)
        .agg(*ClassCounts.aggregates(), *stat_exprs)
        .collect()
    ):
        params = [
            ScalingParams(low, 1.0) if low == high else ScalingParams(mean, stddev)
            for low, high, mean, stddev in stats
        ]
        summaries[key] = ClassCounts(active, churned), dict(zip(features, params))
    return summaries


def standardize_features(
    df: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Scale features by their mean and standard deviation in ``train_df``, or set them to null if it is empty."""
    summaries = training_summaries(train_df, features, lit("all"))
    if not summaries:
        return df.withColumns(dict.fromkeys(features, lit(None).cast("double")))
    _, params = summaries["all"]
    return df.withColumns(
        {
            name: (filled(name) - center) / spread
            for name, (center, spread) in params.items()
        }
    )
