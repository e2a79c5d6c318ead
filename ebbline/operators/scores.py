"""Convert classifier outputs into churn scores for ranking and evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from ebbline.functions.numeric import is_finite, safe_divide, repair_score
from ebbline.operators.joins import join_group_stats


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a valid label, where ``churned`` is 0 or 1."""
    return df.filter(col("churned").isin(0, 1))


def risk_sort_keys() -> list[Column]:
    """Return sort keys that order by descending score, breaking ties by ascending customer ID."""
    return [-col("score"), col("customer_id")]


def probability_scores(predictions: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``probability`` and add it as ``score``, replacing NaN and infinite values."""
    probability = col("probability")
    return predictions.filter(probability.isNotNull()).withColumn(
        "score", repair_score(probability)
    )


def margin_range(margin: Column) -> list[Column]:
    """Return aggregates for the minimum and maximum finite margin, aliased ``_low`` and ``_high``."""
    finite_margin = when(is_finite(margin), margin)
    return [F.min(finite_margin).alias("_low"), F.max(finite_margin).alias("_high")]


def scale_margin(margin: Column, low: Column, high: Column) -> Column:
    """Min-max scale finite margins to [0, 1]. If they are all equal, they scale to 0."""
    return when(is_finite(margin), safe_divide(margin - low, high - low)).otherwise(
        repair_score(margin)
    )


def churn_probabilities(
    predictions: DataFrame, by: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Add a ``score`` from each row's first non-null model output, and record which one in ``score_source``.

    The order of precedence is ``probability``, then ``margin`` min-max scaled per model, then the hard
    ``predicted`` class. Rows where all three are null are dropped.
    """
    margin_ranges = predictions.groupBy(*by).agg(*margin_range(col("margin")))
    scores = {
        "probability": repair_score(col("probability")),
        "margin": scale_margin(col("margin"), col("_low"), col("_high")),
        "predicted": col("predicted").cast("double"),
    }
    source = coalesce(*[when(col(name).isNotNull(), name) for name in scores])
    joined = join_group_stats(predictions.filter(source.isNotNull()), margin_ranges, by)
    return joined.withColumns(
        {"score": coalesce(*scores.values()), "score_source": source}
    ).drop("_low", "_high")


def calibration_inputs(predictions: DataFrame) -> DataFrame:
    """Add the calibration input ``x`` (margin, falling back to probability) and keep rows where it is finite."""
    x = coalesce("margin", "probability")
    return predictions.withColumn("x", x).filter(is_finite(x))
