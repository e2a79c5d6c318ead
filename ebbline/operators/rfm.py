"""Recency, frequency and monetary (RFM) scoring on a 1 to 5 scale, and customer segmentation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from ebbline.functions.columns import explode_rows, alias_columns
from ebbline.functions.numeric import bin_index, round_half_even, rounded_ratio
from ebbline.operators.quantiles import exact_quantiles

SEGMENTS = ("Loyal", "Growth", "Standard", "Inactive")
MEASURES = ("recency", "frequency", "monetary")
SCORE_COLUMNS = ("R_score", "F_score", "M_score", "RFM_sum", "segment")

_QUINTILE_LEVELS = [Fraction(step, 5) for step in range(6)]
_MIDDLE_BUCKET = 3
_SKETCH_ACCURACY = 2_000


def rfm_base(activity: DataFrame, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Select the ``keep`` columns and each customer's lifetime RFM measures from an activity table."""
    measures = {
        "recency": col("recency"),
        "frequency": col("frequency_lifetime"),
        "monetary": round_half_even(col("monetary_lifetime"), 4),
    }
    return activity.select(
        *keep,
        *alias_columns(
            {name: value for name, value in measures.items() if name not in keep}
        ),
    )


def rfm_scores(base: DataFrame) -> DataFrame:
    """Add RFM scores and segment using exact quintiles. Scans ``base`` twice, so materialize it first.

    If ties produce duplicate quintile edges, the measure cannot be split into five buckets and every
    customer gets the middle score for it.
    """
    quantiles = exact_quantiles(base, MEASURES, _QUINTILE_LEVELS)
    buckets = {
        name: (
            _bucket(name, edges[1:-1])
            if len(set(edges)) == len(_QUINTILE_LEVELS)
            else lit(_MIDDLE_BUCKET)
        )
        for name, edges in quantiles.items()
    }
    return _with_scores(base, buckets)


def approx_rfm_scores(base: DataFrame) -> DataFrame:
    """Add RFM scores and segment using approximate quintiles, avoiding a sort. Ties may leave a bucket empty."""
    levels = [float(level) for level in _QUINTILE_LEVELS[1:-1]]
    edges = base.agg(
        *[
            percentile_approx(name, levels, _SKETCH_ACCURACY).alias(name)
            for name in MEASURES
        ]
    ).first()
    return _with_scores(
        base, {name: _bucket(name, edges[name] or []) for name in MEASURES}
    )


def assign_segment(
    recency_score: Column, frequency_score: Column, monetary_score: Column
) -> Column:
    """Return the segment of the first rule that matches the RFM scores."""
    return (
        when(recency_score + frequency_score + monetary_score >= 12, "Loyal")
        .when((recency_score >= 4) & (frequency_score >= 3), "Growth")
        .when((recency_score <= 2) & (frequency_score <= 2), "Inactive")
        .otherwise("Standard")
    )


def segment_distribution(customers: DataFrame) -> DataFrame:
    """Return the customer count and percentage for all four segments. Both are null for an empty segment."""
    count_exprs = {name: F.sum(when(col("segment") == name, 1)) for name in SEGMENTS}
    counts = customers.agg(count("*").alias("everyone"), *alias_columns(count_exprs))
    return counts.select(
        explode_rows(
            {
                "segment": name,
                "segment_order": order,
                "customers": col(name),
                "pct": rounded_ratio(col(name) * 100, col("everyone"), 1),
            }
            for order, name in enumerate(SEGMENTS, start=1)
        )
    )


def _bucket(measure: str, inner_edges: Sequence[float]) -> Column:
    return bin_index(measure, inner_edges) + 1


def _with_scores(base: DataFrame, buckets: Mapping[str, Column]) -> DataFrame:
    scores = {
        "R_score": 6 - buckets["recency"],
        "F_score": buckets["frequency"],
        "M_score": buckets["monetary"],
    }
    r, f, m = (col(name) for name in scores)
    return base.withColumns(scores).withColumns(
        {"RFM_sum": r + f + m, "segment": assign_segment(r, f, m)}
    )
