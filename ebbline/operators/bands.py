"""Risk band assignment and retention reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    rint,
    row_number,
    when,
)

from ebbline.functions.columns import explode_rows, array_literal, alias_columns
from ebbline.functions.numeric import money_sum, round_half_even
from ebbline.operators.activity import customer_totals
from ebbline.operators.joins import join_group_stats
from ebbline.operators.ordering import with_rank
from ebbline.operators.scores import risk_sort_keys
from ebbline.storage import materialize

# Bands from lowest to highest risk, and the upper rank percentile of every band except the last.
BANDS = ("Low", "Medium", "High", "Critical")
BAND_PERCENTILES = (60, 85, 95)
UNCLASSIFIED = "Unclassified"
SCORE_DECIMALS = 4

_SCORE_SCALE = 10.0**SCORE_DECIMALS
_SKETCH_ACCURACY = 5_000
_MAX_TOP_K_LIMIT = 1_000


def band_order(band: Column) -> Column:
    """Return a band's ordinal, from 1 (Low) to 4 (Critical)."""
    return array_position(array_literal(BANDS, "string"), band).cast("int")


def risk_bands(
    scores: DataFrame,
    by: Sequence[str] = (),
    percentiles: Sequence[float] = BAND_PERCENTILES,
    size: int | None = None,
) -> DataFrame:
    """Replace ``score`` with ``risk_rank``, the rounded ``risk_score`` and ``risk_band``.

    Customers are ranked by unrounded score, with ties broken by id. Bands are assigned by rank, so their
    sizes depend only on the number of customers. Pass the row count as ``size`` to avoid a count action.
    """
    ranked_df = with_rank(scores, [col("score"), col("customer_id")], by, size=size)
    band = _first_matching_band(
        [col("_rank") * 100 <= col("_rank_total") * pct for pct in percentiles]
    )
    return ranked_df.withColumns(
        {
            "risk_rank": col("_rank"),
            "risk_score": round_half_even(col("score"), SCORE_DECIMALS),
            "risk_band": band,
        }
    ).drop("score", "_rank", "_rank_total")


def band_cut_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's maximum Low, Medium and High scores using approximate percentiles."""
    bounds = percentile_approx(
        "score", [pct / 100 for pct in BAND_PERCENTILES], _SKETCH_ACCURACY
    )
    return scores.groupBy(*by).agg(
        *alias_columns(
            {
                _cut_point_column_name(band): bounds[i]
                for i, band in enumerate(BANDS[:-1])
            }
        )
    )


def bands_from_cut_points(
    scores: DataFrame, cut_points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``risk_band`` by comparing scores with stored cut points; no ranking is needed."""
    cut_point_columns = [_cut_point_column_name(band) for band in BANDS[:-1]]
    band = _first_matching_band(
        [col("score") <= col(name) for name in cut_point_columns]
    )
    return (
        join_group_stats(scores, cut_points, by)
        .withColumn("risk_band", band)
        .drop(*cut_point_columns)
    )


def add_run_metadata(
    scores: DataFrame,
    model_name: str,
    model_version: str,
    reference_date: date,
    scored_at: datetime | None = None,
) -> DataFrame:
    """Add scoring run metadata. ``scored_at`` is fixed at call time, so it is the same in all outputs."""
    return scores.withColumns(
        {
            "scored_at": lit(scored_at or datetime.now(timezone.utc)),
            "reference_date": lit(reference_date.isoformat()).cast("date"),
            "model_name": lit(model_name),
            "model_version": lit(model_version),
        }
    )


def mean_risk_score() -> Column:
    """Return an aggregate for the mean rounded risk score, summed as whole numbers to keep the sum exact."""
    return avg(_scaled_score()) / _SCORE_SCALE


def risk_band_summary(banded_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the customer count ``n`` and rounded mean score for all four bands; empty bands have a null mean."""
    scores_by_band = {
        band: when(col("risk_band") == band, _scaled_score()) for band in BANDS
    }
    return banded_df.groupBy(*by).agg(
        explode_rows(
            {
                "risk_band": band,
                "band_order": order,
                "n": count(scaled_score),
                "avg_score": rint(avg(scaled_score)) / _SCORE_SCALE,
            }
            for order, (band, scaled_score) in enumerate(
                scores_by_band.items(), start=1
            )
        )
    )


def top_risk_customers(
    scores: DataFrame, transactions: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` customers by score per group, with rank (``place``), last purchase and total spend.

    For a small ``size``, Spark applies the limit per partition before the shuffle; larger sizes use
    range-partitioned ranking. Only the selected customers' transactions are aggregated.
    """
    sort_keys = risk_sort_keys()
    projected_df = scores.select(*by, "customer_id", "score")
    if size <= _MAX_TOP_K_LIMIT:
        ranked_df = projected_df.withColumn(
            "_rank", row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
        )
    else:
        ranked_df = with_rank(projected_df, sort_keys, by)
    rank = col("_rank").cast("int").alias("place")
    top_df = materialize(
        ranked_df.filter(col("_rank") <= size).select(*by, rank, "customer_id", "score")
    )
    purchases = join_group_stats(
        transactions, top_df.select("customer_id").distinct(), ["customer_id"]
    )
    return top_df.join(customer_totals(purchases), "customer_id", "left").select(
        *top_df.columns,
        "last_purchase",
        coalesce("monetary", lit(0.0)).alias("monetary"),
    )


def segment_risk_matrix(
    segmented_df: DataFrame, banded_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute customer count, spend, mean recency and mean score per group, segment and band.

    Segmented customers with no band in a group are reported as ``Unclassified``. Their totals are the
    segment totals minus the classified totals, which avoids a cross join between customers and groups.
    """
    sum_exprs = [
        F.sum("customers").alias("customers"),
        money_sum(col("monetary")).alias("monetary"),
        F.sum("recency").alias("recency"),
    ]
    customers = segmented_df.select(
        "customer_id", "segment", lit(1).alias("customers"), "monetary", "recency"
    )
    scores = banded_df.select(*by, "customer_id", "risk_band", "risk_score").join(
        customers, "customer_id", "left"
    )
    cells = materialize(
        scores.groupBy(*by, "segment", "risk_band").agg(
            *sum_exprs, mean_risk_score().alias("avg_score")
        )
    )
    classified = cells.dropna(subset="segment")

    totals = customers.groupBy("segment").agg(*sum_exprs)
    totals_array = array_literal(
        [row.asDict() for row in totals.collect()], totals.schema.simpleString()
    )
    negated_classified = classified.select(
        *by, "segment", -col("customers"), -col("monetary"), -col("recency")
    )
    signed_totals = (
        cells.select(*by)
        .distinct()
        .select(*by, inline(totals_array))
        .union(negated_classified)
    )
    unclassified = (
        signed_totals.groupBy(*by, "segment")
        .agg(*sum_exprs)
        .filter(col("customers") > 0)
    )

    matrix = classified.unionByName(
        unclassified.withColumn("risk_band", lit(UNCLASSIFIED)),
        allowMissingColumns=True,
    )
    mean_recency = (col("recency") / col("customers")).alias("avg_recency")
    return matrix.select(
        *by, "segment", "risk_band", "customers", "monetary", mean_recency, "avg_score"
    )


def _first_matching_band(conditions: Sequence[Column]) -> Column:
    """Return the lowest band whose condition is true, defaulting to the highest band."""
    branches = [
        when(condition, band)
        for band, condition in zip(BANDS[:-1], conditions, strict=True)
    ]
    return coalesce(*branches, lit(BANDS[-1]))


def _cut_point_column_name(band: str) -> str:
    return f"{band.lower()}_max"


def _scaled_score() -> Column:
    return rint(col("risk_score") * _SCORE_SCALE)
