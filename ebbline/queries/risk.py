"""Compute risk bands and churn trends from external model scores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import bands, scores, trends
from ebbline.queries import inputs
from ebbline.queries.customers import rfm_segments
from ebbline.queries.inputs import PER_MODEL
from ebbline.session import run_concurrently
from ebbline.sinks.reports import write_report
from ebbline.sinks.tables import ParquetTables
from ebbline.sources.tables import read_table
from ebbline.storage import materialize


def churn_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive churn scores from the first available model output: probability, margin or predicted label."""
    scored = scores.churn_probabilities(
        read_table(spark, data_dir, "model_outputs"), PER_MODEL
    )
    return scored.select(
        "model_name", "customer_id", "score", "score_source", "churned"
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by score within each model and assign a Low, Medium, High or Critical risk band."""
    banded = bands.risk_bands(inputs.load_model_scores(spark, data_dir), PER_MODEL)
    return banded.select(
        "model_name", "customer_id", "risk_rank", "risk_band", "risk_score"
    )


def approx_risk_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign risk bands using approximate cut points, and save the cut points for reuse on new customers."""
    scored = inputs.load_model_scores(spark, data_dir)
    store = ParquetTables(inputs.resolve_output_dir(spark, output_dir))
    cut_points = store.replace(
        "band_cut_points", bands.band_cut_points(scored, PER_MODEL)
    )
    banded = bands.bands_from_cut_points(scored, cut_points, PER_MODEL)
    return banded.select("model_name", "customer_id", "score", "risk_band")


def risk_band_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the customer count and mean score per model and risk band, and write a CSV report."""
    summary = materialize(
        bands.risk_band_summary(risk_bands(spark, data_dir), PER_MODEL)
    )
    report = summary.orderBy("model_name", "band_order")
    write_report(
        report, inputs.resolve_output_dir(spark, output_dir), "riskband_summary"
    )
    return summary


def top_risk_customers(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return each model's highest-risk customers with their last purchase and spend, for retention outreach."""
    scored = inputs.load_model_scores(spark, data_dir)
    transactions = inputs.transactions(spark, data_dir)
    return bands.top_risk_customers(scored, transactions, size, PER_MODEL)


def segment_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate RFM segments and each model's risk bands to show where high-value customers are at risk."""
    segmented, banded = run_concurrently(
        spark, [partial(query, spark, data_dir) for query in (rfm_segments, risk_bands)]
    )
    return bands.segment_risk_matrix(segmented, banded, PER_MODEL)


def churn_trend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly churn rate per risk band from each customer's last purchase as of the cutoff."""
    history = materialize(
        inputs.load_activity(spark, data_dir).select(
            "customer_id", "first_purchase", "last_purchase"
        )
    )
    month_ends = trends.MonthEnds.covering(history, "first_purchase", "last_purchase")
    banded = risk_bands(spark, data_dir).join(history, "customer_id")
    return trends.churn_trend_snapshot(banded, by=PER_MODEL, month_ends=month_ends)


def churn_trend_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time churn rate per risk band at each month end."""
    return trends.churn_trend_asof(
        inputs.transactions(spark, data_dir), risk_bands(spark, data_dir), by=PER_MODEL
    )
