"""End-to-end jobs that load orders and publish churn scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbline.models.base import Learner
from ebbline.models.logistic import Logistic
from ebbline.operators.features import customer_table
from ebbline.plans import batch_run, export, study
from ebbline.queries import inputs
from ebbline.sinks.reports import read_report
from ebbline.sinks.tables import SCORES_TABLE
from ebbline.sources.loader import OrderSources
from ebbline.sources.tables import read_table

_HISTORY_COLUMNS = ("customer_id", "recency", "frequency_lifetime")
_OUTCOME_COLUMNS = ("churned", "risk_score", "risk_band")


def churn_batch_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: list[Learner] | None = None,
) -> DataFrame:
    """Load orders, select, calibrate and explain a model, and publish risk scores, reports and the model."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    scores = batch_run.churn_batch_run(
        inputs.load_order_sources(spark, data_dir), output_path, candidates=candidates
    )
    return scores.select(
        *_HISTORY_COLUMNS,
        "monetary_lifetime",
        "segment",
        *_OUTCOME_COLUMNS,
        "reference_date",
        "model_name",
    )


def churn_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: list[Learner] | None = None,
) -> DataFrame:
    """Run the churn study on the CSV orders, including refunds, to produce a profile, segments, models and chart data."""
    sources = OrderSources(csv_files=read_table(spark, data_dir, "order_csv_files"))
    scores = study.churn_study_run(
        sources, inputs.resolve_output_dir(spark, output_dir), candidates=candidates
    )
    rounded_spend = col("monetary").alias("monetary_lifetime")
    return scores.select(
        *_HISTORY_COLUMNS,
        rounded_spend,
        *_OUTCOME_COLUMNS,
        "reference_date",
        "model_name",
    )


def export_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic baseline on all customers, publish all outputs, and read back the exported scores."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    scores = export.export_scores(
        Logistic(), _load_population(spark, data_dir), output_path
    )
    exported_scores = read_report(
        spark,
        output_path,
        SCORES_TABLE,
        scores.drop("model_name", "model_version").schema,
    )
    return exported_scores.select(
        "customer_id", "recency", *_OUTCOME_COLUMNS, "reference_date"
    )


def export_calibrated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and calibrate the logistic baseline, and publish its churn probabilities."""
    customers = _load_population(spark, data_dir)
    release = export.fit_release(Logistic(), customers, calibrated=True)
    scores = export.publish_run(
        release, customers, inputs.resolve_output_dir(spark, output_dir)
    )
    calibration_method = lit(release.calibration).alias("calibration_used")
    return scores.select(
        "customer_id", "recency", *_OUTCOME_COLUMNS, "model_name", calibration_method
    )


def _load_population(spark: SparkSession, data_dir: str) -> export.ValidatedCustomers:
    transactions, anchors = inputs.load_transactions_and_anchors(
        spark, data_dir, allow_empty=False
    )
    return export.ValidatedCustomers.checked(
        customer_table(transactions, anchors), anchors
    )
