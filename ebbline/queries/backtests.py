"""Backtest models and churn definitions at historical cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbline.models.logistic import Logistic
from ebbline.operators import backtesting, drift
from ebbline.operators.bands import risk_bands
from ebbline.operators.features import ORDER_FEATURES
from ebbline.plans import retraining, training
from ebbline.queries import inputs
from ebbline.storage import materialize


def rolling_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features and churn labels at four cutoffs, one churn period apart."""
    return backtesting.rolling_cutoff_features(
        *inputs.load_transactions_and_anchors(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift over one churn period, as a signal for retraining."""
    snapshots = materialize(
        backtesting.rolling_cutoff_features(
            *inputs.load_transactions_and_anchors(spark, data_dir), snapshots=2
        )
    )
    return drift.feature_drift(
        snapshots.filter("snapshot = 1"),
        snapshots.filter("snapshot = 0"),
        ORDER_FEATURES,
    )


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed churn in each of the saved model's risk bands at four historical cutoffs."""
    scored = inputs.load_logistic_model(spark, data_dir).model.score(
        rolling_cutoff_features(spark, data_dir)
    )
    predictions = materialize(
        scored.select("snapshot", "customer_id", "score", "churned")
    )
    return backtesting.band_outcomes(
        risk_bands(predictions, ["snapshot"]), ["snapshot"]
    )


def out_of_time_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier cutoffs only, write a metrics report, and return the scores at the latest cutoff."""
    snapshots = rolling_cutoff_features(spark, data_dir)
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    return training.out_of_time_training(
        Logistic(), snapshots, ORDER_FEATURES, resolved_dir
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC on the latest period after retraining without each feature group."""
    return retraining.feature_group_ablation(
        Logistic(), rolling_cutoff_features(spark, data_dir)
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score current customers with the saved model, or a retrained one if its AUC on the latest period is higher."""
    champion = inputs.load_logistic_model(spark, data_dir)
    resolved_dir = inputs.resolve_output_dir(spark, output_dir)
    scores = retraining.retrain_and_promote(
        champion, Logistic(), inputs.transactions(spark, data_dir), resolved_dir
    )
    decision_columns = "saved_auc", "challenger_auc", "promoted"
    return scores.select(
        "customer_id", "risk_score", "risk_band", "reference_date", *decision_columns
    )


def churn_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate and both churn definitions across churn period lengths."""
    return backtesting.churn_window_sensitivity(
        *inputs.load_transactions_and_anchors(spark, data_dir)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RFM segment transitions over one churn period, with the subsequent churn for each."""
    return backtesting.segment_migration(
        *inputs.load_transactions_and_anchors(spark, data_dir)
    )
