"""Score customers with saved models and publish the results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbline.config import MODEL_VERSION
from ebbline.functions.numeric import sigmoid
from ebbline.models.logistic import Logistic
from ebbline.operators.activity import customer_activity
from ebbline.operators.backtesting import rolling_anchors, rolling_cutoff_features
from ebbline.operators.bands import risk_bands
from ebbline.operators.features import customer_table, feature_matrix
from ebbline.operators.trends import churn_trend_snapshot
from ebbline.plans import scoring
from ebbline.plans.campaigns import plan_campaigns
from ebbline.plans.scheduled import ScoreStore
from ebbline.queries import inputs
from ebbline.sinks.tables import ParquetTables, publish_tables
from ebbline.sources.tables import read_table
from ebbline.storage import materialize


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = Logistic.name,
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Score all customers at the cutoff with the saved logistic model, assign risk bands, and write the results."""
    release = replace(
        inputs.load_logistic_model(spark, data_dir),
        name=model_name,
        version=model_version,
    )
    transactions, anchors = inputs.load_transactions_and_anchors(spark, data_dir)
    features = feature_matrix(customer_activity(transactions, anchors)).drop("churned")
    scores = scoring.score_customers(release, features, anchors.reference.date())
    store = ParquetTables(inputs.resolve_output_dir(spark, output_dir))
    return store.replace(
        "risk_scores", scores.select("customer_id", *scoring.SCORE_COLUMNS)
    ).drop("scored_at")


def score_current_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all customers, including new ones, as of the reference date and overwrite the current scores table."""
    release = inputs.load_logistic_model(spark, data_dir)
    store = ParquetTables(inputs.resolve_output_dir(spark, output_dir))
    scores = scoring.score_current_customers(
        release, inputs.transactions(spark, data_dir), store
    )
    return scores.select(
        "customer_id",
        "recency",
        "frequency_recent",
        "risk_score",
        "risk_band",
        "reference_date",
    )


def retention_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each customer a playbook action by current segment and risk band, and write a cost report."""
    release = inputs.load_logistic_model(spark, data_dir)
    transactions = inputs.transactions(spark, data_dir)
    playbook = read_table(spark, data_dir, "campaign_playbook")
    return plan_campaigns(
        release, transactions, playbook, inputs.resolve_output_dir(spark, output_dir)
    )


def score_with_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's margin and churn probability with the saved boosted tree ensemble."""
    margins = inputs.load_tree_ensemble(spark, data_dir).margin(
        inputs.load_order_features(spark, data_dir)
    )
    return margins.select(
        "customer_id", "margin", sigmoid(col("margin")).alias("score"), "churned"
    )


def publish_bi_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the score and monthly trend reporting tables, and return the published scores."""
    transactions, anchors = inputs.load_transactions_and_anchors(
        spark, data_dir, allow_empty=False
    )
    customers = customer_table(transactions, anchors)
    release = inputs.load_logistic_model(spark, data_dir)
    scores = materialize(
        scoring.score_activity(release, customers, anchors.reference.date())
    )
    store = ParquetTables(inputs.resolve_output_dir(spark, output_dir))
    return publish_tables(scores, churn_trend_snapshot(scores), store).drop("ScoredAt")


def scheduled_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert scores for four rolling cutoffs, skipping completed runs, and return the current scores table."""
    score_store = ScoreStore(spark, inputs.resolve_output_dir(spark, output_dir))
    transactions, anchors = inputs.load_transactions_and_anchors(spark, data_dir)
    runs = enumerate(rolling_anchors(anchors))
    pending_runs = [
        (snapshot_index, run.cutoff)
        for snapshot_index, run in runs
        if not score_store.has_run(run.cutoff)
    ]
    if pending_runs:
        scored = inputs.load_logistic_model(spark, data_dir).model.score(
            rolling_cutoff_features(transactions, anchors)
        )
        banded = materialize(
            risk_bands(
                materialize(scored.select("snapshot", "customer_id", "score")),
                ["snapshot"],
            )
        )
        for snapshot_index, cutoff in reversed(pending_runs):
            score_store.merge(cutoff, banded.filter(col("snapshot") == snapshot_index))
    return score_store.read()
