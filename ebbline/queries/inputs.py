"""Shared helpers for loading query inputs from a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ebbline.models.logistic import Logistic, LogisticModel
from ebbline.models.trees import TreeEnsemble
from ebbline.operators.activity import customer_activity
from ebbline.operators.anchors import Anchors, compute_anchors
from ebbline.operators.cleaning import TRANSACTION_COLUMNS, clean_orders
from ebbline.operators.features import ORDER_FEATURES, feature_matrix
from ebbline.operators.scores import filter_labelled, probability_scores
from ebbline.plans.scoring import ModelRelease
from ebbline.plans.training import Holdout
from ebbline.sources.loader import OrderSources
from ebbline.sources.tables import read_table
from ebbline.storage import new_shared_path

log = logging.getLogger(__name__)

PER_MODEL = ("model_name",)

# Feature columns of the model_inputs table used for training.
INPUT_FEATURES = ("f0", "f1", "f2", "f3", "f4", "f5", "f6")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in intermediate storage for trial runs."""
    output_path = str(output_dir) if output_dir else new_shared_path(spark, "output")
    log.info("Writing results to %s", output_path)
    return output_path


def load_order_sources(spark: SparkSession, data_dir: str) -> OrderSources:
    """Load the logged API responses, CSV files and workbooks."""
    table_names = ("order_api_pages", "order_csv_files", "order_workbooks")
    return OrderSources(*[read_table(spark, data_dir, name) for name in table_names])


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ID, timestamp and amount of each cleaned order line."""
    return clean_orders(read_table(spark, data_dir, "order_lines")).select(
        *TRANSACTION_COLUMNS
    )


def load_transactions_and_anchors(
    spark: SparkSession, data_dir: str, allow_empty: bool = True
) -> tuple[DataFrame, Anchors]:
    """Load the transactions and derive the time anchors from the latest transaction."""
    transactions_df = transactions(spark, data_dir)
    return transactions_df, compute_anchors(transactions_df, allow_empty=allow_empty)


def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity and churn label at the cutoff."""
    return customer_activity(*load_transactions_and_anchors(spark, data_dir))


def load_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's model features and churn label at the cutoff."""
    return feature_matrix(load_activity(spark, data_dir))


def load_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external models' predicted probabilities as scores."""
    scores = probability_scores(read_table(spark, data_dir, "model_outputs"))
    return scores.select("model_name", "customer_id", "fold", "score", "churned")


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external model scores that have a churn label."""
    return filter_labelled(load_model_scores(spark, data_dir))


def load_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled rows of the user-supplied feature table."""
    return filter_labelled(read_table(spark, data_dir, "model_inputs"))


def holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Split the labelled rows of the user-supplied feature table into training and test sets."""
    return Holdout.draw(read_table(spark, data_dir, "model_inputs"), INPUT_FEATURES)


def load_logistic_model(spark: SparkSession, data_dir: str) -> ModelRelease:
    """Load the saved logistic model."""
    return ModelRelease(
        LogisticModel.from_table(read_table(spark, data_dir, "model_terms")),
        Logistic.name,
    )


def load_tree_ensemble(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load the saved boosted tree ensemble."""
    return TreeEnsemble.from_table(
        read_table(spark, data_dir, "model_trees"), ORDER_FEATURES
    )
