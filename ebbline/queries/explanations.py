"""Explain saved and newly trained models."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from ebbline.models import explain
from ebbline.models.base import Learner
from ebbline.models.mllib import BoostedTrees
from ebbline.models.selection import default_candidates
from ebbline.operators.features import ORDER_FEATURES
from ebbline.plans import training
from ebbline.queries import inputs
from ebbline.session import run_concurrently
from ebbline.sinks.reports import write_report
from ebbline.storage import materialize

_REPORT = training.IMPORTANCE_REPORT


def permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the saved logistic model's accuracy drop when each feature is permuted, and write a CSV report."""
    model = inputs.load_logistic_model(spark, data_dir).model
    customers = materialize(inputs.load_order_features(spark, data_dir))
    importance = explain.permutation_importance(model, customers, ORDER_FEATURES)
    write_report(
        explain.sort_by_importance(importance),
        inputs.resolve_output_dir(spark, output_dir),
        _REPORT,
    )
    return importance


def shapley_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the saved tree ensemble's features by mean absolute Shapley value, and write a CSV report."""
    importance = explain.shapley_importance(
        inputs.load_tree_ensemble(spark, data_dir),
        inputs.load_order_features(spark, data_dir),
    )
    write_report(
        explain.sort_by_importance(importance),
        inputs.resolve_output_dir(spark, output_dir),
        _REPORT,
    )
    return importance


def customer_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree ensemble's Shapley values per customer and feature, in log-odds."""
    return explain.customer_shapley_values(
        inputs.load_tree_ensemble(spark, data_dir),
        inputs.load_order_features(spark, data_dir),
    )


def customer_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each customer's risk the most, for use in outreach."""
    return explain.risk_reasons(
        inputs.load_tree_ensemble(spark, data_dir),
        inputs.load_order_features(spark, data_dir),
    )


def explain_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: list[Learner] | None = None,
) -> DataFrame:
    """Train the candidates on the same split, compute feature importance on the test set, and write a CSV report."""
    split = inputs.holdout(spark, data_dir)

    def fit_and_explain(learner: Learner) -> DataFrame:
        importance = explain.feature_importance(
            learner.fit(split.train, split.features), split.test
        )
        return importance.select(lit(learner.name).alias("model"), "*")

    importance_dfs = run_concurrently(
        spark,
        [
            partial(fit_and_explain, learner)
            for learner in candidates or default_candidates()
        ],
    )
    importance = reduce(DataFrame.union, importance_dfs)
    report = importance.orderBy("model", desc("importance"), "feature")
    write_report(report, inputs.resolve_output_dir(spark, output_dir), _REPORT)
    return importance


def explain_calibrated_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Explain a calibrated tree model using its underlying ensemble's Shapley values, and write a CSV report."""
    output_path = inputs.resolve_output_dir(spark, output_dir)
    return training.explain_calibrated_trees(
        learner, inputs.holdout(spark, data_dir), output_path
    )
