"""Refit the selected learner on all customers and publish scores, reports, tables and the model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import ChurnConfig
from ebbline.errors import InvalidInputError
from ebbline.functions.columns import quoted
from ebbline.models.base import Learner
from ebbline.models.calibration import calibrate
from ebbline.models.store import save_model
from ebbline.operators.anchors import Anchors
from ebbline.operators.bands import risk_band_summary
from ebbline.operators.features import ORDER_FEATURES, with_log_monetary
from ebbline.operators.sampling import ClassCounts
from ebbline.operators.trends import MonthEnds, churn_trend_snapshot
from ebbline.operators.validation import (
    count_unique_customers,
    require_columns,
    unmatched_customers,
)
from ebbline.plans.scoring import SCORE_COLUMNS, ModelRelease, score_customers
from ebbline.session import run_concurrently, create_local_dataframe
from ebbline.sinks.reports import report_path, write_reports
from ebbline.sinks.tables import (
    SCORES_TABLE,
    TREND_TABLE,
    ParquetTables,
    TableStore,
    sort_by_date_and_band,
    publish_tables,
)
from ebbline.storage import join_path, exists, materialize, stage

BAND_REPORT = "riskband_summary"
MODEL_FOLDER = "model"
MIN_CALIBRATION_ROWS = 10


@dataclass(frozen=True)
class ValidatedCustomers:
    """Customer data that has been validated for export.

    Attributes:
        rows: The customer table together with the model features.
        columns: The original customer table columns, which are the ones published.
        month_ends: The month ends spanning the earliest to the latest purchase.
    """

    rows: DataFrame
    columns: tuple[str, ...]
    features: tuple[str, ...]
    classes: ClassCounts
    anchors: Anchors
    month_ends: MonthEnds

    @classmethod
    def checked(
        cls,
        customers: DataFrame,
        anchors: Anchors,
        features: Sequence[str] = ORDER_FEATURES,
        feature_matrix: DataFrame | None = None,
    ) -> ValidatedCustomers:
        """Validate the export inputs, failing before any file is written.

        Features come from the customer table, or from a separate ``feature_matrix`` with the same customer IDs.
        """
        if not features:
            raise InvalidInputError("an export needs at least one feature")
        require_columns(
            customers,
            ["customer_id", "churned", "first_purchase", "last_purchase"],
            "the customers",
        )
        date_range_aggs = F.min("first_purchase"), F.max("last_purchase")
        customer_count, min_date, max_date, *counts = count_unique_customers(
            customers, "customers", *date_range_aggs, *ClassCounts.aggregates()
        )
        class_counts = ClassCounts(*counts)
        if class_counts.total != customer_count:
            raise InvalidInputError(
                f"{customer_count - class_counts.total} of the customers have no label of 0 or 1"
            )
        if feature_matrix is not None:
            features_df = _join_missing_features(customers, feature_matrix, features)
        else:
            features_df = (
                with_log_monetary(customers)
                if "monetary_lifetime" in customers.columns
                else customers
            )
            require_columns(features_df, features, "the customers")
        return cls(
            features_df,
            tuple(customers.columns),
            tuple(features),
            class_counts,
            anchors,
            MonthEnds.between(min_date, max_date),
        )


def export_scores(
    learner: Learner,
    population: ValidatedCustomers,
    output_dir: str,
    config: ChurnConfig = ChurnConfig(),
    calibrated: bool = False,
    reports: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Fit the final model, publish all outputs and return the scores. See :func:`publish_run`."""
    release = fit_release(learner, population, config, calibrated)
    return publish_run(release, population, output_dir, config, reports)


def fit_release(
    learner: Learner,
    population: ValidatedCustomers,
    config: ChurnConfig = ChurnConfig(),
    calibrated: bool = False,
) -> ModelRelease:
    """Fit a model on all customers. Calibration is skipped if there are too few rows or only one class."""
    train_df = population.rows
    features = population.features
    class_counts = population.classes
    if (
        calibrated
        and min(class_counts) > 0
        and class_counts.total >= MIN_CALIBRATION_ROWS
    ):
        model, method = calibrate(
            learner, train_df, features, "isotonic", config.folds, config.seed
        )
        return ModelRelease(
            model, f"{learner.name} + Calibrated", config.model_version, method
        )
    return ModelRelease(
        learner.fit(train_df, features), learner.name, config.model_version
    )


def publish_run(
    release: ModelRelease,
    population: ValidatedCustomers,
    output_dir: str,
    config: ChurnConfig = ChurnConfig(),
    reports: Mapping[str, DataFrame] | None = None,
    trend_fn: Callable[[DataFrame, int], DataFrame] | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Score the customers, overwrite the run's outputs and return the scores.

    Args:
        release: The final model.
        population: The customers to score.
        output_dir: Directory for the CSV reports, the model and, by default, the reporting tables.
        config: Run configuration, recorded in the model's manifest.
        reports: CSV reports to write in addition to the scores, band summary and trend, keyed by name.
        trend_fn: Builds the monthly trend from the scores and churn days. The default uses last purchase dates.
        store: Alternative destination for the reporting tables.
    """
    spark = population.rows.sparkSession
    anchors = population.anchors
    scored = score_customers(
        release, population.rows, anchors.reference.date(), population.classes.total
    )
    scores = stage(scored.select(*map(quoted, population.columns), *SCORE_COLUMNS))
    trend_fn = trend_fn or partial(
        churn_trend_snapshot, month_ends=population.month_ends
    )
    # Safe to collect: the trend has four rows per month regardless of the customer count.
    trend = trend_fn(scores, anchors.churn_days)
    trend_rows = trend.collect()
    trend = create_local_dataframe(spark, trend_rows, trend.schema)

    reports = {
        SCORES_TABLE: scores.drop("model_name", "model_version"),
        BAND_REPORT: risk_band_summary(scores).orderBy("band_order").drop("band_order"),
        **(reports or {}),
    }
    # Write an empty trend only to overwrite a stale report, which would otherwise look current.
    if trend_rows or exists(spark, report_path(output_dir, TREND_TABLE)):
        reports[TREND_TABLE] = sort_by_date_and_band(trend)

    provenance = release.name, release.calibration, anchors.reference, config
    write_tasks = [
        partial(write_reports, reports, output_dir),
        partial(publish_tables, scores, trend, store or ParquetTables(output_dir)),
        partial(
            save_model,
            spark,
            release.model,
            join_path(output_dir, MODEL_FOLDER),
            *provenance,
        ),
    ]
    run_concurrently(spark, write_tasks)
    return scores


def _join_missing_features(
    customers: DataFrame, feature_matrix: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the feature columns missing from ``customers`` by joining ``feature_matrix`` on ``customer_id``."""
    require_columns(feature_matrix, features, "the feature matrix")
    count_unique_customers(feature_matrix, "feature rows")
    unmatched_count = sum(unmatched_customers(customers, feature_matrix).first())
    if unmatched_count:
        raise InvalidInputError(
            f"the customers and the feature matrix do not align: {unmatched_count} ids are in only one"
        )
    missing_features = [name for name in features if name not in customers.columns]
    return materialize(
        customers.join(
            feature_matrix.select("customer_id", *map(quoted, missing_features)),
            "customer_id",
        )
    )
