"""Exploratory churn study: run the batch job with refunds included and export the data for every chart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ebbline.config import ChurnConfig
from ebbline.models.base import Learner
from ebbline.operators import profiling
from ebbline.operators.curves import pr_curve, reliability_curve, roc_curve
from ebbline.operators.metrics import (
    average_precision,
    classification_report,
    confusion_matrices,
)
from ebbline.operators.rfm import segment_distribution
from ebbline.operators.trends import churn_trend_asof
from ebbline.plans.batch_run import (
    STAGE_REPORT,
    PreparedData,
    choose_and_refit,
    prepare,
)
from ebbline.plans.export import publish_run
from ebbline.session import run_concurrently
from ebbline.sinks.tables import TableStore
from ebbline.sources.loader import OrderSources
from ebbline.storage import materialize


def churn_study_run(
    sources: OrderSources,
    output_dir: str,
    config: ChurnConfig = ChurnConfig(),
    candidates: Sequence[Learner] | None = None,
    calibrated: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """Profile the orders, compare models, and publish scores and chart data. Return the scores.

    Unlike the batch job, this counts refunds as negative spend, explains the best model without calibration,
    and reports the point-in-time trend as of each month end.
    """
    data = prepare(sources, output_dir, config, negatives="keep")
    exploration, models = run_concurrently(
        data.transactions.sparkSession,
        [
            partial(exploration_reports, data, config.churn_days),
            partial(choose_and_refit, data.population, config, candidates, calibrated),
        ],
    )
    reports = {
        **exploration,
        **held_out_reports(models.choice.cases),
        **models.reports(explained=models.choice.plain),
    }
    trend_fn = partial(churn_trend_asof, data.transactions)
    return publish_run(
        models.release, data.population, output_dir, config, reports, trend_fn, store
    )


def exploration_reports(data: PreparedData, churn_days: int) -> dict[str, DataFrame]:
    """Build the data profiling reports for orders and customers."""
    status = profiling.recency_status(data.transactions, churn_days)
    return {
        STAGE_REPORT: data.stages,
        "dataset_profile": profiling.dataset_profile(data.transactions, data.source),
        "monthly_volume": profiling.monthly_volume(data.transactions),
        "recency_histogram": profiling.recency_histogram(status).orderBy("bin"),
        "class_balance": profiling.class_balance(status),
        "segment_distribution": segment_distribution(data.population.rows),
    }


def held_out_reports(predictions: DataFrame) -> dict[str, DataFrame]:
    """Build confusion matrices, classification reports and curves per ``model_name`` from holdout predictions."""
    group_cols = ["model_name"]
    matrices = materialize(confusion_matrices(predictions, group_cols))
    return {
        "confusion_matrices": matrices,
        "classification_report": classification_report(matrices, group_cols),
        "average_precision": average_precision(predictions, group_cols),
        "roc_curve": roc_curve(predictions, group_cols).orderBy(*group_cols, "flagged"),
        "pr_curve": pr_curve(predictions, group_cols).orderBy(*group_cols, "flagged"),
        "reliability_curve": reliability_curve(predictions, group_cols).orderBy(
            *group_cols, "bin"
        ),
    }
