"""Production batch job that loads orders from the available source and publishes churn risk scores."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbline.config import ChurnConfig
from ebbline.errors import EmptyInputError
from ebbline.models.base import ChurnModel, Learner
from ebbline.models.explain import feature_importance
from ebbline.models.selection import default_candidates, leaderboard_report
from ebbline.operators.anchors import compute_anchors
from ebbline.operators.cleaning import NegativeAmounts, clean_orders
from ebbline.operators.features import customer_table
from ebbline.operators.profiling import stage_counts
from ebbline.plans.export import ValidatedCustomers, fit_release, publish_run
from ebbline.plans.scoring import ModelRelease
from ebbline.plans.training import (
    CALIBRATION_REPORT,
    IMPORTANCE_REPORT,
    Holdout,
    ModelChoice,
    assess_winner,
    compare_candidates,
    comparison,
)
from ebbline.session import run_concurrently, create_local_dataframe
from ebbline.sinks.tables import TableStore
from ebbline.sources.loader import OrderSources, load_orders

log = logging.getLogger(__name__)

CV_REPORT = "cv_auc"
STAGE_REPORT = "stage_counts"


class PreparedData(NamedTuple):
    """Prepared inputs for a run: source name, transactions, validated customers and per-stage counts."""

    source: str
    transactions: DataFrame
    population: ValidatedCustomers
    stages: DataFrame


class TrainingResult(NamedTuple):
    """Training outputs for a run: the best model's holdout evaluation and its refit on all customers."""

    holdout: Holdout
    choice: ModelChoice
    release: ModelRelease

    def reports(self, explained: ChurnModel) -> dict[str, DataFrame]:
        """Build the leaderboard and calibration reports, and the feature importance report for ``explained``."""
        config = self.holdout.config
        importance = feature_importance(
            explained, self.holdout.test, config.permutation_repeats, config.seed
        )
        return {
            CV_REPORT: leaderboard_report(self.choice.cross_validation.leaderboard),
            CALIBRATION_REPORT: comparison(self.choice.cases),
            IMPORTANCE_REPORT: importance,
        }


def churn_batch_run(
    sources: OrderSources,
    output_dir: str,
    config: ChurnConfig = ChurnConfig(),
    candidates: Sequence[Learner] | None = None,
    calibrated: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """Load orders, select, calibrate and explain a model, and overwrite all outputs. Returns the scores.

    The published scores come from the uncalibrated best model unless ``calibrated`` is set.
    """
    data = prepare(sources, output_dir, config, negatives="drop")
    result = choose_and_refit(data.population, config, candidates, calibrated)
    reports = {
        STAGE_REPORT: data.stages,
        **result.reports(explained=result.choice.calibration.model),
    }
    return publish_run(
        result.release, data.population, output_dir, config, reports, store=store
    )


def prepare(
    sources: OrderSources,
    output_dir: str,
    config: ChurnConfig,
    negatives: NegativeAmounts,
) -> PreparedData:
    """Load and clean the orders and build the customer table. Raises at the first stage that has no rows."""
    source, orders = load_orders(sources, output_dir).stored()
    counts = stage_counts(orders, config.churn_days, negatives)
    stage_rows = counts.collect()
    for stage, row_count, customer_count in stage_rows:
        log.info(
            "Orders from %s, stage %s: %d rows, %d customers",
            source,
            stage,
            row_count,
            customer_count,
        )
        if row_count == 0:
            raise EmptyInputError(
                f"the orders from {source} leave no rows at stage {stage}"
            )

    transactions = clean_orders(orders, negatives)
    anchors = compute_anchors(transactions, config.churn_days)
    population = ValidatedCustomers.checked(
        customer_table(transactions, anchors, config.frequency_threshold), anchors
    )
    return PreparedData(
        source,
        transactions,
        population,
        create_local_dataframe(orders.sparkSession, stage_rows, counts.schema),
    )


def choose_and_refit(
    population: ValidatedCustomers,
    config: ChurnConfig,
    candidates: Sequence[Learner] | None,
    calibrated: bool,
) -> TrainingResult:
    """Select the best learner on the training split, then concurrently evaluate it and refit it on all customers."""
    holdout = Holdout.draw(population.rows, population.features, config)
    cv_result = compare_candidates(
        candidates or default_candidates(config.seed), holdout
    )
    tasks = [
        partial(assess_winner, cv_result, holdout),
        partial(fit_release, cv_result.winner.learner, population, config, calibrated),
    ]
    return TrainingResult(
        holdout, *run_concurrently(population.rows.sparkSession, tasks)
    )
