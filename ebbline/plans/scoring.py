"""Score customers with a trained model and assign risk bands."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ebbline.config import CHURN_DAYS, MODEL_VERSION
from ebbline.models.base import ChurnModel
from ebbline.models.calibration import UNCALIBRATED
from ebbline.operators.activity import customer_activity
from ebbline.operators.anchors import Anchors, compute_anchors
from ebbline.operators.bands import risk_bands, add_run_metadata
from ebbline.operators.features import with_log_monetary
from ebbline.sinks.tables import TableStore
from ebbline.storage import stage

CURRENT_SCORES_TABLE = "current_scores"
SCORE_COLUMNS = (
    "risk_score",
    "risk_band",
    "scored_at",
    "reference_date",
    "model_name",
    "model_version",
)


@dataclass(frozen=True)
class ModelRelease:
    """A trained model with the name and version recorded alongside its scores."""

    model: ChurnModel
    name: str
    version: str = MODEL_VERSION
    calibration: str = UNCALIBRATED


def score_customers(
    release: ModelRelease,
    customers: DataFrame,
    reference_date: date,
    row_count: int | None = None,
) -> DataFrame:
    """Add risk score, risk band and run metadata to customer feature rows. Pass ``row_count`` if it is known."""
    banded = risk_bands(stage(release.model.score(customers)), size=row_count).drop(
        "risk_rank"
    )
    return add_run_metadata(banded, release.name, release.version, reference_date)


def score_activity(
    release: ModelRelease, activity: DataFrame, reference_date: date
) -> DataFrame:
    """Run :func:`score_customers` on an activity or customer table, temporarily adding ``log_monetary_lifetime``."""
    return score_customers(release, with_log_monetary(activity), reference_date).drop(
        "log_monetary_lifetime"
    )


def compute_scoring_anchors(
    transactions: DataFrame, churn_days: int = CHURN_DAYS
) -> Anchors:
    """Return anchors with the cutoff on the day after the latest transaction, so features use all transactions."""
    return compute_anchors(transactions, churn_days, allow_empty=True).shifted(1)


def score_current_customers(
    release: ModelRelease,
    transactions: DataFrame,
    store: TableStore,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Score all customers, including new ones, for the upcoming churn period and overwrite the current scores."""
    anchors = compute_scoring_anchors(transactions, churn_days)
    activity = customer_activity(transactions, anchors).drop(
        "frequency_future", "monetary_future", "churned"
    )
    return store.replace(
        CURRENT_SCORES_TABLE, score_activity(release, activity, anchors.cutoff.date())
    )
