"""Out-of-time evaluation for champion/challenger promotion and feature group ablation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ebbline.config import ChurnConfig
from ebbline.functions.columns import explode_rows
from ebbline.models.base import ChurnModel, Learner
from ebbline.models.store import save_model
from ebbline.operators.anchors import compute_anchors
from ebbline.operators.backtesting import rolling_cutoff_features
from ebbline.operators.features import ORDER_FEATURES
from ebbline.operators.metrics import REPORT_DECIMALS, roc_auc
from ebbline.operators.sampling import ClassCounts
from ebbline.plans.export import MODEL_FOLDER
from ebbline.plans.scoring import ModelRelease, score_current_customers
from ebbline.session import run_concurrently, create_local_dataframe
from ebbline.sinks.reports import write_report
from ebbline.sinks.tables import ParquetTables
from ebbline.storage import join_path, materialize

PROMOTION_REPORT = "promotion"

_RECENT_FEATURES = (
    "frequency_recent",
    "monetary_recent",
    "avg_order_value_recent",
    "is_weekly_buyer",
)
_LIFETIME_FEATURES = (
    "frequency_lifetime",
    "avg_order_value_lifetime",
    "days_since_first_purchase",
    "log_monetary_lifetime",
)
FEATURE_GROUPS = {
    "none": (),
    "recency": ("recency",),
    "recent": _RECENT_FEATURES,
    "season": ("share_Q1", "share_Q2", "share_Q3", "share_Q4"),
    "lifetime": _LIFETIME_FEATURES,
    "recency+recent": ("recency", *_RECENT_FEATURES),
}


@dataclass(frozen=True)
class Backtest:
    """An out-of-time split of feature snapshots: the latest is the holdout and the rest are the training set."""

    snapshots: DataFrame
    can_train: bool

    @classmethod
    def of(cls, snapshots: DataFrame) -> Backtest:
        """Materialize the snapshots and check whether the training set contains both classes."""
        materialized = materialize(snapshots)
        return cls(
            materialized, min(ClassCounts.of(materialized.filter("snapshot > 0"))) > 0
        )

    def fit(self, learner: Learner, features: Sequence[str]) -> ChurnModel:
        """Fit a model on all snapshots except the holdout."""
        return learner.fit(self.snapshots.filter("snapshot > 0"), features)

    def aucs(self, models: Mapping[str, ChurnModel]) -> DataFrame:
        """Compute ``cases``, ``churners`` and ``auc`` per ``model`` on the holdout, in a single ranking pass."""
        holdout = self.snapshots.filter("snapshot = 0")
        for index, model in enumerate(models.values()):
            holdout = model.score(holdout, f"score_{index}")
        scores = explode_rows(
            {"model": name, "score": col(f"score_{index}")}
            for index, name in enumerate(models)
        )
        return roc_auc(holdout.select("churned", scores), ["model"])


def retrain_and_promote(
    champion: ModelRelease,
    learner: Learner,
    transactions: DataFrame,
    output_dir: str,
    config: ChurnConfig = ChurnConfig(),
) -> DataFrame:
    """Compare a new challenger with the champion, save the better model, and score current customers with it.

    The challenger is promoted only if its holdout AUC is strictly higher, compared after rounding to ignore noise.
    It is then refitted on all snapshots. The decision is written to a report and added to the scores.
    """
    spark = transactions.sparkSession
    anchors = compute_anchors(transactions, config.churn_days, allow_empty=True)
    backtest = Backtest.of(rolling_cutoff_features(transactions, anchors))
    candidates = {"saved_auc": champion.model}
    if backtest.can_train:
        candidates["challenger_auc"] = backtest.fit(learner, ORDER_FEATURES)
    aucs = {
        row.model: round(row.auc, REPORT_DECIMALS)
        for row in backtest.aucs(candidates).dropna().collect()
    }
    promoted = len(aucs) == 2 and aucs["challenger_auc"] > aucs["saved_auc"]
    if promoted:
        champion = ModelRelease(
            learner.fit(backtest.snapshots, ORDER_FEATURES),
            learner.name,
            config.model_version,
        )

    decision_columns = {
        name: lit(aucs.get(name)).cast("double")
        for name in ("saved_auc", "challenger_auc")
    }
    decision_columns["promoted"] = lit(promoted)
    write_report(
        spark.range(1, numPartitions=1).withColumns(decision_columns).drop("id"),
        output_dir,
        PROMOTION_REPORT,
    )
    provenance = (
        champion.name,
        champion.calibration,
        anchors.reference if promoted else None,
        config,
    )
    save_model(spark, champion.model, join_path(output_dir, MODEL_FOLDER), *provenance)
    scores = score_current_customers(
        champion, transactions, ParquetTables(output_dir), config.churn_days
    )
    return scores.withColumns(decision_columns)


def feature_group_ablation(
    learner: Learner,
    snapshots: DataFrame,
    groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
) -> DataFrame:
    """Return the holdout AUC after retraining without each group, or no rows if the training set lacks a class."""
    spark = snapshots.sparkSession
    backtest = Backtest.of(snapshots)
    feature_subsets = {
        group: [name for name in ORDER_FEATURES if name not in dropped]
        for group, dropped in groups.items()
    }
    results = []
    if backtest.can_train:
        models = run_concurrently(
            spark,
            [
                partial(backtest.fit, learner, features)
                for features in feature_subsets.values()
            ],
        )
        results = backtest.aucs(dict(zip(feature_subsets, models))).collect()
    rows = [
        (group, len(feature_subsets[group]), *metrics) for group, *metrics in results
    ]
    return create_local_dataframe(
        spark,
        rows,
        "dropped string, features int, cases long, churners long, auc double",
    )
