"""Fit a learner once per fold. The results are used by both cross-validation and calibration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from ebbline.config import FOLDS, SEED
from ebbline.errors import EmptyInputError
from ebbline.functions.columns import quoted
from ebbline.models.base import NO_FOLD, ChurnModel, Learner
from ebbline.models.logistic import LogisticModel
from ebbline.operators.sampling import ClassCounts, stratified_folds
from ebbline.operators.validation import require_features
from ebbline.session import run_concurrently
from ebbline.storage import materialize


@dataclass(frozen=True)
class Folds:
    """Training rows with a ``fold`` column, materialized once and shared by all learners."""

    rows: DataFrame
    features: tuple[str, ...]
    count: int
    classes: ClassCounts

    @classmethod
    def deal(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        num_folds: int = FOLDS,
        seed: int = SEED,
    ) -> Folds:
        """Split labelled rows into stratified folds. The number of folds is capped at the row count."""
        require_features(train_df, features)
        projected_df = train_df.select("customer_id", "churned", *map(quoted, features))
        class_counts = ClassCounts.of(projected_df)
        folds_df = materialize(
            stratified_folds(projected_df, num_folds, seed, class_counts.total)
        )
        return cls(
            folds_df, tuple(features), min(num_folds, class_counts.total), class_counts
        )


@dataclass(frozen=True)
class FoldFits:
    """One learner's models, each fitted with one fold held out, and their out-of-fold margins ``x``."""

    learner: Learner
    folds: Folds
    models: Mapping[int, ChurnModel]
    held_out: DataFrame


def fit_folds(
    learners: Sequence[Learner],
    folds: Folds,
    include_full_fit: bool = False,
    keep_models: bool = True,
) -> list[FoldFits]:
    """Fit the learners concurrently on each fold's training split.

    ``include_full_fit`` adds a model fitted on all rows under ``NO_FOLD``, sharing passes if the learner supports it.
    If ``keep_models`` is false, each learner's models are released as soon as their out-of-fold margins are stored.
    """
    if folds.count < 2:
        raise EmptyInputError("folds need at least two labelled rows")

    def fit_learner(learner: Learner) -> FoldFits:
        models = learner.fit_without(
            folds.rows,
            folds.features,
            [*range(folds.count), *[NO_FOLD] * include_full_fit],
        )
        return FoldFits(
            learner,
            folds,
            models if keep_models else {},
            _predict_out_of_fold(models, folds),
        )

    return run_concurrently(
        folds.rows.sparkSession,
        [partial(fit_learner, learner) for learner in learners],
        limit=4,
    )


def _predict_out_of_fold(models: Mapping[int, ChurnModel], folds: Folds) -> DataFrame:
    columns = ("customer_id", "churned", "fold", "x")
    fold_ids = range(folds.count)
    if all(isinstance(models[fold], LogisticModel) for fold in fold_ids):
        margin = coalesce(
            *[
                when(col("fold") == fold, models[fold].margin_column())
                for fold in fold_ids
            ]
        )
        return folds.rows.withColumn("x", margin).select(*columns)

    # Run one job per fold so that no task has to load more than one fold's model.
    def predict_fold(fold: int) -> DataFrame:
        return materialize(
            models[fold]
            .margin(folds.rows.filter(col("fold") == fold), "x")
            .select(*columns)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            folds.rows.sparkSession, [partial(predict_fold, fold) for fold in fold_ids]
        ),
    )
