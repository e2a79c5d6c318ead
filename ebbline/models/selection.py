"""Model selection by cross-validated ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from ebbline.config import SEED
from ebbline.errors import InvalidInputError
from ebbline.functions.columns import array_literal
from ebbline.models.base import Learner
from ebbline.models.folds import FoldFits, Folds, fit_folds
from ebbline.models.logistic import Logistic
from ebbline.models.mllib import BoostedTrees, RandomForest
from ebbline.operators.metrics import leaderboard, roc_auc
from ebbline.storage import materialize


@dataclass(frozen=True)
class CrossValidationResult:
    """The result of cross-validating candidate learners.

    Attributes:
        fold_aucs: ``cases``, ``churners`` and ``auc`` per ``model`` and ``fold``.
        leaderboard: ``auc_mean``, ``auc_std``, ``folds``, ``place`` and ``selected`` per ``model``.
        winner: The selected learner's per-fold fits, which calibration can reuse without refitting.
    """

    fold_aucs: DataFrame
    leaderboard: DataFrame
    winner: FoldFits


def default_candidates(seed: int = SEED) -> list[Learner]:
    """Return the three default learners, simplest first so that ties favor the simpler model."""
    return [Logistic(), RandomForest(seed=seed), BoostedTrees(seed=seed)]


def cross_validate(
    candidates: Sequence[Learner], folds: Folds, keep_models: bool = True
) -> CrossValidationResult:
    """Compare candidates on the same folds, selecting the earliest on a tie or if no fold is large enough for an AUC.

    Only the selected learner's models are returned. If ``keep_models`` is false, no models are retained,
    even during cross-validation.
    """
    names = [candidate.name for candidate in candidates]
    if not names or len(set(names)) < len(names):
        raise InvalidInputError("cross-validation needs candidates with distinct names")
    fits = dict(zip(names, fit_folds(candidates, folds, keep_models=keep_models)))
    held_out_df = reduce(
        DataFrame.union,
        (fit.held_out.withColumn("model", lit(name)) for name, fit in fits.items()),
    )
    fold_aucs = materialize(
        roc_auc(held_out_df.withColumnRenamed("x", "score"), ["model", "fold"])
    )
    leaderboard_df = leaderboard(
        fold_aucs, "model", array_position(array_literal(names, "string"), col("model"))
    )
    best = leaderboard_df.filter("selected").first()
    return CrossValidationResult(
        fold_aucs, leaderboard_df, fits[best.model if best else names[0]]
    )


def leaderboard_report(
    leaderboard_df: DataFrame, model_col: str = "model"
) -> DataFrame:
    """Return the leaderboard's report columns, ordered from best to worst."""
    return leaderboard_df.orderBy("place").select(
        col(model_col).alias("model"), "auc_mean", "auc_std", "folds"
    )
