"""Baseline model: class-balanced logistic regression on standardised features, scored as a plain SQL expression."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, expr, lit, nanvl

from ebbline.errors import InvalidInputError
from ebbline.functions.numeric import filled_sql, sigmoid
from ebbline.kernels.log_loss import SUMS_SCHEMA, CandidateFit, added_sums, partial_sums
from ebbline.models.base import (
    NO_FOLD,
    ChurnModel,
    Learner,
    feature_array,
    single_class_model,
)
from ebbline.operators.sampling import ClassCounts, ScalingParams, training_summaries
from ebbline.operators.validation import require_columns, require_features
from ebbline.session import get_shuffle_partitions, create_local_dataframe

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
MAX_TERMS = 10_000
MAX_COLLECTED_VALUES = 4_000_000

_TERMS_SCHEMA = (
    "feature string, center double, spread double, weight double, odds_ratio double"
)
_LOSS_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Term:
    """One additive term of the margin: ``weight * (value - center) / spread``. The intercept's value is 1."""

    feature: str
    center: float
    spread: float
    weight: float

    def sql(self) -> str:
        """Return the term as a SQL expression."""
        value = "1D" if self.feature == INTERCEPT else filled_sql(self.feature)
        center, spread, weight = (
            f"double('{number!r}')"
            for number in (self.center, self.spread, self.weight)
        )
        return f"{weight} * ({value} - {center}) / {spread}"


@dataclass(frozen=True)
class LogisticModel(ChurnModel):
    """A fitted logistic regression that sums its terms into a margin and applies the sigmoid."""

    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> LogisticModel:
        """Load a model saved as rows of ``feature``, ``center``, ``spread`` and ``weight``."""
        rows = terms_df.select("feature", "center", "spread", "weight").take(
            MAX_TERMS + 1
        )
        if len(rows) > MAX_TERMS:
            raise InvalidInputError(
                f"a logistic model may have at most {MAX_TERMS} terms"
            )
        return cls(tuple(Term(*row) for row in sorted(rows)))

    @property
    def features(self) -> tuple[str, ...]:
        """The model's feature names, excluding the intercept."""
        return tuple(term.feature for term in self.terms if term.feature != INTERCEPT)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, including the ``odds_ratio`` for an increase of one ``spread`` in the feature."""
        rows = [(*astuple(term), math.exp(term.weight)) for term in self.terms]
        return create_local_dataframe(spark, rows, _TERMS_SCHEMA)

    def margin(self, df: DataFrame, output: str = "margin") -> DataFrame:
        require_columns(df, self.features, "the rows to score")
        return df.withColumn(output, self.margin_column())

    def margin_column(self) -> Column:
        """Return the margin as an expression over the feature columns."""
        return expr(" + ".join(term.sql() for term in self.terms) or "0D")

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        return df.withColumn(output, nanvl(sigmoid(self.margin_column()), lit(0.0)))


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises the class-balanced log loss plus an L2 term: ``penalty`` times half the sum of squared coefficients.

    Features are standardised on the training rows, and the intercept is regularised like any other coefficient.
    MLlib's solver cannot regularise the intercept, and it takes about 70 passes on correlated order features.
    Newton's method needs about 8 passes; each is a Spark job that returns one small row of partial sums per task.
    For thousands of features, use MLlib's ``LogisticRegression`` through ``MllibLearner`` instead.
    """

    name: str = "LogReg (baseline)"
    penalty: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-5

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> ChurnModel:
        return self.fit_without(
            train_df.withColumn("fold", lit(0)), features, [NO_FOLD]
        )[NO_FOLD]

    def fit_without(
        self, df: DataFrame, features: Sequence[str], fold_ids: Sequence[int]
    ) -> dict[int, ChurnModel]:
        """Fit one model per held-out fold in shared passes over the data, so five folds cost little more than one."""
        require_features(df, features)
        splits_df = df.withColumn("_left_out", explode(lit(list(fold_ids)))).filter(
            "_left_out != fold"
        )
        summaries = training_summaries(splits_df, features, "_left_out")
        models, solvers = {}, {}
        for fold in fold_ids:
            counts, scales = summaries.get(fold, (ClassCounts(0, 0), {}))
            if min(counts) == 0:
                models[fold] = single_class_model(counts, features)
            else:
                solvers[fold] = _NewtonSolver(counts, scales, self.penalty)

        values = concat(feature_array(features), array(lit(1.0)))
        # If the partial sums are too large to collect to the driver, aggregate them into fewer partitions first.
        max_reducers = math.ceil(
            MAX_COLLECTED_VALUES / len(fold_ids) / (len(features) + 1) ** 2
        )
        num_partitions = max(max_reducers, get_shuffle_partitions(df.sparkSession))
        train_df = df.select(
            values.alias("values"), col("churned").cast("int"), "fold"
        ).coalesce(num_partitions)
        self._converge(
            train_df, solvers, max_reducers if max_reducers < num_partitions else None
        )
        return models | {fold: solver.model() for fold, solver in solvers.items()}

    def _converge(
        self,
        train_df: DataFrame,
        solvers: Mapping[int, _NewtonSolver],
        num_reducers: int | None,
    ) -> None:
        for _ in range(self.max_iterations):
            candidates = {
                fold: solver.trial()
                for fold, solver in solvers.items()
                if solver.is_moving(self.tolerance)
            }
            if not candidates:
                return
            sums_df = train_df.mapInArrow(
                partial(partial_sums, trials=candidates), SUMS_SCHEMA
            )
            rows = (
                sums_df.repartition(num_reducers).mapInArrow(added_sums, SUMS_SCHEMA)
                if num_reducers
                else sums_df
            ).collect()
            for fold in candidates:
                fold_sums = zip(*[row[1:] for row in rows if row.left_out == fold])
                solvers[fold].advance(*[np.sum(column, axis=0) for column in fold_sums])
        log.warning(
            "%s stopped at its limit of %d iterations", self.name, self.max_iterations
        )


class _NewtonSolver:
    """Newton's method state for one fit. Starts from zero and halves any step that would increase the loss."""

    def __init__(
        self, counts: ClassCounts, scales: Mapping[str, ScalingParams], penalty: float
    ) -> None:
        non_finite_features = [
            name for name, scale in scales.items() if not all(map(math.isfinite, scale))
        ]
        if non_finite_features:
            raise InvalidInputError(
                f"features with infinite values cannot be scaled: {', '.join(non_finite_features)}"
            )
        self.scales = {**scales, INTERCEPT: ScalingParams(0.0, 1.0)}
        self.class_weights = counts.total / (2 * np.array(counts))
        self.penalty = penalty
        self.point = self.step = np.zeros(len(self.scales))
        self.loss = math.inf

    def is_moving(self, tolerance: float) -> bool:
        return self.loss == math.inf or np.abs(self.step).max() >= tolerance

    def trial(self) -> CandidateFit:
        return CandidateFit(
            self.point + self.step,
            *np.transpose(list(self.scales.values())),
            self.class_weights,
        )

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        weights = self.point + self.step
        loss += self.penalty * (weights @ weights) / 2
        if loss > self.loss * (1 + _LOSS_TOLERANCE):
            self.step = self.step / 2
            return
        hessian = hessian.reshape(len(weights), -1) + self.penalty * np.eye(
            len(weights)
        )
        self.point, self.loss = weights, loss
        self.step = -np.linalg.lstsq(
            hessian, gradient + self.penalty * weights, rcond=None
        )[0]

    def model(self) -> LogisticModel:
        weights = dict(zip(self.scales, (self.point + self.step).tolist()))
        return LogisticModel(
            tuple(
                Term(name, *scale, weights[name]) for name, scale in self.scales.items()
            )
        )
