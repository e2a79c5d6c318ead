"""Base classes for learners, which fit models, and for fitted models, which score rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from ebbline.errors import EmptyInputError
from ebbline.functions.numeric import filled_sql
from ebbline.operators.sampling import ClassCounts
from ebbline.operators.validation import require_columns
from ebbline.session import run_concurrently

# Sentinel fold ID that matches no rows, so holding it out fits on the full dataset.
NO_FOLD = -1


class ChurnModel(ABC):
    """A fitted model that reads features from named columns and treats null and NaN as 0."""

    features: tuple[str, ...]

    def score(self, df: DataFrame, output: str = "score") -> DataFrame:
        """Add the churn probability, from 0 to 1. Raises if ``df`` is missing a feature column."""
        require_columns(df, self.features, "the rows to score")
        return self._score(df, output)

    def margin(self, df: DataFrame, output: str = "margin") -> DataFrame:
        """Add the calibration input: the raw margin if the model has one, otherwise the score."""
        return self.score(df, output)

    @abstractmethod
    def _score(self, df: DataFrame, output: str) -> DataFrame:
        """Add the churn probability, assuming all feature columns are present."""


class Learner(ABC):
    """A training algorithm that produces a :class:`ChurnModel`."""

    name: str

    @abstractmethod
    def fit(self, train_df: DataFrame, features: Sequence[str]) -> ChurnModel:
        """Fit a model on the feature columns and a ``churned`` label of 0 or 1."""

    def fit_without(
        self, df: DataFrame, features: Sequence[str], fold_ids: Sequence[int]
    ) -> dict[int, ChurnModel]:
        """Fit one model per fold in ``fold_ids``, holding out the rows with that ``fold`` value."""
        fit_jobs = [
            partial(self.fit, df.filter(col("fold") != fold), features)
            for fold in fold_ids
        ]
        return dict(zip(fold_ids, run_concurrently(df.sparkSession, fit_jobs)))


@dataclass(frozen=True)
class ConstantModel(ChurnModel):
    """A model that predicts a constant score, used when the training data has only one class."""

    features: tuple[str, ...]
    value: float

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        return df.withColumn(output, lit(self.value))


@dataclass(frozen=True)
class AveragedModel(ChurnModel):
    """An ensemble that predicts the weighted mean of its members' scores."""

    features: tuple[str, ...]
    members: tuple[ChurnModel, ...]
    weights: tuple[int, ...]

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        weights_by_col = {
            f"_{output}_{index}": weight for index, weight in enumerate(self.weights)
        }
        for member, score_col in zip(self.members, weights_by_col, strict=True):
            df = member.score(df, score_col)
        weighted_sum = sum(
            col(score_col) * weight for score_col, weight in weights_by_col.items()
        )
        return df.withColumn(output, weighted_sum / sum(self.weights)).drop(
            *weights_by_col
        )


def single_class_model(counts: ClassCounts, features: Sequence[str]) -> ConstantModel:
    """Return a constant model for training data in which every row has the same label."""
    if counts.total == 0:
        raise EmptyInputError("there are no labelled rows to train on")
    return ConstantModel(tuple(features), float(counts.churned > 0))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array column, filling missing values."""
    return expr(f"array({', '.join(map(filled_sql, features))})")
