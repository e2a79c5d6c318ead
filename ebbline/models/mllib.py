"""MLlib-backed learners: random forest, gradient-boosted trees, and custom classifiers or pipelines."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, least, lit, struct

from ebbline.config import SEED
from ebbline.functions.columns import alias_columns
from ebbline.functions.numeric import filled, repair_score, sigmoid
from ebbline.kernels.leaf_sums import make_ensemble_scorer
from ebbline.kernels.trees import Forest
from ebbline.models.base import (
    AveragedModel,
    ChurnModel,
    Learner,
    feature_array,
    single_class_model,
)
from ebbline.models.tree_files import (
    leaf_log_odds,
    group_nodes_by_tree,
    node_churn_fraction,
    read_nodes,
    save_trees,
)
from ebbline.operators.sampling import ClassCounts, stratified_sample
from ebbline.operators.scores import margin_range, scale_margin
from ebbline.operators.validation import require_columns
from ebbline.session import run_concurrently
from ebbline.storage import materialize

# Name of the assembled feature vector column passed to the first pipeline stage.
FEATURE_VECTOR = "features"
MAX_CONCURRENT_FITS = 12
MAX_CONCURRENT_FOREST_FITS = 6

_COLUMNS = {
    "labelCol": "_label",
    "weightCol": "_weight",
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probability",
    "predictionCol": "_prediction",
}
_ROWS_FOR_ONE_TASK = 25_000
_VOTING_MODELS = (
    classification.DecisionTreeClassificationModel,
    classification.RandomForestClassificationModel,
)
_LINEAR_MODELS = (
    classification.FMClassificationModel,
    classification.LinearSVCModel,
    classification.LogisticRegressionModel,
)

# Learners, folds and sub-forests all run concurrently. This caps the total number of concurrent fits.
_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FITS)
# Sub-forest fits use far more memory than other fits and, across all folds, could otherwise occupy every slot.
_forest_fit_semaphore = threading.BoundedSemaphore(MAX_CONCURRENT_FOREST_FITS)


@dataclass(frozen=True)
class MllibModel(ChurnModel):
    """A fitted MLlib classifier, or a pipeline that ends in one.

    The score is the probability if available, otherwise the margin scaled to [0, 1] over the scored rows, otherwise
    the predicted label. The margin is the log-odds or a similar raw score; trees and forests only have a probability.
    """

    features: tuple[str, ...]
    fitted: Model

    @property
    def classifier(self) -> Model:
        """The final stage of the fitted model."""
        return flatten_stages(self.fitted)[-1]

    def margin(self, df: DataFrame, output: str = "margin") -> DataFrame:
        require_columns(df, self.features, "the rows to score")
        if isinstance(self.classifier, _VOTING_MODELS) or not self.classifier.hasParam(
            "rawPredictionCol"
        ):
            return self._score(df, output)
        raw_prediction = vector_to_array("_raw")
        # Linear models output [-margin, margin], so the difference is twice the margin.
        divisor = 2 if isinstance(self.classifier, _LINEAR_MODELS) else 1
        return self._predict(
            df, output, (raw_prediction[1] - raw_prediction[0]) / divisor
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted stages, preserving each input row in a ``_row`` struct column."""
        input_cols = _input_columns(self.features, flatten_stages(self.fitted))
        return self.fitted.transform(df.select(struct("*").alias("_row"), *input_cols))

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        if self.classifier.hasParam("probabilityCol"):
            scored_df = self._predict(df, output, vector_to_array("_probability")[1])
        elif not self.classifier.hasParam("rawPredictionCol"):
            scored_df = self._predict(df, output, col("_prediction"))
        else:
            margins_df = self.margin(df, output)
            low, high = margins_df.agg(*margin_range(col(output))).first()
            return margins_df.withColumn(
                output, scale_margin(col(output), lit(low), lit(high))
            )
        return scored_df.withColumn(output, repair_score(col(output)))

    def _predict(self, df: DataFrame, output: str, value: Column) -> DataFrame:
        predictions_df = self.transform(df).select("_row.*", value.alias("_value"))
        return predictions_df.drop(output).withColumnRenamed("_value", output)


@dataclass(frozen=True)
class BoostedModel(MllibModel):
    """Gradient-boosted trees on numeric features, scored in vectorized batches rather than row by row as in MLlib."""

    def margin(self, df: DataFrame, output: str = "margin") -> DataFrame:
        require_columns(df, self.features, "the rows to score")
        nodes_df = read_nodes(df.sparkSession, save_trees(df.sparkSession, self.fitted))
        table = (
            group_nodes_by_tree(nodes_df, self.features, leaf_log_odds(self.fitted))
            .toArrow()
            .sort_by("tree_id")
        )
        log_odds_udf = arrow_udf(
            make_ensemble_scorer(
                Forest(table, self.features).trees, len(self.features)
            ),
            "double",
        )
        margins_df = df.withColumn("_value", log_odds_udf(feature_array(self.features)))
        return margins_df.drop(output).withColumnRenamed("_value", output)

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        return self.margin(df, output).withColumn(output, sigmoid(col(output)))


@dataclass(frozen=True)
class Grove(ChurnModel):
    """A sub-forest of ``size`` trees, saved by MLlib in ``folder`` so that it uses no memory until needed."""

    features: tuple[str, ...]
    folder: str
    size: int

    @property
    def fitted(self) -> classification.RandomForestClassificationModel:
        """The MLlib model, reloaded on every access."""
        return classification.RandomForestClassificationModel.load(self.folder)

    def to_table(self, spark: SparkSession, scale: float = 1.0) -> DataFrame:
        """Return one row per tree, with leaf values that sum to ``scale`` times the churn probability."""
        return group_nodes_by_tree(
            read_nodes(spark, self.folder),
            self.features,
            scale * (node_churn_fraction() / self.size),
        )

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        return ForestModel(self.features, (self,), (1,)).score(df, output)


@dataclass(frozen=True)
class ForestModel(AveragedModel):
    """A weighted average of sub-forests. Trees are sent to tasks as flat arrays and evaluated in vectorized batches.

    MLlib would deserialize millions of node objects in every task and traverse the trees one row at a time.
    """

    members: tuple[Grove, ...]

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        spark = df.sparkSession

        def load_trees(subforest: Grove, weight: int) -> list:
            table = subforest.to_table(spark, weight / sum(self.weights)).toArrow()
            return Forest(table.sort_by("tree_id"), self.features).trees

        subforests = run_concurrently(
            spark,
            [partial(load_trees, *pair) for pair in zip(self.members, self.weights)],
            limit=3,
        )
        score_udf = arrow_udf(
            make_ensemble_scorer(
                [tree for trees in subforests for tree in trees], len(self.features)
            ),
            "double",
        )
        return df.withColumn(
            output, least(score_udf(feature_array(self.features)), lit(1.0))
        )


@dataclass(frozen=True)
class MllibLearner(Learner):
    """Any ``pyspark.ml`` classifier, or a ``Pipeline`` that ends in one, fitted on all training rows.

    Pipeline stages receive the features as individual columns and as the ``features`` vector, with missing values
    filled. Every stage is refitted for each model. ``balanced`` only applies if the classifier supports row weights.
    """

    name: str
    estimator: Estimator
    balanced: bool = True

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> ChurnModel:
        counts = ClassCounts.of(train_df)
        if min(counts) == 0:
            return single_class_model(counts, features)
        weight = counts.balanced_weight() if self.balanced else lit(1.0)
        return _fit(
            self.estimator,
            _prepare_training_data(
                train_df, features, weight, flatten_stages(self.estimator)
            ),
            features,
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """A class-balanced random forest that uses bootstrap samples and considers sqrt(n) features per split.

    Trees grow to MLlib's maximum depth, so model size increases with row count, and MLlib holds the model in one
    process. Training therefore uses a stratified sample of at most ``max_training_rows``; scoring covers every row.
    MLlib sends all unfinished trees to every task at each level, so the forest is split into ``groves`` sub-forests
    that are fitted concurrently. Fitted sub-forests are stored in the shared scratch directory until the
    application ends; use ``save_model`` to persist them.
    """

    name: str = "RandomForest"
    trees: int = 300
    max_depth: int = 30
    min_leaf_rows: int = 5
    groves: int = 6
    max_training_rows: int = 50_000
    seed: int = SEED

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> ChurnModel:
        sample_df, counts = stratified_sample(
            train_df, self.max_training_rows, self.seed
        )
        if min(counts) == 0:
            return single_class_model(counts, features)
        examples = _materialize_training_data(
            _prepare_training_data(sample_df, features, counts.balanced_weight()),
            counts.total,
        )
        sizes = [
            len(range(index, self.trees, self.groves))
            for index in range(min(self.groves, self.trees))
        ]
        estimators = [
            classification.RandomForestClassifier(
                numTrees=size,
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                seed=self.seed + (index << 32),
            )
            for index, size in enumerate(sizes)
        ]
        fit_tasks = [
            partial(_fit_subforest, estimator, examples, features)
            for estimator in estimators
        ]
        return ForestModel(
            tuple(features),
            tuple(run_concurrently(train_df.sparkSession, fit_tasks)),
            tuple(sizes),
        )


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with log loss, weighting churners by the ratio of active to churned rows.

    Each split considers ``feature_share`` of the features, rounded down. Every level of every tree requires a pass
    over the data, so training uses a stratified sample of at most ``max_training_rows``; scoring covers every row.
    MLlib does not apply the learning rate to the first tree.
    """

    name: str = "GBT"
    trees: int = 400
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    max_training_rows: int = 1_000_000
    seed: int = SEED

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> ChurnModel:
        sample_df, counts = stratified_sample(
            train_df, self.max_training_rows, self.seed
        )
        if min(counts) == 0:
            return single_class_model(counts, features)
        estimator = classification.GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(
                max(1, math.floor(self.feature_share * len(features)))
            ),
            seed=self.seed,
        )
        return _fit(
            estimator,
            _materialize_training_data(
                _prepare_training_data(sample_df, features, counts.boost_weight()),
                counts.total,
            ),
            features,
        )


def flatten_stages(step: Params) -> list[Params]:
    """Recursively flatten a fitted or unfitted pipeline into its stages. A non-pipeline counts as a single stage."""
    if not isinstance(step, (Pipeline, PipelineModel)):
        return [step]
    stages = step.getStages() if isinstance(step, Pipeline) else step.stages
    return [substage for stage in stages for substage in flatten_stages(stage)]


def _input_columns(features: Sequence[str], stages: Sequence[Params]) -> list[Column]:
    """Return the feature vector column (unless a stage outputs it) and, for pipelines, the individual features."""
    vector = array_to_vector(feature_array(features))
    vector_col = vector.alias(
        FEATURE_VECTOR, metadata={"ml_attr": {"num_attrs": len(features)}}
    )
    if len(stages) < 2:
        return [vector_col]
    has_vector_stage = any(
        stage.hasParam("outputCol") and stage.getOutputCol() == FEATURE_VECTOR
        for stage in stages
    )
    return alias_columns({name: filled(name) for name in features}) + (
        [] if has_vector_stage else [vector_col]
    )


def _prepare_training_data(
    train_df: DataFrame,
    features: Sequence[str],
    weight: Column,
    stages: Sequence[Params] = (),
) -> DataFrame:
    label = (
        col("churned")
        .cast("double")
        .alias("_label", metadata={"ml_attr": {"type": "binary"}})
    )
    return train_df.select(
        *_input_columns(features, stages), label, weight.alias("_weight")
    )


def _materialize_training_data(examples: DataFrame, size: int) -> DataFrame:
    """Materialize the training data in a few partitions, since fitting trees can run thousands of short jobs on it.

    Each extra task shortens a job's scan but adds fixed overhead, so the optimal partition count grows with the
    square root of the row count.
    """
    return materialize(
        examples.repartition(math.ceil(math.sqrt(size / _ROWS_FOR_ONE_TASK)))
    )


def _fit_subforest(
    estimator: classification.RandomForestClassifier,
    examples: DataFrame,
    features: Sequence[str],
) -> Grove:
    with _forest_fit_semaphore:
        model_dir = save_trees(
            examples.sparkSession, _fit(estimator, examples, features).fitted
        )
    return Grove(tuple(features), model_dir, estimator.getNumTrees())


def _fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> MllibModel:
    *preprocessors, classifier = flatten_stages(estimator)
    columns = _COLUMNS if preprocessors else {**_COLUMNS, "featuresCol": FEATURE_VECTOR}
    classifier = classifier.copy(
        {
            classifier.getParam(name): column
            for name, column in columns.items()
            if classifier.hasParam(name)
        }
    )
    # Copy the stages because folds are fitted concurrently and MLlib stages are not thread-safe.
    estimator_copy = (
        Pipeline(stages=[*[stage.copy() for stage in preprocessors], classifier])
        if preprocessors
        else classifier
    )
    with _fit_semaphore:
        fitted = estimator_copy.fit(examples)
    # Only pipeline stages can produce categorical features, so a standalone GBT model has only numeric splits.
    model_class = (
        BoostedModel
        if isinstance(fitted, classification.GBTClassificationModel)
        else MllibModel
    )
    return model_class(tuple(features), fitted)
