"""DataFrame-backed tree ensembles for scoring with saved trees and computing exact Shapley values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml import classification, feature
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from ebbline.errors import InvalidInputError
from ebbline.functions.columns import explode_range, alias_columns, quoted
from ebbline.functions.numeric import sigmoid
from ebbline.kernels.trees import Forest, Measure, evaluate_batches, make_tile_evaluator
from ebbline.models.base import AveragedModel, ChurnModel, feature_array
from ebbline.models.calibration import CalibratedModel
from ebbline.models.mllib import FEATURE_VECTOR, Grove, MllibModel, flatten_stages
from ebbline.models.stages import SignedLog
from ebbline.models.tree_files import (
    leaf_log_odds,
    group_nodes_by_tree,
    node_churn_fraction,
    read_nodes,
    save_trees,
)
from ebbline.operators.validation import require_columns
from ebbline.session import run_concurrently
from ebbline.storage import materialize

# Maximum number of nodes sent with every task. Larger ensembles are split into tiles of roughly the sizes below.
NODES_PER_TASK = 100_000
NODES_PER_TILE = 400_000
ROWS_PER_TILE = 400_000

_ELEMENTWISE_STAGES = (
    SignedLog,
    feature.ElementwiseProduct,
    feature.MaxAbsScalerModel,
    feature.MinMaxScalerModel,
    feature.RobustScalerModel,
    feature.StandardScalerModel,
)


class NotTreesError(TypeError):
    """Raised when a model's output is not a sum over trees with numeric splits."""


@dataclass(frozen=True)
class TreeEnsemble(ChurnModel):
    """An additive tree ensemble whose leaf values sum to the margin.

    Attributes:
        features: The feature columns available to the trees.
        trees: One row per ``tree_id`` with its ``nodes``, root first. A split has ``feature``, ``threshold``,
            ``left_pos`` and ``right_pos``, a leaf has ``leaf_value``, and both have the training ``cover``.
        size: The total number of nodes across all trees.
        base_value: The expected margin when no feature values are known.
        fits: The number of source models, with trees interleaved by ``tree_id``. Each uses few distinct thresholds.
    """

    features: tuple[str, ...]
    trees: DataFrame
    size: int
    base_value: float
    fits: int = 1

    @classmethod
    def from_table(cls, trees: DataFrame, features: Sequence[str]) -> TreeEnsemble:
        """Build an ensemble from a tree table, validating it against ``features`` and computing size and base value."""
        nodes_df = trees.select(
            col("nodes")[0]["cover"].alias("root_cover"), inline("nodes")
        )
        num_nodes, base_value, missing_feature = nodes_df.agg(
            count("*"),
            F.sum(col("leaf_value") * col("cover") / col("root_cover")),
            F.min(when(~col("feature").isin(*features), col("feature"))),
        ).first()
        if missing_feature is not None:
            raise InvalidInputError(
                f"the trees need a feature that the customers lack: {missing_feature}"
            )
        return cls(
            tuple(features),
            trees.select("tree_id", "nodes"),
            num_nodes,
            base_value or 0.0,
        )

    @classmethod
    def from_model(cls, spark: SparkSession, model: ChurnModel) -> TreeEnsemble:
        """Extract a trained model's trees. Random forest trees sum to a probability, boosted trees to log-odds.

        For a calibrated model, the trees sum to the mean output of its base models before calibration.
        """
        return replace(
            cls.from_table(materialize(_read_tree_table(spark, model)), model.features),
            fits=_count_fitted_models(model),
        )

    def margin(self, df: DataFrame, output: str = "margin") -> DataFrame:
        return (
            self._evaluate(df, Forest.margins, 1)
            .withColumn(output, col("_values")[0])
            .drop("_values")
        )

    def shapley_values(self, df: DataFrame) -> DataFrame:
        """Add a ``contributions`` array of Shapley values in feature order. They sum to margin minus ``base_value``."""
        evaluated_df = self._evaluate(df, Forest.contributions, len(self.features))
        return evaluated_df.withColumnRenamed("_values", "contributions")

    def _score(self, df: DataFrame, output: str) -> DataFrame:
        return self.margin(df, output).withColumn(output, sigmoid(col(output)))

    def _evaluate(self, df: DataFrame, measure: Measure, num_outputs: int) -> DataFrame:
        """Add ``_values``, the sum of ``measure`` over all trees. Small ensembles are sent in the task closure."""
        require_columns(df, self.features, "the rows to score")
        inputs = df.withColumn("_values", feature_array(self.features))
        if self.size > NODES_PER_TASK:
            return self._evaluate_in_tiles(inputs, measure, num_outputs)
        trees = self.trees.toArrow().sort_by("tree_id")
        evaluate = partial(
            evaluate_batches, trees=trees, features=self.features, measure=measure
        )
        return inputs.mapInArrow(evaluate, inputs.schema)

    def _evaluate_in_tiles(
        self, inputs: DataFrame, measure: Measure, num_outputs: int
    ) -> DataFrame:
        """Evaluate one block of rows against one shard of trees per task, then sum the partial results per row."""
        indexed_df = materialize(
            inputs.select(monotonically_increasing_id().alias("_row"), "*")
        )
        num_blocks = max(1, math.ceil(indexed_df.count() / ROWS_PER_TILE))
        parallelism = inputs.sparkSession.sparkContext.defaultParallelism
        shards_per_fit = max(
            math.ceil(self.size / self.fits / NODES_PER_TILE),
            parallelism // (num_blocks * self.fits),
        )
        num_shards = self.fits * shards_per_fit

        block_id = pmod(F.hash("_row"), lit(num_blocks))
        shard_id = pmod("tree_id", lit(self.fits)) * shards_per_fit + pmod(
            F.hash("tree_id"), lit(shards_per_fit)
        )
        rows_df = indexed_df.select(
            block_id.alias("_block"),
            explode_range(0, num_shards - 1).alias("_share"),
            "_row",
            "_values",
        )
        trees_df = self.trees.select(
            explode_range(0, num_blocks - 1).alias("_block"),
            shard_id.alias("_share"),
            "nodes",
        )
        tile_id = (
            (col("_block") * num_shards + col("_share")).cast("int").alias("_tile")
        )
        rows_df, trees_df = rows_df.select(tile_id, "_row", "_values"), trees_df.select(
            tile_id, "nodes"
        )
        row_tiles, tree_tiles = (
            df.repartitionById(num_blocks * num_shards, "_tile").groupBy("_tile")
            for df in (rows_df, trees_df)
        )
        partials_df = row_tiles.cogroup(tree_tiles).applyInArrow(
            make_tile_evaluator(self.features, measure), rows_df.schema
        )

        sums = array(*[F.sum(col("_values")[index]) for index in range(num_outputs)])
        totals_df = partials_df.groupBy("_row").agg(sums.alias("_values"))
        return (
            indexed_df.drop("_values")
            .join(totals_df, "_row")
            .select(*map(quoted, inputs.columns))
        )


def unwrap_pipeline(model: ChurnModel, df: DataFrame) -> tuple[ChurnModel, DataFrame]:
    """Return a pipeline's classifier as a standalone model, along with its preprocessed input.

    Each classifier input must be traceable to a named column. Non-pipeline models are returned unchanged.
    """
    if not isinstance(model, MllibModel) or len(flatten_stages(model.fitted)) == 1:
        return model, df
    source_col, names = model.classifier.getFeaturesCol(), model.features
    for stage in reversed(flatten_stages(model.fitted)[:-1]):
        if stage.hasParam("outputCol") and stage.getOutputCol() == source_col:
            if isinstance(stage, feature.VectorAssembler):
                source_col, names = FEATURE_VECTOR, tuple(stage.getInputCols())
                break
            if not isinstance(stage, _ELEMENTWISE_STAGES):
                raise NotTreesError(f"{type(stage).__name__} mixes the features")
            source_col = stage.getInputCol()
    if source_col != FEATURE_VECTOR or len(names) != model.classifier.numFeatures:
        raise NotTreesError("the inputs of the classifier have no names")
    inputs = vector_to_array(model.classifier.getFeaturesCol())
    features_df = model.transform(df).select(
        *alias_columns({name: inputs[index] for index, name in enumerate(names)})
    )
    return MllibModel(names, model.classifier), features_df


def _count_fitted_models(model: ChurnModel) -> int:
    if isinstance(model, CalibratedModel):
        return _count_fitted_models(model.base)
    return (
        sum(map(_count_fitted_models, model.members))
        if isinstance(model, AveragedModel)
        else 1
    )


def _read_tree_table(
    spark: SparkSession, model: ChurnModel, scale: float = 1.0
) -> DataFrame:
    """Read a trained model's trees from its MLlib Parquet files."""
    if isinstance(model, CalibratedModel):
        return _read_tree_table(spark, model.base, scale)
    if isinstance(model, AveragedModel):
        scales = [scale * weight / sum(model.weights) for weight in model.weights]
        member_dfs = run_concurrently(
            spark,
            [
                partial(_read_tree_table, spark, *pair)
                for pair in zip(model.members, scales)
            ],
        )
        tree_id = col("tree_id") * len(member_dfs)
        return reduce(
            DataFrame.union,
            (df.withColumn("tree_id", tree_id + i) for i, df in enumerate(member_dfs)),
        )

    if isinstance(model, Grove):
        return model.to_table(spark, scale)

    fitted = getattr(model, "fitted", model)
    node = col("nodeData")
    if isinstance(fitted, classification.DecisionTreeClassificationModel):
        leaf_value = node_churn_fraction()
    elif isinstance(fitted, classification.RandomForestClassificationModel):
        leaf_value = node_churn_fraction() / len(fitted.treeWeights)
    elif isinstance(fitted, classification.GBTClassificationModel):
        leaf_value = leaf_log_odds(fitted)
    else:
        raise NotTreesError(f"{type(fitted).__name__} is not a sum of trees")

    nodes_df = read_nodes(spark, save_trees(spark, fitted))
    if not nodes_df.filter(node["split"]["numCategories"] > 0).isEmpty():
        raise NotTreesError("the trees split on categories")
    return group_nodes_by_tree(nodes_df, model.features, scale * leaf_value)
