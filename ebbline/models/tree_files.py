"""Read trees from the Parquet files of saved MLlib models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from ebbline.functions.columns import array_literal, alias_columns
from ebbline.storage import join_path, new_scratch_path


def save_trees(spark: SparkSession, model: Model) -> str:
    """Save a tree model to a new scratch directory that lasts until the application ends, and return its path."""
    model_dir = new_scratch_path(spark, "trees")
    model.write().session(spark).save(model_dir)
    return model_dir


def read_nodes(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read a saved model's nodes as rows of ``treeID`` and ``nodeData``."""
    nodes_df = spark.read.parquet(join_path(model_dir, "data"))
    if "treeID" in nodes_df.columns:
        return nodes_df
    return nodes_df.select(lit(0).alias("treeID"), struct("*").alias("nodeData"))


def node_churn_fraction() -> Column:
    """Return the fraction of a node's training weight that belongs to the churned class."""
    class_weights = col("nodeData.impurityStats")
    return class_weights[1] / (class_weights[0] + class_weights[1])


def leaf_log_odds(model: Model) -> Column:
    """Return a GBT leaf's contribution to the log-odds. MLlib's margin is half the log-odds, hence the factor of 2."""
    return (
        2
        * col("nodeData.prediction")
        * array_literal(model.treeWeights, "double")[col("treeID")]
    )


def group_nodes_by_tree(
    nodes_df: DataFrame, features: Sequence[str], leaf_value: Column
) -> DataFrame:
    """Group nodes into one row per ``tree_id`` with a ``nodes`` array, root first. Assumes numeric splits."""
    node = col("nodeData")
    is_split = node["leftChild"] >= 0
    fields = {
        "position": node["id"],
        "feature": when(
            is_split, array_literal(features, "string")[node["split"]["featureIndex"]]
        ),
        "threshold": when(is_split, node["split"]["leftCategoriesOrThreshold"][0]),
        "left_pos": when(is_split, node["leftChild"]),
        "right_pos": when(is_split, node["rightChild"]),
        "cover": node["rawCount"].cast("double"),
        "leaf_value": when(~is_split, leaf_value),
    }
    sorted_nodes = sort_array(collect_list(struct(*alias_columns(fields))))
    nodes = transform(sorted_nodes, lambda entry: entry.dropFields("position"))
    return nodes_df.groupBy(col("treeID").cast("long").alias("tree_id")).agg(
        nodes.alias("nodes")
    )
