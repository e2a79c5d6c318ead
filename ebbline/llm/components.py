"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from ebbline.functions.columns import explode_rows
from ebbline.llm.joins import skew_join
from ebbline.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column numeric edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. In each iteration, every node picks its smallest neighbour as its parent. Edges to
    a parent are redirected to the grandparent, and all other edges to the parents of their endpoints. The edge count
    never grows, and the graph converges to stars in O(log^2 n) iterations (algorithm A of Liu and Tarjan, 2019).
    """
    edges = _canonicalize_edges(edges, *map(col, edges.columns))
    while True:
        ends = explode_rows(
            [
                {"node": col("node"), "below": col("root")},
                {"node": col("root"), "below": None},
            ]
        )
        unconverged = (count("below") > 0) & (count("*") > 1)
        nodes = (
            edges.select(ends)
            .groupBy("node")
            .agg(F.min("below").alias("parent"), unconverged.alias("tangled"))
        )
        nodes = materialize(nodes.filter(col("parent").isNotNull()))
        if nodes.filter("tangled").count() == 0:
            return edges
        parents = nodes.select("node", "parent")
        with_src_parent = materialize(skew_join(edges, parents, "node"))
        with_both_parents = skew_join(
            with_src_parent, parents.toDF("root", "next"), "root", "left"
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = _canonicalize_edges(
            with_both_parents, new_src, coalesce("next", "root")
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize(oriented.filter(col("node") != col("root")).distinct())
