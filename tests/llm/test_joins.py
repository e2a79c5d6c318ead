"""Test salted joins, block staging and connected components."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ebbline.llm import joins
from ebbline.llm.blocks import except_rows, stage_blocks, only_rows
from ebbline.llm.components import connected_components
from ebbline.session import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_and_matches_regular_join(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr(
        "CASE WHEN id < 6000 THEN 1 WHEN id < 8000 THEN id END AS key", "id"
    )
    lookup_df = spark.range(7000).selectExpr("id AS key", "-id AS fact")
    result_df = joins.skew_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(result_df, skewed_df.join(lookup_df, "key", how))
    assert (
        result_df.select(spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
        .max()
        < 3000
    )


def test_filtering_block_rows_does_not_shuffle_text(spark, configure, tiny_blocks):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables_before = spark.catalog.listTables()
    blocks_df = stage_blocks(
        spark.range(0, 100, 1, 2).selectExpr("id", "repeat('x', 900) AS text"), "text"
    )
    assert blocks_df.groupBy("block").count().agg(
        F.max("count"), count("*")
    ).first() == (2, 50)
    odd_rows_df = blocks_df.where("id % 2 = 1").select("row")
    for filter_rows, first_id in [(only_rows, 1), (except_rows, 0)]:
        filtered_df = filter_rows(blocks_df, odd_rows_df.union(odd_rows_df))
        assert sorted(row.id for row in filtered_df.collect()) == list(
            range(first_id, 100, 2)
        )
        assert not [
            node
            for node in get_physical_plan(filtered_df).split("\n\n")
            if ") Exchange" in node and "text#" in node
        ]
    assert spark.catalog.listTables() == tables_before


def test_connected_components_of_paths_stars_and_cycles(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *[(99, leaf) for leaf in range(50, 70)],
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = [(node, 100) for node in range(101, 140)] + [
        (node, 50) for node in [*range(51, 70), 99]
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        [*expected, (2, 1), (3, 1)],
    )
