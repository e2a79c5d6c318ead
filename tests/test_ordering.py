"""Tests that distributed ranks, quantiles, group joins and searches match their single-machine equivalents."""

import bisect
import itertools
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, spark_partition_id

from ebbline.functions.columns import array_literal
from ebbline.operators import joins
from ebbline.operators.ordering import running_totals, with_rank
from ebbline.operators.quantiles import exact_quantiles
from ebbline.operators.search import count_below, interpolate
from ebbline.session import create_local_dataframe
from tests.support import assert_same_rows, assert_scalable_plan, get_physical_plan

few_examples = settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
groups = st.sampled_from(["hot", "hot", "hot", "Hot", "", 'é"\\', "😀", None])
scores = st.sampled_from([0.0, -0.0, 0.5, float("inf"), 1e-300]) | st.floats(-5, 5)


@few_examples
@given(st.lists(st.tuples(groups, scores, st.integers(0, 3)), min_size=20, max_size=80))
def test_running_totals_match_local_cumulative_sums(spark, tiny_slices, entries):
    rows = [(row_id, *entry) for row_id, entry in enumerate(entries)]
    expected = []
    for group in {row[1] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[1] == group), key=lambda row: (-row[2], row[0])
        )
        sums = list(itertools.accumulate(row[3] for row in group_rows))
        expected += [
            (row[0], running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    df = create_local_dataframe(
        spark, rows, "id long, team string, score double, n long"
    )
    result_df = running_totals(
        df, [-col("score"), col("id")], {"sum": col("n")}, ["team"]
    )
    assert_same_rows(result_df.select("id", "sum", "sum_total"), expected)


def test_with_rank_handles_empty_input(spark):
    assert with_rank(spark.range(0), [col("id")]).collect() == []


def test_with_rank_balances_skewed_input_in_one_shuffle(spark):
    df = spark.range(600_000).select(
        "id", (col("id") < 0).alias("team"), (col("id") * 0.0).alias("score")
    )
    ranked_df = with_rank(df, [col("score"), col("id")], ["team"], name="rank")
    in_id_order = every(col("rank") == col("id") + 1)
    partition_stats = (
        ranked_df.groupBy(spark_partition_id()).agg(count("*"), in_id_order).collect()
    )
    assert all(is_ordered for _, _, is_ordered in partition_stats)
    assert max(row_count for _, row_count, _ in partition_stats) < 100_000
    assert get_physical_plan(ranked_df).count(") Exchange") == 1


@few_examples
@given(
    st.lists(
        st.integers(0, 6).map(float) | st.floats(-100, 100), min_size=1, max_size=60
    )
)
def test_quantiles_interpolate_linearly(spark, tiny_slices, values):
    probabilities = [Fraction(step, 10) for step in (0, 2, 5, 6, 10)]
    df = create_local_dataframe(
        spark, [(value, None) for value in values], "x double, nothing double"
    )
    actual = exact_quantiles(df, ["x", "nothing"], probabilities)
    assert actual["x"] == pytest.approx(
        np.quantile(values, [float(probability) for probability in probabilities])
    )
    assert actual["nothing"] == []


@pytest.mark.parametrize("limit, is_small", [(5, True), (4, False)])
def test_group_stats_are_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_small
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    stats = joins.GroupStats.compute(
        spark.range(5).selectExpr("id AS team", "id * 10 AS fact"), ["team"]
    )
    joined_df = stats.attach_to(spark.range(60).selectExpr("id % 6 AS team", "id"))
    assert stats.is_small == is_small
    assert_same_rows(
        joined_df,
        [
            (row_id % 6, row_id, row_id % 6 * 10)
            for row_id in range(60)
            if row_id % 6 < 5
        ],
    )


def test_group_stats_without_join_keys_apply_to_all_rows(spark):
    df = spark.range(3)
    joined_df = joins.join_group_stats(df, df.agg(F.max("id").alias("top")), keys=[])
    assert_scalable_plan(joined_df)
    assert_same_rows(joined_df, [(0, 2), (1, 2), (2, 2)])


@pytest.mark.parametrize("edges", [[], [2], [1, 1, 3, 3, 3, 6, 7], list(range(8))])
def test_count_below_matches_bisect_left(spark, edges):
    df = spark.range(-1, 10).withColumn("edges", array_literal(edges, "long"))
    result_df = count_below(df, "below", "edges", "id", len(edges)).drop("edges")
    assert_same_rows(
        result_df,
        [(value, bisect.bisect_left(edges, value)) for value in range(-1, 10)],
    )


@pytest.mark.parametrize(
    "knots, values", [([1.0], [0.4]), ([-1.0, 0.0, 2.0, 2.5], [0.0, 0.25, 0.25, 1.0])]
)
def test_interpolation_is_linear_between_knots_and_clamped_outside(
    spark, knots, values
):
    xs = [-np.inf, -9.0, -1.0, -0.5, 0.0, 1.0, 2.25, 2.5, 9.0, np.inf]
    result_df = interpolate(
        create_local_dataframe(spark, zip(xs, xs), "x double, y double"),
        "y",
        knots,
        values,
    )
    assert_same_rows(result_df, [(x, float(np.interp(x, knots, values))) for x in xs])
