"""Tests for the optimisations used to fit, score and explain large tree ensembles. All test data is synthetic."""

import random
import threading
import time
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier

from ebbline.kernels import boxes
from ebbline.kernels import trees as tree_kernels
from ebbline.models import mllib
from ebbline.models import trees as tree_models
from ebbline.models.base import AveragedModel
from ebbline.models.mllib import BoostedTrees, MllibModel, RandomForest
from ebbline.models.trees import TreeEnsemble
from ebbline.session import run_concurrently, create_local_dataframe
from ebbline.sources.tables import SCHEMAS
from tests.support import get_physical_plan
from tests.test_explanations import random_tree, brute_force_shapley

FEATURES = ("a", "b", "c")


def customers(spark, num_rows):
    feature_exprs = [
        f"pmod(hash(id, '{name}'), 50) / 10 AS {name}" for name in FEATURES
    ]
    return spark.range(num_rows).selectExpr(
        "id AS customer_id", *feature_exprs, "int(a + b + id % 3 > 7) AS churned"
    )


@pytest.fixture(scope="module")
def forest(spark):
    return RandomForest(trees=5, max_depth=7, groves=2).fit(
        customers(spark, 600), FEATURES
    )


def test_forest_scores_match_mllib_without_retaining_or_serialising_jvm_models(
    spark, forest
):
    assert not any(
        hasattr(value, "_java_obj")
        for subforest in forest.members
        for value in vars(subforest).values()
    )
    edge_case_df = spark.sql(
        "SELECT -1L, double(NULL), double('NaN'), double('Infinity'), 0"
    )
    scored_df = forest.score(customers(spark, 900).union(edge_case_df))
    assert "ArrowEvalPython" in get_physical_plan(
        scored_df
    ) and "UDF(" not in get_physical_plan(scored_df)
    mllib_models = tuple(
        MllibModel(FEATURES, subforest.fitted) for subforest in forest.members
    )
    comparison = (
        AveragedModel(FEATURES, mllib_models, forest.weights)
        .score(scored_df, "expected")
        .toPandas()
    )
    np.testing.assert_allclose(
        comparison.score, comparison.expected, rtol=0, atol=1e-14
    )


@pytest.mark.parametrize("size, tasks", [(20_000, 1), (50_000, 2), (400_000, 4)])
def test_boosting_trains_on_all_rows_in_few_partitions(spark, monkeypatch, size, tasks):
    monkeypatch.setattr(mllib, "_fit", lambda estimator, train_df, features: train_df)
    train_df = BoostedTrees().fit(customers(spark, size), FEATURES)
    assert (train_df.count(), train_df.rdd.getNumPartitions()) == (size, tasks)


def test_concurrent_forest_fits_share_in_memory_subforest_limit(spark, monkeypatch):
    active_fits, active_counts = [], []

    def fake_fit(estimator, train_df):
        active_fits.append(estimator)
        active_counts.append(len(active_fits))
        time.sleep(1)

    monkeypatch.setattr(RandomForestClassifier, "fit", fake_fit)
    monkeypatch.setattr(
        mllib, "save_trees", lambda session, fitted: active_fits.pop(), raising=False
    )
    run_concurrently(
        spark, [partial(RandomForest().fit, customers(spark, 50), FEATURES)] * 3
    )
    assert (
        len(active_counts) == 3 * RandomForest.groves
        and max(active_counts) <= RandomForest.groves
    )


def test_shapley_values_for_2000_shallow_trees_are_exact_without_shuffle(spark):
    rng, features = random.Random(3), list("abcdefg")
    trees = [
        random_tree(rng, features[:-1], depth) for depth in [0, 1, 2, 3, *[4] * 16]
    ]
    ensemble = TreeEnsemble.from_table(
        create_local_dataframe(spark, enumerate(trees * 100), SCHEMAS["model_trees"]),
        features,
    )
    values = [[rng.randrange(5) for _ in features] for _ in range(50)]
    df = create_local_dataframe(
        spark, values + values[:7], ", ".join(f"{name} int" for name in features)
    ).coalesce(2)
    shapley_df = ensemble.shapley_values(df)
    assert "Exchange" not in get_physical_plan(shapley_df)

    actual = shapley_df.toPandas()
    contributions, (expected, _) = np.stack(actual.contributions), brute_force_shapley(
        trees, actual, features
    )
    np.testing.assert_allclose(contributions, 100 * expected, rtol=0, atol=1e-9)
    assert (contributions[:7] == contributions[50:]).all() and not contributions[
        :, -1
    ].any()


@pytest.mark.parametrize("max_cells", [200, 1_000_000], ids=["in halves", "one grid"])
def test_shapley_values_for_deep_trees_are_exact_without_row_leaf_pairs(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(boxes, "_MAX_CELLS", max_cells)
    monkeypatch.delattr(tree_kernels, "_leaf_shapley")
    rng, features = random.Random(5), list("abcdef")
    trees = [random_tree(rng, features[:-1], depth) for depth in (0, 2, 8, 9, 9)]
    values = np.random.default_rng(5).choice(
        [-np.inf, 0, 0.5, 1, 2, 3, np.inf], (400, 6)
    )
    samples = pd.DataFrame(values, columns=features)
    trees_table = create_local_dataframe(
        spark, enumerate(trees), SCHEMAS["model_trees"]
    ).toArrow()
    actual = tree_kernels.Forest(trees_table, features).contributions(
        samples.to_numpy()
    )
    np.testing.assert_allclose(
        actual, brute_force_shapley(trees, samples, features)[0], rtol=0, atol=1e-12
    )
    assert not actual[:, -1].any()


def test_forest_shapley_values_are_unchanged_by_subforest_tiling(
    spark, monkeypatch, forest
):
    ensemble = TreeEnsemble.from_model(spark, forest)
    df = customers(spark, 200)
    untiled = ensemble.shapley_values(df).toPandas().sort_values("customer_id")
    monkeypatch.setattr(tree_models, "NODES_PER_TASK", 10)
    monkeypatch.setattr(tree_models, "NODES_PER_TILE", ensemble.size // 3)
    monkeypatch.setattr(tree_models, "ROWS_PER_TILE", 100)
    tiled = ensemble.shapley_values(df).toPandas().sort_values("customer_id")
    assert ensemble.fits == 2
    np.testing.assert_allclose(
        np.stack(tiled.contributions),
        np.stack(untiled.contributions),
        rtol=0,
        atol=1e-12,
    )
