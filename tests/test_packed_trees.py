"""Tests that packed trees produce the same scores as the original trees. All test data is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ebbline.kernels.leaf_sums import make_ensemble_scorer
from ebbline.kernels.trees import Tree
from ebbline.models.mllib import BoostedTrees, MllibModel
from ebbline.models.store import load_model, save_model
from tests.support import get_physical_plan
from tests.test_large_ensembles import FEATURES, customers


def random_tree(rng, num_features, max_depth, thresholds):
    nodes = []

    def build_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append((0, rng.random(), node_index, node_index))
        if remaining_depth and (node_index == 0 or rng.random() < 0.7):
            nodes[node_index] = (
                rng.randrange(num_features),
                rng.choice(thresholds),
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
            )
        return node_index

    build_subtree(max_depth)
    feature_indices, node_values, *children = zip(*nodes)
    return Tree(
        np.array(feature_indices, np.int32),
        np.array(node_values),
        np.array(children, np.int32).T.ravel(),
    )


@pytest.mark.parametrize(
    "width, cuts, depths",
    [(1, 1, [0]), (1, 4, [1, 6]), (7, 31, [0, 2, *[18] * 4]), (16, 700, [22] * 6)],
)
def test_packed_trees_reach_same_leaves_without_threshold_comparisons(
    monkeypatch, width, cuts, depths
):
    rng = random.Random(2)
    thresholds = np.arange(cuts) / 3 - 1
    trees = [random_tree(rng, width, depth, thresholds) for depth in depths]
    values = [*thresholds, *np.nextafter(thresholds, np.inf), -np.inf, -0.0, np.inf]
    x = np.random.default_rng(2).choice(values, (3000, width))
    expected = sum(tree.leaf_values(x) for tree in trees)

    monkeypatch.delattr(Tree, "leaf_values")
    scorer = make_ensemble_scorer(trees, width)
    vectors = pa.array(x.tolist())
    for row_slice in (slice(None), slice(1000, 1007), slice(0)):
        assert scorer(vectors[row_slice]).to_pylist() == expected[row_slice].tolist()


def test_boosted_tree_batch_scores_match_mllib_before_and_after_reload(spark, tmp_path):
    trained_model = BoostedTrees(trees=4).fit(customers(spark, 600), FEATURES)
    save_model(spark, trained_model, tmp_path, "boosted")
    df = customers(spark, 900).union(
        spark.sql("SELECT -1L, double(NULL), double('NaN'), double('Infinity'), 0")
    )
    mllib_model = MllibModel(FEATURES, trained_model.fitted)
    for model in (trained_model, load_model(spark, tmp_path).model):
        scored_df = model.score(model.margin(df))
        assert "ArrowEvalPython" in get_physical_plan(
            scored_df
        ) and "UDF(" not in get_physical_plan(scored_df)
        assert scored_df.columns == [*df.columns, "margin", "score"]
        comparison = mllib_model.score(
            mllib_model.margin(scored_df, "log_odds"), "probability"
        ).toPandas()
        np.testing.assert_allclose(
            comparison[["margin", "score"]],
            comparison[["log_odds", "probability"]],
            rtol=0,
            atol=1e-14,
        )
