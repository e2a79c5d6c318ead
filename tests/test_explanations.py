"""Tests for Shapley values against a brute-force reference, and permutation importance against its expected value."""

import functools
import itertools
import logging
import math
import random

import numpy as np
import pytest

from ebbline.errors import InvalidInputError
from ebbline.models import trees as tree_models
from ebbline.models.calibration import CalibratedModel, SigmoidCurve
from ebbline.models.explain import feature_importance
from ebbline.models.logistic import Logistic
from ebbline.models.mllib import BoostedTrees, RandomForest
from ebbline.models.trees import TreeEnsemble
from ebbline.operators.features import ORDER_FEATURES
from ebbline.queries import explanations, inputs
from ebbline.queries.customers_sql import FEATURE_MATRIX
from ebbline.queries.inputs import INPUT_FEATURES
from ebbline.session import create_local_dataframe
from ebbline.sources.tables import SCHEMAS
from tests.support import (
    as_tuples,
    assert_same_rows,
    read_report_rows,
    run_sql,
    sigmoid,
    read_table_rows,
)


def brute_force_shapley(trees, pdf, features):
    """Average each feature's marginal contribution over all coalitions, per tree, for a pandas DataFrame."""
    values = np.zeros((len(pdf), len(features)))
    base_value = 0.0
    columns = {name: pdf[name].to_numpy() for name in features}
    for nodes in trees:

        @functools.cache
        def evaluate(coalition, position=0, nodes=nodes):
            node = nodes[position]
            if node.get("feature") is None:
                return node["leaf_value"]
            children = [node["left_pos"], node["right_pos"]]
            if node["feature"] in coalition:
                return np.where(
                    columns[node["feature"]] <= node["threshold"],
                    *[evaluate(coalition, c) for c in children],
                )
            return (
                sum(
                    evaluate(coalition, child) * nodes[child]["cover"]
                    for child in children
                )
                / node["cover"]
            )

        split_features = {node.get("feature") for node in nodes} - {None}
        for name, size in itertools.product(split_features, range(len(split_features))):
            for subset in map(
                frozenset, itertools.combinations(split_features - {name}, size)
            ):
                gain = evaluate(subset | {name}) - evaluate(subset)
                values[:, features.index(name)] += (
                    gain
                    / len(split_features)
                    / math.comb(len(split_features) - 1, size)
                )
        base_value += evaluate(frozenset())
    return values, base_value


def random_tree(rng, features, max_depth):
    nodes = []

    def build_subtree(cover, remaining_depth):
        node = {"cover": cover}
        nodes.append(node)
        position = len(nodes) - 1
        if remaining_depth == 0 or rng.random() < 0.1:
            node["leaf_value"] = rng.gauss(0, 1)
        else:
            fraction = rng.uniform(0.02, 0.98)
            node.update(feature=rng.choice(features), threshold=float(rng.randrange(4)))
            node.update(
                right_pos=build_subtree(cover * fraction, remaining_depth - 1),
                left_pos=build_subtree(cover * (1 - fraction), remaining_depth - 1),
            )
        return position

    build_subtree(1000.0, max_depth)
    return nodes


def test_shapley_values_of_saved_trees_match_brute_force(
    spark, small_data_dir, tmp_path
):
    matrix = (
        run_sql(small_data_dir, FEATURE_MATRIX)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    trees = [tree["nodes"] for tree in read_table_rows(small_data_dir, "model_trees")]
    expected, base_value = brute_force_shapley(trees, matrix, ORDER_FEATURES)

    result = explanations.customer_shapley_values(spark, small_data_dir).toPandas()
    wide = result.pivot(index="customer_id", columns="feature")
    np.testing.assert_allclose(
        wide.contribution[list(ORDER_FEATURES)], expected, atol=1e-12
    )
    np.testing.assert_allclose(
        wide.feature_value[list(ORDER_FEATURES)], matrix[list(ORDER_FEATURES)]
    )
    assert list(result.base_value.unique()) == [pytest.approx(base_value)]

    ranking = (
        explanations.shapley_importance(spark, small_data_dir, tmp_path)
        .orderBy("place")
        .collect()
    )
    importance = dict(zip(ORDER_FEATURES, np.abs(expected).mean(axis=0)))
    assert {row.feature: row.importance for row in ranking} == pytest.approx(importance)
    expected_order = sorted(importance, key=lambda name: (-importance[name], name))
    assert [row.feature for row in ranking] == expected_order
    assert [
        row["feature"] for row in read_report_rows(tmp_path, "feature_importance")
    ] == expected_order


def test_risk_reasons_are_largest_positive_contributions(spark, small_data_dir):
    values = explanations.customer_shapley_values(spark, small_data_dir).toPandas()
    values["score"] = sigmoid(
        values.groupby("customer_id").contribution.transform("sum") + values.base_value
    )
    values["place"] = (
        values.groupby("customer_id").contribution.rank(ascending=False).astype(int)
    )
    reasons = explanations.customer_risk_reasons(spark, small_data_dir)
    expected = values[(values.place <= 3) & (values.contribution > 0)][reasons.columns]
    assert_same_rows(reasons, list(expected.itertuples(index=False)))


@pytest.mark.parametrize(
    "nodes_per_task, rows_per_tile",
    [(10_000, 1_000), (60, 7)],
    ids=["whole", "in tiles"],
)
def test_deep_trees_with_repeated_features(
    spark, monkeypatch, nodes_per_task, rows_per_tile
):
    monkeypatch.setattr(tree_models, "NODES_PER_TASK", nodes_per_task)
    monkeypatch.setattr(tree_models, "ROWS_PER_TILE", rows_per_tile)
    rng, features = random.Random(11), list("abcdefg")
    trees = [random_tree(rng, features[:-1], depth) for depth in (0, 1, 3, 7, 7)]
    ensemble = TreeEnsemble.from_table(
        create_local_dataframe(spark, enumerate(trees), SCHEMAS["model_trees"]),
        features,
    )
    values = [[rng.randrange(5) for _ in features] for _ in range(30)]
    df = create_local_dataframe(
        spark, values + values[:10], ", ".join(f"{name} int" for name in features)
    ).coalesce(1)

    result = ensemble.margin(ensemble.shapley_values(df)).toPandas()
    expected, base_value = brute_force_shapley(trees, result, features)
    assert len(result) == 40 and ensemble.base_value == pytest.approx(base_value)
    np.testing.assert_allclose(np.stack(result.contributions), expected, atol=1e-12)
    np.testing.assert_allclose(
        result.margin, expected.sum(axis=1) + base_value, atol=1e-12
    )
    assert not np.stack(result.contributions)[:, -1].any()


def test_empty_ensemble_has_zero_margin_and_unknown_features_raise(spark):
    df = create_local_dataframe(spark, [[1.0]], "a double")
    empty_ensemble = TreeEnsemble.from_table(
        create_local_dataframe(spark, [], SCHEMAS["model_trees"]), ["a"]
    )
    assert as_tuples(empty_ensemble.score(empty_ensemble.shapley_values(df))) == [
        (1.0, [0.0], 0.5)
    ]
    unknown_feature_trees = create_local_dataframe(
        spark, [(0, random_tree(random.Random(0), ["z"], 1))], SCHEMAS["model_trees"]
    )
    with pytest.raises(InvalidInputError, match="z"):
        TreeEnsemble.from_table(unknown_feature_trees, ["a"])


@pytest.mark.parametrize(
    "learner, link",
    [
        (RandomForest(trees=5, max_depth=6, groves=2), lambda total: total),
        (BoostedTrees(trees=3), sigmoid),
    ],
    ids=["forest", "boosted"],
)
def test_contributions_of_trained_trees_sum_to_model_output(
    spark, small_data_dir, learner, link
):
    train_df = inputs.load_training_data(spark, small_data_dir)
    model = learner.fit(train_df, INPUT_FEATURES)
    ensemble = TreeEnsemble.from_model(spark, model)
    result = model.score(ensemble.shapley_values(train_df)).toPandas()
    totals = np.stack(result.contributions).sum(axis=1) + ensemble.base_value
    np.testing.assert_allclose(link(totals), result.score, atol=1e-12)


def test_permutation_importance_approximates_expected_accuracy_drop(
    spark, data_dir, tmp_path
):
    matrix = run_sql(data_dir, FEATURE_MATRIX).to_pandas().assign(intercept=1.0)
    contributions = {
        term["feature"]: (
            term["weight"] * (matrix[term["feature"]] - term["center"]) / term["spread"]
        ).to_numpy()
        for term in read_table_rows(data_dir, "model_terms")
    }
    margins = sum(contributions.values())
    labels = matrix.churned.to_numpy()
    tolerance = 1 / math.sqrt(len(matrix))
    accuracy = np.mean((margins >= 0) == labels)

    result = explanations.permutation_importance(spark, data_dir, tmp_path).collect()
    assert [row.feature for row in result] == list(ORDER_FEATURES)
    for row in result:
        contribution = contributions[row.feature]
        expected_drop = accuracy - np.mean(
            (margins - contribution + contribution[:, None] >= 0) == labels
        )
        assert row.baseline_accuracy == pytest.approx(accuracy)
        assert row.importance == pytest.approx(
            expected_drop, abs=tolerance if contribution.any() else 0
        )
        assert row.importance_std <= (1.5 * tolerance if contribution.any() else 0)
    assert explanations.permutation_importance(spark, data_dir).collect() == result
    assert read_report_rows(tmp_path, "feature_importance")[0]["feature"] == "recency"


def test_explanation_method_depends_on_model_type(spark, data_dir):
    candidates = [
        Logistic(),
        RandomForest(trees=6, max_depth=5, groves=2),
        BoostedTrees(trees=3),
    ]
    result = explanations.explain_trained_models(
        spark, data_dir, candidates=candidates
    ).toPandas()
    expected_methods = {
        Logistic.name: "permutation",
        "RandomForest": "shapley",
        "GBT": "shapley",
    }
    assert dict(zip(result.model, result.method)) == expected_methods
    assert (result.importance_std.isna() == (result.method == "shapley")).all()
    for _, model in result.set_index("feature").groupby("model"):
        assert set(model.importance.nlargest(3).index) <= {"f0", "f1", "f2", "f3"}
        assert model.importance["f6"] == 0


@pytest.mark.parametrize(
    "learner, method", [(BoostedTrees(trees=1), "shapley"), (Logistic(), "permutation")]
)
def test_calibrated_model_uses_shapley_or_logs_permutation_fallback(
    spark, small_data_dir, caplog, learner, method
):
    train_df = inputs.load_training_data(spark, small_data_dir)
    model = CalibratedModel(
        INPUT_FEATURES,
        learner.fit(train_df, INPUT_FEATURES),
        SigmoidCurve(0.5, 4.0, 0.0),
    )
    with caplog.at_level(logging.INFO, "ebbline"):
        assert {
            row.method for row in feature_importance(model, train_df).collect()
        } == {method}
    assert ("Explaining by permutation" in caplog.text) == (method == "permutation")
