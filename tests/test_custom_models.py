"""Tests for user-defined pipelines and explanations of calibrated tree models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, classification, feature
from pyspark.sql.functions import lit

from ebbline.models.explain import feature_importance
from ebbline.models.mllib import MllibLearner
from ebbline.models.stages import SignedLog
from ebbline.queries import explanations, inputs
from ebbline.queries.inputs import INPUT_FEATURES

TREE = classification.DecisionTreeClassifier


@pytest.mark.parametrize(
    "kind, method, names",
    [
        ("alone", "permutation", INPUT_FEATURES),
        ("scaled", "shapley", INPUT_FEATURES),
        ("assembled", "shapley", ("f0", "f3", "product")),
        ("mixed", "permutation", INPUT_FEATURES),
    ],
)
def test_uses_shapley_when_final_stage_is_tree_with_named_features(
    spark, small_data_dir, kind, method, names
):
    interaction = feature.SQLTransformer(
        statement="SELECT *, f1 * f2 AS product FROM __THIS__"
    )
    scaling = Pipeline(
        stages=[
            SignedLog(),
            feature.StandardScaler(inputCol="logged", outputCol="input"),
        ]
    )
    stages = {
        "alone": [classification.LogisticRegression(maxIter=3)],
        "scaled": [
            scaling,
            classification.GBTClassifier(featuresCol="input", maxIter=2, maxDepth=2),
        ],
        "assembled": [
            interaction,
            feature.VectorAssembler(inputCols=names, outputCol="features"),
            TREE(maxDepth=2),
        ],
        "mixed": [
            feature.PCA(k=3, inputCol="features", outputCol="input"),
            TREE(featuresCol="input", maxDepth=2),
        ],
    }
    train_df = inputs.load_training_data(spark, small_data_dir).withColumns(
        dict.fromkeys(["features", "input"], lit("own"))
    )
    model = MllibLearner(kind, Pipeline(stages=stages[kind])).fit(
        train_df, INPUT_FEATURES
    )
    assert model.score(train_df).columns == [*train_df.columns, "score"]
    importances = feature_importance(model, train_df, repeats=1).collect()
    assert {(row.feature, row.method) for row in importances} == {
        (name, method) for name in names
    }
    assert importances[0].importance > 0
