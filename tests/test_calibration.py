"""Tests for calibration curves against reference solvers, and for calibrated models on held-out customers."""

import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from ebbline.models import calibration
from ebbline.models.calibration import calibrate
from ebbline.models.isotonic import isotonic_blocks
from ebbline.models.logistic import Logistic
from ebbline.models.mllib import MllibLearner
from ebbline.models.store import load_model, save_model
from ebbline.operators.sampling import stratified_folds
from ebbline.queries import inputs
from ebbline.queries.inputs import INPUT_FEATURES
from ebbline.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    fit_reference_baseline,
    fit_logistic_newton,
    run_sql,
    sigmoid,
)

CALIBRATION_SCHEMA = "model_name string, customer_id long, x double, churned int"


def reference_isotonic_blocks(outputs):
    """Compute isotonic blocks with the pool adjacent violators algorithm (PAVA), using exact arithmetic."""
    rows = []
    for model, labeled in outputs.dropna(subset="churned").groupby("model_name"):
        stack = []
        for x, labels in labeled.groupby("x").churned:
            block = (x, x, len(labels), int(labels.sum()))
            while stack and Fraction(stack[-1][3], stack[-1][2]) >= Fraction(
                block[3], block[2]
            ):
                min_x, _, size, churners = stack.pop()
                block = (min_x, x, size + block[2], churners + block[3])
            stack.append(block)
        rows += [
            (model, block_no, *block, block[3] / block[2])
            for block_no, block in enumerate(stack, start=1)
        ]
    return rows


def fit_reference_sigmoids(outputs):
    rows = []
    for model, group in outputs.groupby("model_name"):
        labeled = group.dropna(subset="churned")
        positives = labeled.churned.sum()
        negatives = (1 - labeled.churned).sum()
        targets = np.where(
            labeled.churned == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        scale = 1 / labeled.x.std(ddof=0) if labeled.x.nunique() > 1 else 0
        x_train, x_all = (
            np.c_[(subset.x - labeled.x.mean()) * scale, np.ones(len(subset))]
            for subset in (labeled, group)
        )
        probabilities = sigmoid(x_all @ fit_logistic_newton(x_train, targets))
        rows += zip(
            group.model_name, group.customer_id, group.x, probabilities.tolist()
        )
    return rows


@pytest.fixture(scope="module")
def outputs(data_dir):
    columns = "model_name, customer_id, coalesce(margin, probability) AS x, churned"
    return run_sql(
        data_dir, f"SELECT {columns} FROM model_outputs WHERE isfinite(x)"
    ).to_pandas()


@pytest.fixture(scope="module")
def hard_cases():
    rng = random.Random(5)
    scenarios = {
        "separable": [(float(x), int(x > 150)) for x in range(200)],
        "reversed": [(float(x), int(rng.random() > x / 60)) for x in range(60)],
        "tied": [(float(x % 4), int(rng.random() < x % 4 / 4)) for x in range(90)],
        "outlier": [
            (1e6, 1),
            *[(x / 20, int(rng.random() < x / 40)) for x in range(40)],
        ],
        "far from zero": [(1e9 + x, int(rng.random() < x / 40)) for x in range(40)],
        "heavy last block": [(float(x), 1) for x in range(30)] + [(99.0, 0)] * 50,
        "one x": [(0.3, 1), (0.3, 0), (0.3, 0)],
        "one class": [(0.1, 0), (0.7, 0)],
    }
    rows = [
        (name, index, *sample)
        for name, samples in scenarios.items()
        for index, sample in enumerate(samples)
    ]
    return pd.DataFrame(rows, columns=["model_name", "customer_id", "x", "churned"])


def test_isotonic_pooling_across_many_slices_and_batches(
    spark, tiny_slices, configure, hard_cases
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    blocks = isotonic_blocks(
        create_local_dataframe(
            spark, hard_cases.itertuples(index=False), CALIBRATION_SCHEMA
        ),
        ["model_name"],
    )
    assert_same_rows(blocks, reference_isotonic_blocks(hard_cases))


@pytest.mark.parametrize(
    "method, literal_blocks", [("sigmoid", 0), ("isotonic", 1000), ("isotonic", 3)]
)
def test_score_is_mean_of_calibrated_margins_across_five_folds(
    spark, small_data_dir, tmp_path, monkeypatch, method, literal_blocks
):
    monkeypatch.setattr(calibration, "MAX_LITERAL_BLOCKS", literal_blocks)
    monkeypatch.setattr(calibration, "BLOCKS_PER_RANGE", 2)
    train_df = inputs.load_training_data(spark, small_data_dir)
    folds_pdf = stratified_folds(train_df).toPandas().sort_values("customer_id")
    fold_scores = []
    for fold in range(5):
        probability = fit_reference_baseline(
            folds_pdf[folds_pdf.fold != fold], INPUT_FEATURES
        )[1](folds_pdf)
        outputs = folds_pdf.assign(
            model_name="m", x=np.log(probability / (1 - probability))
        )
        outputs["churned"] = outputs.churned.where(outputs.fold == fold)
        points = [
            (x, block[-1])
            for block in reference_isotonic_blocks(outputs)
            for x in block[2:4]
        ]
        curve = np.interp(outputs.x, *zip(*points))
        fold_scores.append(
            curve
            if method == "isotonic"
            else [row[-1] for row in fit_reference_sigmoids(outputs)]
        )

    model, actual_method = calibrate(Logistic(), train_df, INPUT_FEATURES, method)
    assert actual_method == method and isinstance(
        model.members[0].curve, calibration.IsotonicTable
    ) == (literal_blocks == 3)
    save_model(spark, model, tmp_path, "calibrated")
    scores = (
        load_model(spark, tmp_path)
        .model.score(train_df)
        .toPandas()
        .sort_values("customer_id")
        .score
    )
    np.testing.assert_allclose(scores, np.mean(fold_scores, axis=0), atol=1e-5)


def test_mllib_model_is_calibrated_from_its_margin(spark, data_dir):
    train_df = inputs.load_training_data(spark, data_dir)
    learners = Logistic(), MllibLearner("MLlib", LogisticRegression())
    builtin_model, mllib_model = (
        calibrate(learner, train_df, INPUT_FEATURES, "sigmoid").model
        for learner in learners
    )
    assert (
        builtin_model.score(mllib_model.score(train_df, "other"))
        .selectExpr("max(abs(score - other))")
        .first()[0]
        < 0.005
    )


@pytest.mark.parametrize(
    "size, churners, method", [(4, 0, "none"), (12, 1, "sigmoid"), (3, 1, "sigmoid")]
)
def test_calibration_falls_back_when_minority_class_is_too_small(
    spark, size, churners, method
):
    train_df = spark.range(size).selectExpr(
        "id AS customer_id", "id AS a", f"int(id < {churners}) AS churned"
    )
    model, actual_method = calibrate(Logistic(), train_df, ["a"])
    min_score, max_score = (
        model.score(train_df).agg(F.min("score"), F.max("score")).first()
    )
    assert actual_method == method
    assert (
        (min_score, max_score) == (0, 0)
        if method == "none"
        else 0 < min_score <= max_score < 1
    )
