"""Tests for retrained model promotion, feature group ablation and score-based campaign proposals."""

import math

import numpy as np
import pytest

from ebbline.models.store import load_model
from ebbline.operators.features import ORDER_FEATURES
from ebbline.plans.campaigns import campaign_costs, propose_actions
from ebbline.plans.retraining import FEATURE_GROUPS
from ebbline.queries import backtests, backtests_sql, scoring_sql
from ebbline.queries.customers_sql import features_at
from ebbline.queries.orders_sql import REFERENCE_TIME
from ebbline.session import create_local_dataframe
from ebbline.sources.tables import SCHEMAS
from tests.awkward_data import write_table
from tests.support import (
    assert_valid_risk_bands,
    assert_same_rows,
    pairwise_auc,
    fit_reference_baseline,
    read_report_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def snapshots(small_data_dir):
    return run_sql(small_data_dir, backtests_sql.ROLLING_CUTOFF_FEATURES).to_pandas()


def reference_auc(snapshots, features):
    holdout = snapshots[snapshots.snapshot == 0]
    return pairwise_auc(
        fit_reference_baseline(snapshots[snapshots.snapshot > 0], features)[1](holdout),
        holdout.churned,
    )


def test_ablation_auc_matches_reference_baseline(spark, small_data_dir, snapshots):
    holdout = snapshots[snapshots.snapshot == 0]
    expected = []
    for (group, dropped_features), num_features in zip(
        FEATURE_GROUPS.items(), [13, 12, 9, 9, 9, 8]
    ):
        auc = reference_auc(
            snapshots, [name for name in ORDER_FEATURES if name not in dropped_features]
        )
        expected.append(
            (group, num_features, len(holdout), int(holdout.churned.sum()), auc)
        )
    assert_same_rows(backtests.feature_group_ablation(spark, small_data_dir), expected)


def test_challenger_is_refitted_and_promoted_only_when_auc_improves(
    spark, small_data_dir, tmp_path, snapshots
):
    def run_retraining(terms):
        write_table(tmp_path, "model_terms", terms, small_data_dir)
        scores = (
            backtests.retrain_and_promote(spark, tmp_path, tmp_path / "out")
            .toPandas()
            .sort_values("customer_id")
        )
        (decision,) = scores.iloc[:, -3:].drop_duplicates().itertuples(index=False)
        return scores, decision, load_model(spark, tmp_path / "out" / "model").model

    write_table(
        tmp_path,
        "order_lines",
        read_table_rows(small_data_dir, "order_lines"),
        small_data_dir,
    )
    auc = round(reference_auc(snapshots, ORDER_FEATURES), 3)
    scores, decision, active_model = run_retraining(
        [{"feature": "intercept", "center": 0.0, "spread": 1.0, "weight": 1.0}]
    )
    current_features = (
        run_sql(small_data_dir, features_at(REFERENCE_TIME))
        .to_pandas()
        .sort_values("customer_id")
    )
    coefficients, predict = fit_reference_baseline(snapshots, ORDER_FEATURES)
    assert decision == (0.5, auc, True)
    assert [term.weight for term in active_model.terms] == pytest.approx(
        coefficients, abs=1e-5
    )
    np.testing.assert_allclose(scores.risk_score, predict(current_features), atol=1e-4)
    assert_valid_risk_bands(scores)

    train = snapshots[snapshots.snapshot > 0]
    weights = zip(ORDER_FEATURES, fit_reference_baseline(train, ORDER_FEATURES)[0])
    champion_terms = [
        {"feature": name, "center": 0.0, "spread": train[name].std(ddof=0), "weight": w}
        for name, w in weights
    ]
    scores, decision, active_model = run_retraining(champion_terms)
    assert decision == (auc, auc, False) and len(active_model.terms) == 13
    assert read_report_rows(tmp_path / "out", "promotion")[0]["promoted"] == "false"
    expected_scores = (
        run_sql(tmp_path, scoring_sql.CURRENT_SCORES)
        .to_pandas()
        .sort_values("customer_id")
    )
    assert list(scores.risk_score) == list(expected_scores.risk_score)


def test_skips_training_when_orders_are_empty(spark, small_data_dir, tmp_path):
    write_table(tmp_path, "order_lines", [], small_data_dir)
    write_table(
        tmp_path,
        "model_terms",
        read_table_rows(small_data_dir, "model_terms"),
        small_data_dir,
    )
    assert backtests.feature_group_ablation(spark, tmp_path).collect() == []
    assert backtests.retrain_and_promote(spark, tmp_path, tmp_path).collect() == []
    assert read_report_rows(tmp_path, "promotion") == [
        {"saved_auc": "", "challenger_auc": "", "promoted": "false"}
    ]


def test_campaign_uses_latest_exact_match_rule_and_keeps_unmatched_customers(spark):
    rules = [
        (9, "Loyal", "High", "Call", 4.5),
        (2, "Loyal", "High", "Old call", 1.0),
        (11, "loyal", "High", "Wrong case", 1.0),
        (12, "Growth", "Low ", "Stray space", 1.0),
        (13, None, "Low", "No segment", 1.0),
        (3, "Growth", "High", "Call", math.nan),
    ]
    customer_rows = [
        (1, "Loyal", "High"),
        (2, "Loyal", "High"),
        (3, "Growth", "High"),
        (4, "Growth", "Low"),
    ]
    customers_df = create_local_dataframe(
        spark, customer_rows, "customer_id long, segment string, risk_band string"
    )
    proposals_df = propose_actions(
        customers_df, create_local_dataframe(spark, rules, SCHEMAS["campaign_playbook"])
    )
    expected = [
        (1, 9, "Call", 4.5),
        (2, 9, "Call", 4.5),
        (3, 3, "Call", None),
        (4, None, None, None),
    ]
    assert_same_rows(proposals_df.drop("segment", "risk_band"), expected)
    assert_same_rows(
        campaign_costs(proposals_df), [("Call", 3, 9.0, 0, 1), (None, 1, 0.0, 1, 0)]
    )
