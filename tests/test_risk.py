"""Tests for risk bands, churn trends and metrics against manually calculated results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from ebbline.operators import bands, metrics
from ebbline.operators.curves import roc_curve
from ebbline.operators.trends import churn_trend_asof, churn_trend_snapshot
from ebbline.session import create_local_dataframe
from tests.support import as_tuples, assert_same_rows


def make_labelled_scores(spark, score_label_pairs):
    rows = [
        (customer_id, score, label)
        for customer_id, (score, label) in enumerate(score_label_pairs)
    ]
    return create_local_dataframe(
        spark, rows, "customer_id long, score double, churned int"
    )


@pytest.mark.parametrize(
    "sizes", [[0, 0, 0, 1], [3, 2, 0, 1], [12, 5, 2, 1], [2050, 855, 342, 171]]
)
def test_band_sizes_depend_only_on_customer_count(spark, tiny_slices, sizes):
    tied_df = spark.range(sum(sizes)).select(
        col("id").alias("customer_id"), (col("id") % 2 / 2).alias("score")
    )
    summary = (
        bands.risk_band_summary(bands.risk_bands(tied_df))
        .orderBy("band_order")
        .collect()
    )
    assert [(row.risk_band, row.n) for row in summary] == list(zip(bands.BANDS, sizes))
    assert [row.avg_score is None for row in summary] == [size == 0 for size in sizes]


@pytest.mark.parametrize("size", [3, 1200])
def test_top_risk_customers_with_small_and_large_limits(spark, tiny_slices, size):
    scores_df = spark.range(1500).selectExpr(
        "id AS customer_id", "double(id % 2) AS score"
    )
    purchase = (3, datetime(2024, 1, 1), 9.5)
    purchases_df = create_local_dataframe(
        spark,
        [purchase],
        "customer_id long, invoice_date timestamp_ntz, sales_amount double",
    )
    top_customers = sorted(
        bands.top_risk_customers(scores_df, purchases_df, size).collect()
    )
    assert [row.customer_id for row in top_customers] == [
        *range(1, 1500, 2),
        *range(0, 1500, 2),
    ][:size]
    assert top_customers[:2] == [(1, 1, 1.0, None, 0.0), (2, 3, 1.0, *purchase[1:])]


def test_evaluation_metrics_match_expected_values(spark):
    scores_df = make_labelled_scores(
        spark,
        [
            (0.9, 1),
            (0.8, 0),
            (0.8, 1),
            (0.6, 1),
            (0.5, 0),
            (0.3, 1),
            (0.2, 0),
            (0.1, 0),
        ],
    )
    assert_same_rows(
        metrics.evaluate_scores(scores_df),
        [(8, 0.78125, 2 / 3, 0.8, 0.3, 1.0)],
        tolerance=1e-8,
    )
    assert_same_rows(metrics.average_precision(scores_df), [(8, 0.5, 37 / 48)])
    assert_same_rows(metrics.precision_at_k(scores_df, [25]), [(25, 2, 1, 0.5)])


def test_roc_curve_keeps_only_endpoints_and_corners(spark, tiny_slices):
    scores_df = make_labelled_scores(
        spark, [(score / 10, int(score > 5)) for score in range(1, 10)]
    )
    points_df = roc_curve(scores_df).orderBy("flagged").select("threshold", "tp", "fp")
    assert as_tuples(points_df) == [(None, 0, 0), (0.9, 1, 0), (0.6, 4, 0), (0.1, 4, 5)]


def test_leaderboard_rounds_auc_before_ranking(spark):
    fold_aucs = [
        ("b", 0.8004),
        ("a", 0.7996),
        ("a", None),
        ("B", 0.7),
        ("B", 0.775),
        ("none", None),
    ]
    leaderboard_df = metrics.leaderboard(
        create_local_dataframe(spark, fold_aucs, "model_name string, auc double")
    )
    expected = [
        ("a", 0.8, 0.0, 1, 1, True),
        ("b", 0.8, 0.0, 1, 2, False),
        ("B", 0.738, 0.038, 2, 3, False),
    ]
    assert_same_rows(leaderboard_df, expected)


def test_snapshot_trend_excludes_incomplete_month(spark):
    last_purchase_dates = [(6, 10), (7, 5), (5, 28), (8, 12), (9, 3), (10, 22)]
    rows = [
        (datetime(2010, 12, 15), datetime(2011, *month_day), "Low")
        for month_day in last_purchase_dates
    ]
    scores_df = create_local_dataframe(
        spark,
        rows,
        "first_purchase timestamp_ntz, last_purchase timestamp_ntz, risk_band string",
    )
    trend_df = churn_trend_snapshot(scores_df)
    expected = [
        (f"2011-0{4 + num_customers}", num_customers, num_churned / num_customers)
        for num_customers, num_churned in enumerate([0, 0, 0, 1, 2], start=1)
    ]
    assert_same_rows(
        trend_df.filter("RiskBand = 'Low'").select(
            "YearMonth", "Customers", "ChurnRate"
        ),
        expected,
    )
    assert trend_df.filter("Customers = 0 AND ChurnRate IS NULL").count() == 15


def test_asof_trend_reflects_customer_reactivation(spark):
    timestamps = [datetime(2024, 1, 30, 9), datetime(2024, 6, 30, 9)]
    purchases_df = create_local_dataframe(
        spark,
        [(1, timestamp) for timestamp in timestamps],
        "customer_id long, invoice_date timestamp_ntz",
    )
    bands_df = create_local_dataframe(
        spark, [(1, "High")], "customer_id long, risk_band string"
    )
    trend = churn_trend_asof(purchases_df, bands_df).orderBy("ReferenceDate").collect()
    assert [row.ChurnRate for row in trend] == [0, 0, 0, 1, 1, 0]
    assert trend[1].ReferenceDate == datetime(2024, 2, 29, 9)
