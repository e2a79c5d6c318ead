"""Small, hand-calculated test cases covering boundary conditions and tie-breaking in each report."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from ebbline.operators import backtesting, bands, curves, drift, metrics, profiling
from ebbline.operators.anchors import Anchors
from ebbline.session import create_local_dataframe
from tests.support import assert_same_rows

TRANSACTION_SCHEMA = "customer_id long, invoice_date timestamp_ntz, sales_amount double"
TODAY = datetime(2024, 12, 31)
TICK = timedelta(microseconds=1)


def days_ago(days):
    return TODAY - timedelta(days=days)


@pytest.fixture(scope="module")
def cases(spark):
    """Eight customers, three churned. F1 is 2/3 at threshold 0.5, where an active customer ties with a churner."""
    outcomes = [
        (1.0, 1),
        (0.7, 0),
        (0.7, 0),
        (0.6, 1),
        (0.5, 0),
        (0.5, 1),
        (0.1, 0),
        (0.0, 0),
    ]
    rows = [(customer_id, *case) for customer_id, case in enumerate(outcomes)]
    return create_local_dataframe(
        spark, rows, "customer_id long, score double, churned int"
    )


def test_pr_curve_groups_tied_scores(cases):
    expected = [
        (0, None, 0, 1.0, 0.0),
        (1, 1.0, 1, 1.0, 1 / 3),
        (3, 0.7, 1, 1 / 3, 1 / 3),
        (4, 0.6, 2, 1 / 2, 2 / 3),
        (6, 0.5, 3, 1 / 2, 1.0),
        (7, 0.1, 3, 3 / 7, 1.0),
        (8, 0.0, 3, 3 / 8, 1.0),
    ]
    assert_same_rows(curves.pr_curve(cases), expected)


def test_reliability_bins_include_upper_bound(cases):
    expected = [
        (0, 2, 0.05, 0.0),
        (4, 2, 0.5, 0.5),
        (5, 1, 0.6, 1.0),
        (6, 2, 0.7, 0.0),
        (9, 1, 1.0, 1.0),
    ]
    assert_same_rows(curves.reliability_curve(cases), expected)


def test_cumulative_gains_break_ties_by_ascending_customer_id(cases):
    expected = [
        (1, 2, 1, 0.7, 4 / 3, 1 / 3),
        (2, 2, 1, 0.6, 4 / 3, 2 / 3),
        (3, 1, 0, 0.5, 0.0, 2 / 3),
        (4, 2, 1, 0.1, 4 / 3, 1.0),
        (5, 1, 0, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(curves.cumulative_gains(cases, steps=5), expected)


def test_threshold_is_inclusive_and_best_f1_ties_use_lowest_threshold(cases):
    assert_same_rows(
        metrics.confusion_matrices(cases),
        [("default", 0.5, 3, 3, 0, 2), ("best_f1", 0.5, 3, 3, 0, 2)],
    )
    # For the first four customers, thresholds 1.0 and 0.6 both give an F1 of 2/3.
    tied_f1_df = metrics.confusion_matrices(
        cases.filter("customer_id < 4"), threshold=0.7
    )
    assert_same_rows(
        tied_f1_df, [("default", 0.7, 1, 2, 1, 0), ("best_f1", 0.6, 2, 2, 0, 0)]
    )


def test_classification_report_computes_macro_and_weighted_averages(spark):
    matrix_df = create_local_dataframe(
        spark,
        [("default", 3, 3, 0, 2)],
        "threshold_kind string, tp long, fp long, fn long, tn long",
    )
    expected = [
        ("Active", 1.0, 2 / 5, 4 / 7, 5),
        ("Churned", 1 / 2, 1.0, 2 / 3, 3),
        ("accuracy", 5 / 8, 5 / 8, 5 / 8, 8),
        ("macro avg", 3 / 4, 7 / 10, 13 / 21, 8),
        ("weighted avg", 13 / 16, 5 / 8, 17 / 28, 8),
    ]
    assert_same_rows(
        metrics.classification_report(matrix_df).drop("threshold_kind"), expected
    )


def test_band_outcomes_break_ties_by_customer_id(cases):
    banded_df = bands.risk_bands(
        cases.withColumn("churned", (col("customer_id") % 2).cast("int"))
    )
    outcomes_df = backtesting.band_outcomes(
        banded_df.withColumn("snapshot", lit(0)), ["snapshot"]
    )
    expected = [
        ("Low", 4, 2, 0.5, 0.275, 1.0),
        ("Medium", 2, 2, 1.0, 0.65, 2.0),
        ("High", 1, 0, 0.0, 0.7, 0.0),
        ("Critical", 1, 0, 0.0, 1.0, 0.0),
    ]
    assert_same_rows(outcomes_df.drop("snapshot"), expected)


def test_unscored_customers_are_unclassified(spark):
    customers = [
        (1, "Loyal", 10.0, 2),
        (2, "Loyal", 30.0, 4),
        (3, "Loyal", 5.0, 9),
        (4, "Growth", 1.0, 7),
    ]
    scores = [
        ("m", 1, "High", 0.8),
        ("m", 2, "High", 0.9),
        ("m", 4, "Low", 0.1),
        ("m", 99, "Low", 0.2),
    ]
    segmented_df = create_local_dataframe(
        spark,
        customers,
        "customer_id long, segment string, monetary double, recency long",
    )
    banded_df = create_local_dataframe(
        spark,
        scores,
        "model string, customer_id long, risk_band string, risk_score double",
    )
    expected = [
        ("m", "Loyal", "High", 2, 40.0, 3.0, 0.85),
        ("m", "Loyal", "Unclassified", 1, 5.0, 9.0, None),
        ("m", "Growth", "Low", 1, 1.0, 7.0, 0.1),
    ]
    assert_same_rows(
        bands.segment_risk_matrix(segmented_df, banded_df, ["model"]), expected
    )


def test_drift_assigns_boundary_values_to_lower_bin(spark):
    baseline_df, current_df = (
        create_local_dataframe(spark, zip(values), "a double")
        for values in ([1.0] * 4, [0.0, 1.0, 2.0, 2.0])
    )
    # All baseline deciles are 1. With 0.5 added to each bin count for smoothing, proportions go from 0.9/0.1 to 0.5/0.5.
    assert_same_rows(
        drift.feature_drift(baseline_df, current_df, ["a"]),
        [("a", 1.0, 1.25, 0.4 * math.log(9), True)],
    )


def test_cohort_retention_groups_by_calendar_month(spark):
    feb_start = datetime(2024, 2, 1)
    rows = [
        (1, feb_start - TICK, 1.0),
        (1, feb_start, 2.0),
        (1, feb_start, 4.0),
        (2, datetime(2024, 1, 1), 8.0),
    ]
    rows += [(2, datetime(2024, 4, 30), 16.0), (3, feb_start, 32.0)]
    expected = [
        ("2024-01", 0, 2, 1.0, 9.0),
        ("2024-01", 1, 1, 0.5, 6.0),
        ("2024-01", 3, 1, 0.5, 16.0),
        ("2024-02", 0, 1, 1.0, 32.0),
    ]
    assert_same_rows(
        profiling.cohort_retention(
            create_local_dataframe(spark, rows, TRANSACTION_SCHEMA)
        ),
        expected,
    )


def test_history_cutoff_is_inclusive_and_lapse_threshold_is_exclusive(spark):
    purchase_times = {
        1: [days_ago(10)],
        2: [days_ago(10) + TICK],
        3: [days_ago(20)],
        4: [days_ago(21), days_ago(1)],
    }
    purchase_times |= {5: [days_ago(21)] * 4, 6: [days_ago(21)] * 5}
    df = create_local_dataframe(
        spark,
        [
            (customer_id, ts, 1.0)
            for customer_id in purchase_times
            for ts in purchase_times[customer_id]
        ],
        TRANSACTION_SCHEMA,
    )
    expected = [
        (10, days_ago(10), 5, 4, 2, 1, 0.8),
        (30, days_ago(30), 0, 0, 0, 0, None),
    ]
    assert_same_rows(
        backtesting.churn_window_sensitivity(df, Anchors(TODAY), [10, 30]), expected
    )


def test_segment_migration_between_two_cutoffs(spark):
    # At the earlier cutoff, customer n scores n on all three RFM measures. Customer 5 buys exactly at that cutoff.
    rows = [(n, days_ago(185 - n), 1.0) for n in range(1, 6) for _ in range(n)]
    rows += [(1, days_ago(90), 1.0)] * 5 + [
        (6, days_ago(180) + TICK, 1.0),
        (1, days_ago(90) + TICK, 1.0),
    ]
    expected = [
        ("Inactive", "Loyal", 1, 0, 0.0),
        ("Inactive", "Inactive", 1, 1, 1.0),
        ("Standard", "Inactive", 1, 1, 1.0),
        ("Loyal", "Standard", 1, 1, 1.0),
        ("Loyal", "Loyal", 1, 1, 1.0),
        ("New", "Standard", 1, 1, 1.0),
    ]
    assert_same_rows(
        backtesting.segment_migration(
            create_local_dataframe(spark, rows, TRANSACTION_SCHEMA), Anchors(TODAY)
        ),
        expected,
    )
