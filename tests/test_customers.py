"""Tests for cleaning, time boundaries, segments and feature sanitization, with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from ebbline.errors import EmptyInputError, InvalidInputError
from ebbline.operators import profiling
from ebbline.operators.activity import customer_activity
from ebbline.operators.anchors import filter_history, compute_anchors
from ebbline.operators.cleaning import clean_orders
from ebbline.operators.features import (
    ORDER_FEATURES,
    customer_table,
    feature_matrix,
    sanitize_model_inputs,
)
from ebbline.operators.rfm import rfm_scores, segment_distribution
from ebbline.operators.validation import validate_inputs
from ebbline.session import create_local_dataframe
from tests.support import assert_same_rows

TRANSACTION_SCHEMA = "customer_id long, invoice_date timestamp_ntz, sales_amount double"


@pytest.fixture(scope="module")
def boundary_orders(spark):
    cutoff = datetime(2011, 9, 11, 12)
    lookback = datetime(2011, 6, 13, 12)
    second = timedelta(seconds=1)
    rows = [
        (1, cutoff, 10.0),
        (2, lookback, 20.0),
        (2, cutoff + second, 5.0),
        (3, lookback - second, 30.0),
        (4, datetime(2011, 1, 15, 8), 40.0),
        (4, datetime(2011, 6, 12, 12), 0.0),
        (5, datetime(2011, 12, 9, 12), 50.0),
        *[(6, datetime(2011, 9, 10, 23), 1.0)] * 12,
    ]
    return create_local_dataframe(spark, rows, TRANSACTION_SCHEMA)


@pytest.fixture(scope="module")
def exported_text(spark):
    rows = [
        ("17850.0", "12/1/2010 8:26", "6", "2.5", "till 1"),
        ("17851", "2010-12-02 09:00:00", "NaN", "2.5", "till 2"),
        ("17852", "2010-12-03 09:00:00", "-2", "3", "till 3"),
        ("abc", "2010-12-03 09:00:00", "1", "1", "till 4"),
        ("17853", "nope", "1", "1", "till 5"),
    ]
    schema = "CustomerID string, InvoiceDate string, Quantity string, UnitPrice string, Till string"
    return create_local_dataframe(spark, rows, schema)


@pytest.mark.parametrize(
    "negatives, refund", [("drop", []), ("keep", [-6.0]), ("clip", [0.0])]
)
def test_string_columns_are_renamed_cast_and_cleaned(exported_text, negatives, refund):
    cleaned = clean_orders(exported_text, negatives)
    expected = [
        (17850, 15.0, "till 1"),
        (17851, 0.0, "till 2"),
        *[(17852, amount, "till 3") for amount in refund],
    ]
    assert_same_rows(cleaned.select("customer_id", "sales_amount", "Till"), expected)
    assert_same_rows(clean_orders(cleaned, negatives), cleaned)


def test_negative_zero_sales_amount_is_normalized(spark):
    row = (1, date(2024, 1, 1), -2, 0.0)
    orders = create_local_dataframe(
        spark,
        [row],
        "customer_id int, invoice_date date, quantity int, unit_price double",
    )
    assert math.copysign(1, clean_orders(orders).first().sales_amount) == 1


def test_timestamps_convert_to_utc_and_missing_prices_default_to_zero(spark):
    sold_at = datetime(2024, 1, 1, 3, tzinfo=timezone.utc)
    orders = create_local_dataframe(
        spark,
        [(5e9, sold_at), (1.5, sold_at)],
        "customer_id double, invoice_date timestamp",
    )
    assert_same_rows(
        clean_orders(orders), [(5_000_000_000, datetime(2024, 1, 1, 3), 0.0)]
    )


def test_cleaning_rejects_missing_column_and_invalid_negatives_option(exported_text):
    with pytest.raises(InvalidInputError, match="customer_id"):
        clean_orders(exported_text.drop("CustomerID"))
    with pytest.raises(InvalidInputError, match="negatives"):
        clean_orders(exported_text, "ignore")


def test_period_boundaries(boundary_orders):
    customers = customer_table(boundary_orders, compute_anchors(boundary_orders))
    columns = [
        "recency",
        "frequency_lifetime",
        "frequency_recent",
        "is_weekly_buyer",
        "churned",
        "churned_past",
    ]
    expected = [
        (1, 0, 1, 1, 0, 1, 0),
        (2, 90, 1, 1, 0, 0, 0),
        (3, 90, 1, 0, 0, 1, 0),
        (4, 91, 2, 0, 0, 1, 1),
        (6, 0, 12, 12, 1, 1, 0),
    ]
    assert_same_rows(customers.select("customer_id", *columns), expected)
    assert len(customers.columns) == 30


def test_churn_days_and_frequency_threshold_are_configurable(boundary_orders):
    customers = customer_table(
        boundary_orders,
        compute_anchors(boundary_orders, churn_days=30),
        frequency_threshold=2,
    )
    expected = [(1, 60, 1), (2, 59, 0), (3, 150, 1), (4, 151, 0), (6, 60, 0)]
    assert_same_rows(
        customers.select("customer_id", "recency", "churned_past"), expected
    )


def test_features_do_not_leak_future_data(boundary_orders):
    anchors = compute_anchors(boundary_orders)
    with_future, history_only = (
        feature_matrix(
            customer_activity(df, anchors), [*ORDER_FEATURES, "monetary_future"]
        ).drop("churned")
        for df in (boundary_orders, filter_history(boundary_orders, anchors))
    )
    assert with_future.columns == ["customer_id", *ORDER_FEATURES]
    assert_same_rows(with_future, history_only)


def test_anchors_reject_empty_input_and_string_dates(boundary_orders):
    with pytest.raises(EmptyInputError):
        compute_anchors(boundary_orders.limit(0))
    with pytest.raises(InvalidInputError, match="timestamp"):
        compute_anchors(
            boundary_orders.withColumn(
                "invoice_date", col("invoice_date").cast("string")
            )
        )


@pytest.mark.parametrize(
    "values, buckets",
    [
        ([1, 2, 4, 8, 16, 32, 64], [1, 1, 2, 3, 4, 5, 5]),
        ([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 5]),
        ([1, 1, 1, 2, 3, 4], [3] * 6),
        ([9], [3]),
    ],
)
def test_quintile_scores(spark, values, buckets):
    rows = [(value, value, 1.0) for value in values]
    rfm_df = create_local_dataframe(
        spark, rows, "recency long, frequency long, monetary double"
    )
    expected = [
        (value, 6 - bucket, bucket, 3) for value, bucket in zip(values, buckets)
    ]
    assert_same_rows(
        rfm_scores(rfm_df).select("frequency", "R_score", "F_score", "M_score"),
        expected,
    )


def test_empty_segment_is_listed_with_nulls(spark):
    customers = create_local_dataframe(
        spark, [["Loyal"]] + [["Inactive"]] * 15, "segment string"
    )
    expected = [
        ("Loyal", 1, 1, 6.2),
        ("Growth", 2, None, None),
        ("Standard", 3, None, None),
        ("Inactive", 4, 15, 93.8),
    ]
    assert_same_rows(segment_distribution(customers), expected)


def test_constant_recency_falls_in_middle_histogram_bin(spark):
    histogram = profiling.recency_histogram(
        create_local_dataframe(spark, [[1], [1]], "recency long")
    )
    assert histogram.count() == 40
    assert_same_rows(histogram.filter("customers > 0"), [(21, 1.0, 1.025, 2)])


def test_sanitize_model_inputs_handles_arbitrary_columns(spark):
    schema = "customer_id long, `a.b` double, TargetAge int, monetary_churn double, visits int, churned int"
    rows = [(1, math.nan, 1, 1.0, None, None), (2, math.inf, 1, 1.0, 3, 1)]
    sanitized = sanitize_model_inputs(create_local_dataframe(spark, rows, schema))
    assert (sanitized.features, sanitized.removed) == (
        ["a.b", "visits"],
        ["TargetAge", "monetary_churn"],
    )
    assert_same_rows(sanitized.rows, [(1, 0.0, 0.0, None, 2), (2, math.inf, 3.0, 1, 0)])


def test_strict_validation_reports_each_failed_check(spark, boundary_orders):
    inputs = create_local_dataframe(
        spark, [(1, 0.5, 1), (1, None, 0)], "customer_id long, f0 double, churned int"
    )
    with pytest.raises(
        InvalidInputError,
        match=r"missing_columns \(1\), repeated_ids \(1\), missing_features \(1\)$",
    ):
        validate_inputs(
            boundary_orders,
            boundary_orders,
            inputs,
            boundary_orders,
            ["f0", "f1"],
            strict=True,
        )
    checks = validate_inputs(
        boundary_orders,
        boundary_orders,
        inputs.dropna(),
        boundary_orders,
        ["f0"],
        strict=True,
    )
    assert checks.filter("passed").count() == 8
