"""Approximate results must stay within their stated error of the exact ones."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, pmod, when

from ebbline.operators import metrics, rfm, sketches
from ebbline.queries import customers, profiles, risk
from ebbline.queries.orders_sql import CLEAN_ORDERS
from ebbline.session import create_local_dataframe
from ebbline.sinks.tables import ParquetTables
from tests.support import run_sql


@pytest.fixture(scope="module")
def transactions(data_dir):
    return run_sql(data_dir, CLEAN_ORDERS).to_pandas()


def fraction_below(values):
    return (values.rank(method="min") - 1) / len(values)


def test_approx_order_profile_is_within_tolerance(spark, data_dir, transactions):
    periods = {
        "all": transactions,
        **dict(
            list(transactions.groupby(transactions.invoice_date.dt.strftime("%Y-%m")))
        ),
    }
    profile = profiles.approx_order_profile(spark, data_dir).collect()
    assert sorted(row.period for row in profile) == sorted(periods)
    for row in profile:
        amounts = periods[row.period].sales_amount
        assert (row.row_count, row.mean_amount) == (
            len(amounts),
            pytest.approx(amounts.mean()),
        )
        assert row.approx_customers == pytest.approx(
            periods[row.period].customer_id.nunique(), rel=0.05, abs=2
        )
        assert (
            max(
                (amounts < row.approx_median_amount).mean(),
                (amounts > row.approx_median_amount).mean(),
            )
            <= 0.51
        )


def test_approx_active_customers_is_within_tolerance(spark, data_dir, transactions):
    days = transactions.invoice_date.to_numpy("datetime64[D]")
    actual = profiles.approx_active_customers(spark, data_dir).collect()
    assert (
        sorted(row.as_of_date for row in actual)
        == np.arange(days.min(), days.max() + 1).tolist()
    )
    for row in actual:
        customer_ids = transactions.customer_id[
            (days <= row.as_of_date) & (days > row.as_of_date - timedelta(days=90))
        ]
        assert row.transactions == len(customer_ids)
        assert row.active_customers == pytest.approx(
            customer_ids.nunique(), rel=0.05, abs=2
        )


def test_empty_rolling_window_has_no_active_customers(spark):
    rows = [
        (1, datetime(2024, 1, 1, 23)),
        (1, datetime(2024, 1, 1)),
        (2, datetime(2024, 6, 1)),
    ]
    daily_df = sketches.approx_active_customers(
        create_local_dataframe(
            spark, rows, "customer_id long, invoice_date timestamp_ntz"
        )
    )
    counts_by_date = {day: tuple(counts) for day, *counts in daily_df.collect()}
    assert [counts_by_date[date(2024, *day)] for day in ((3, 30), (3, 31), (6, 1))] == [
        (2, 1),
        (0, 0),
        (1, 1),
    ]


def test_approx_rfm_buckets_are_within_rank_tolerance(spark, data_dir):
    scores = customers.approx_rfm_scores(spark, data_dir).toPandas()
    tolerance = 0.01 + 1 / len(scores)
    buckets = {
        "recency": 6 - scores.R_score,
        "frequency": scores.F_score,
        "monetary": scores.M_score,
    }
    for measure, bucket in buckets.items():
        assert (
            fraction_below(scores[measure])
            .between((bucket - 1) / 5 - tolerance, bucket / 5 + tolerance)
            .all()
        )
        assert bucket[scores[measure].sort_values().index].is_monotonic_increasing


def test_approx_rfm_keeps_distinct_scores_with_many_ties(spark):
    rfm_df = spark.range(100).selectExpr(
        "id AS recency", "greatest(id, 70) AS frequency", "1.0D AS monetary"
    )
    assert {row.F_score for row in rfm.approx_rfm_scores(rfm_df).collect()} == {1, 4, 5}


def test_approx_risk_bands_match_quantiles_and_persist_cut_points(
    spark, data_dir, tmp_path
):
    quantile_ranges = {
        "Low": (0, 0.6),
        "Medium": (0.6, 0.85),
        "High": (0.85, 0.95),
        "Critical": (0.95, 1),
    }
    banded_scores = risk.approx_risk_bands(spark, data_dir, tmp_path).toPandas()
    for _, model_scores in banded_scores.groupby("model_name"):
        low, high = np.array(
            [quantile_ranges[band] for band in model_scores.risk_band]
        ).T
        tolerance = 0.005 + 1 / len(model_scores)
        assert (
            fraction_below(model_scores.score)
            .between(low - tolerance, high + tolerance)
            .all()
        )
        assert model_scores.groupby("score").risk_band.nunique().max() == 1
    cut_points_df = spark.read.parquet(ParquetTables(tmp_path).path("band_cut_points"))
    assert (cut_points_df.count(), len(cut_points_df.columns)) == (
        banded_scores.model_name.nunique(),
        4,
    )


def assert_auc_within_bounds(approx_df, exact_df):
    exact_by_model = {row.model_name: row for row in exact_df.collect()}
    approx_rows = approx_df.collect()
    assert len(approx_rows) == len(exact_by_model)
    for row in approx_rows:
        _, cases, churners, auc = exact_by_model[row.model_name]
        assert (row.cases, row.churners) == (cases, churners)
        if auc is None:
            assert row.approx_auc is row.auc_low is row.auc_high is None
        else:
            assert (
                0
                <= row.auc_low
                <= min(auc, row.approx_auc)
                <= max(auc, row.approx_auc)
                <= row.auc_high
                <= 1
            )
            assert row.auc_high - row.auc_low <= 0.01


def test_auc_bounds_hold_for_scores_unsuited_to_equal_bins(spark):
    noise = pmod(F.hash("id"), lit(10_000)) / 10_000
    churned = (col("id") % 50 == 0).cast("int")
    distributions = {
        "narrow": 0.5 + (noise + churned / 2) * 1e-9,
        "mostly tied": when(noise < 0.9, 0.5).otherwise(noise),
        "constant": lit(0.5),
        "perfect": churned + noise / 2,
    }
    scores = create_map(
        *[
            column
            for name, score in distributions.items()
            for column in (lit(name), score)
        ]
    )
    cases_df = spark.range(40_000).select(
        churned.alias("churned"), explode(scores).alias("model_name", "score")
    )
    assert_auc_within_bounds(
        sketches.approx_roc_auc(cases_df, ["model_name"]),
        metrics.roc_auc(cases_df, ["model_name"]),
    )
