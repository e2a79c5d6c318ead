"""End-to-end tests for job outputs, input validation and rerun behaviour."""

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, nullif

from ebbline import cli
from ebbline.errors import EmptyInputError, InvalidInputError
from ebbline.models.logistic import Logistic, LogisticModel, Term
from ebbline.models.mllib import BoostedTrees
from ebbline.operators.anchors import Anchors
from ebbline.operators.features import ORDER_FEATURES
from ebbline.operators.trends import churn_trend_snapshot
from ebbline.plans import export
from ebbline.plans.batch_run import churn_batch_run
from ebbline.plans.incremental import CustomerRefresh
from ebbline.plans.scheduled import ScoreStore
from ebbline.plans.scoring import ModelRelease, score_customers
from ebbline.queries import runs, scoring
from ebbline.queries.customers_sql import FEATURE_MATRIX, LABELLED_ACTIVITY
from ebbline.queries.scoring_sql import SCORE_LEDGER
from ebbline.session import create_local_dataframe
from ebbline.sinks import batch_tables
from ebbline.sinks.tables import CatalogTables, ParquetTables, publish_tables
from ebbline.sources.loader import OrderSources
from ebbline.sources.tables import SCHEMAS
from tests import plain_readers
from tests.support import (
    assert_valid_risk_bands,
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    fit_reference_baseline,
    read_report_rows,
    run_sql,
    read_table_rows,
)

EXPORT_REPORTS = {"churn_scores", "riskband_summary", "churn_over_time"}
RUN_REPORTS = EXPORT_REPORTS | {
    "stage_counts",
    "cv_auc",
    "calibration_comparison",
    "feature_importance",
}
ANCHORS = Anchors(datetime(2011, 12, 10))


def names(directory):
    return {path.name for path in directory.iterdir()}


def read_manifest(output_dir):
    return json.loads((output_dir / "model" / "manifest.json").read_text())


def assert_auc_meets_recency_baseline(scores):
    assert_valid_risk_bands(scores)
    assert (
        pairwise_auc(scores.risk_score, scores.churned)
        >= pairwise_auc(scores.recency, scores.churned) - 0.02
    )


def customers_with_history(purchases):
    cutoff = max(timestamp for _, timestamp in purchases) - timedelta(days=89)
    return sorted(
        {customer_id for customer_id, timestamp in purchases if timestamp <= cutoff}
    )


@pytest.fixture(scope="module")
def six_customers(spark):
    rows = [
        (
            101 + n,
            datetime(2010, 12, 15),
            datetime(2011, 5 + n, 10),
            30 * n,
            int(n in (1, 3)),
        )
        for n in range(6)
    ]
    schema = "customer_id long, first_purchase timestamp_ntz, last_purchase timestamp_ntz, recency long, churned int"
    return create_local_dataframe(spark, rows, schema)


def test_batch_job_publishes_all_outputs(spark, data_dir, tmp_path):
    candidates = [BoostedTrees(trees=1, max_depth=1), Logistic()]
    scores = runs.churn_batch_run(spark, data_dir, tmp_path, candidates).toPandas()
    purchases = [
        row[1:3]
        for row in plain_readers.read_api_transactions(
            read_table_rows(data_dir, "order_api_pages")
        )
    ]
    assert sorted(scores.customer_id) == customers_with_history(purchases)
    assert_auc_meets_recency_baseline(scores)
    assert names(tmp_path / "reports") == RUN_REPORTS | {
        "orders_api_export",
        "api_pull_audit",
    }
    assert names(tmp_path / "tables") == {"churn_scores", "churn_over_time"}
    assert (
        set(scores.model_name)
        == {read_report_rows(tmp_path, "cv_auc")[0]["model"]}
        == {read_manifest(tmp_path)["model_name"]}
    )
    assert [
        row["method"] for row in read_report_rows(tmp_path, "feature_importance")
    ] == ["permutation"] * 13
    assert int(read_report_rows(tmp_path, "stage_counts")[1]["row_count"]) == len(
        purchases
    )


@pytest.mark.parametrize(
    "records, stage",
    [
        ("", "loaded"),
        ("guest,1/1/2024 0:00", "cleaned"),
        ("1,1/1/2024 0:00", "features"),
    ],
)
def test_batch_job_error_identifies_empty_stage(spark, tmp_path, records, stage):
    content = f"CustomerID,InvoiceDate\n{records}".encode()
    files_df = create_local_dataframe(
        spark, [("orders.csv", content)], "file_name string, file_bytes binary"
    )
    with pytest.raises(EmptyInputError, match=stage):
        churn_batch_run(OrderSources(csv_files=files_df), tmp_path / "out")
    assert names(tmp_path) == set()


def test_batch_job_handles_small_dataset_with_all_customers_churned(spark, tmp_path):
    records = [
        "CustomerID,InvoiceDate",
        *[f"{customer_id},1/{customer_id}/2024 0:00" for customer_id in range(1, 6)],
    ]
    content = "\n".join([*records, "9,12/1/2024 0:00"]).encode()
    files_df = create_local_dataframe(
        spark, [("orders.csv", content)], "file_name string, file_bytes binary"
    )
    scores = churn_batch_run(OrderSources(csv_files=files_df), tmp_path).toPandas()
    assert list(scores.risk_score) == [1.0] * 5
    assert_valid_risk_bands(scores)


def test_exported_scores_match_reference_baseline(spark, data_dir, tmp_path):
    scores = (
        runs.export_scores(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("customer_id")
    )
    matrix = run_sql(data_dir, FEATURE_MATRIX).to_pandas().sort_values("customer_id")
    np.testing.assert_allclose(
        scores.risk_score,
        fit_reference_baseline(matrix, ORDER_FEATURES)[1](matrix),
        atol=1e-4,
    )
    assert_valid_risk_bands(scores)
    assert names(tmp_path / "reports") == EXPORT_REPORTS
    exported_rows = read_report_rows(tmp_path, "churn_scores")
    assert list(exported_rows[0])[30:] == [
        "risk_score",
        "risk_band",
        "scored_at",
        "reference_date",
    ]
    assert len({row["scored_at"] for row in exported_rows}) == 1 and exported_rows[0][
        "scored_at"
    ].endswith("Z")
    summary = read_report_rows(tmp_path, "riskband_summary")
    assert [row["risk_band"] for row in summary] == [
        "Low",
        "Medium",
        "High",
        "Critical",
    ]
    assert read_manifest(tmp_path)["reference_date"].startswith(
        exported_rows[0]["reference_date"]
    )


def test_mean_calibrated_score_matches_churn_rate(spark, data_dir, tmp_path):
    scores = runs.export_calibrated_scores(spark, data_dir, tmp_path).toPandas()
    assert_auc_meets_recency_baseline(scores)
    assert scores.risk_score.mean() == pytest.approx(scores.churned.mean(), abs=0.03)
    assert set(scores.model_name) == {"LogReg (baseline) + Calibrated"}
    assert (
        set(scores.calibration_used)
        == {read_manifest(tmp_path)["calibration_used"]}
        == {"isotonic"}
    )


def test_rerun_overwrites_all_outputs(spark, tmp_path, six_customers):
    population = export.ValidatedCustomers.checked(six_customers, ANCHORS, ["recency"])
    export.export_scores(
        Logistic(),
        population,
        tmp_path,
        calibrated=True,
        reports={"cv_auc": spark.range(1)},
    )
    assert names(tmp_path / "reports") == EXPORT_REPORTS | {"cv_auc"}
    assert len(read_report_rows(tmp_path, "churn_over_time")) == 20
    assert read_manifest(tmp_path)["calibration_used"] == "none"

    new_customer_df = six_customers.limit(1).withColumn(
        "first_purchase", col("last_purchase")
    )
    export.export_scores(
        Logistic(),
        export.ValidatedCustomers.checked(new_customer_df, ANCHORS, ["recency"]),
        tmp_path,
    )
    for name, expected_count in {"churn_scores": 1, "churn_over_time": 0}.items():
        assert len(read_report_rows(tmp_path, name)) == expected_count
        assert (
            spark.read.parquet(ParquetTables(tmp_path).path(name)).count()
            == expected_count
        )
    assert read_manifest(tmp_path)["model_class"] == "ConstantModel"


def test_export_joins_features_by_id_and_publishes_to_catalog(
    spark, tmp_path, six_customers
):
    features_df = six_customers.select(
        "customer_id", col("churned").alias("hint")
    ).orderBy(desc("customer_id"))
    population = export.ValidatedCustomers.checked(
        six_customers, ANCHORS, ["hint"], features_df
    )
    export.publish_run(
        export.fit_release(Logistic(), population),
        population,
        tmp_path,
        store=CatalogTables("default"),
    )
    published_df = spark.table("churn_scores")
    assert {
        row.CustomerID for row in published_df.where("RiskScore > 0.5").collect()
    } == {102, 104}
    assert "hint" not in published_df.columns


def test_export_rejects_invalid_input(six_customers):
    cases = {
        "customer_id": (six_customers.drop("customer_id"), ["recency"], None),
        "no customers": (six_customers.limit(0), ["recency"], None),
        "repeated": (six_customers.union(six_customers), ["recency"], None),
        "no label": (
            six_customers.withColumn("churned", nullif("churned", lit(1))),
            ["recency"],
            None,
        ),
        "tenure": (six_customers, ["tenure"], None),
        "at least one feature": (six_customers, [], None),
        "do not align": (six_customers, ["recency"], six_customers.limit(5)),
    }
    for message, (customers_df, features, features_df) in cases.items():
        with pytest.raises(InvalidInputError, match=message):
            export.ValidatedCustomers.checked(
                customers_df, ANCHORS, features, features_df
            )


def test_publish_tables_rejects_scores_without_customer_id(tmp_path, six_customers):
    scores_df = six_customers.withColumns(
        {"risk_score": lit(0.5), "risk_band": lit("Low")}
    )
    with pytest.raises(InvalidInputError, match="customer_id"):
        publish_tables(
            scores_df.drop("customer_id"),
            churn_trend_snapshot(scores_df),
            ParquetTables(tmp_path),
        )
    assert names(tmp_path) == set()


def test_scoring_handles_extreme_weights_and_rejects_missing_features(six_customers):
    def score_with_feature(feature):
        release = ModelRelease(
            LogisticModel((Term(feature, 75.0, 1e-300, 1e300),)), "steep"
        )
        return (
            score_customers(release, six_customers, ANCHORS.reference.date())
            .orderBy("customer_id")
            .collect()
        )

    assert [row.risk_score for row in score_with_feature("recency")] == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    with pytest.raises(InvalidInputError, match="tenure"):
        score_with_feature("tenure")


def test_scheduled_scoring_resumes_from_first_uncommitted_run(
    spark, small_data_dir, tmp_path
):
    write_marker, markers = batch_tables.touch, []

    def fail_on_third_marker(session, file):
        markers.append(file)
        if len(markers) == 3:
            raise OSError("stopped by the test")
        write_marker(session, file)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch_tables, "touch", fail_on_third_marker)
        with pytest.raises(OSError):
            scoring.scheduled_score_upsert(spark, small_data_dir, tmp_path)
        for _ in range(2):
            scores_df = scoring.scheduled_score_upsert(spark, small_data_dir, tmp_path)
            assert_matches_sql(scores_df, small_data_dir, SCORE_LEDGER)
    assert len(markers) == 5


def test_run_deletes_own_expired_batches_and_cli_lists_earlier_ones(
    spark, tmp_path, capsys
):
    scores_df = create_local_dataframe(
        spark,
        [(1, 0.5, "Low")],
        "customer_id long, risk_score double, risk_band string",
    )
    ScoreStore(spark, tmp_path).merge(datetime(2024, 1, 1), scores_df)
    store = ScoreStore(spark, tmp_path)
    for month in (2, 3, 4):
        store.merge(datetime(2024, month, 1), scores_df)
    remaining_dirs = sorted((tmp_path / "score_ledger" / "data").iterdir())
    assert [int(batch_dir.name[:12]) for batch_dir in remaining_dirs] == [
        0,
        2,
        3,
    ] and store.read().first().runs == 4
    assert cli.main(["expired", str(tmp_path / "score_ledger")]) == 0
    assert capsys.readouterr().out.split() == [str(remaining_dirs[0])]


def test_incremental_loads_match_full_refresh(spark, small_data_dir, tmp_path):
    rows = [
        tuple(row.values()) for row in read_table_rows(small_data_dir, "order_lines")
    ]
    late_rows = random.Random(4).sample(rows[1::2], len(rows) // 2)
    batches = [[], rows[::2][:1500], late_rows[:700], rows[::2][1500:], late_rows[700:]]
    loads = {
        f"load-{index}": create_local_dataframe(spark, batch, SCHEMAS["order_lines"])
        for index, batch in enumerate(batches)
    }
    assert all(CustomerRefresh(spark, tmp_path).merge(*load) for load in loads.items())
    refresh = CustomerRefresh(spark, tmp_path)
    assert not refresh.merge("load-1", loads["load-1"])
    assert refresh.finished_loads() == list(loads)
    assert_matches_sql(refresh.customers.read(), small_data_dir, LABELLED_ACTIVITY)
    assert refresh.state.read().count() < len(rows) / 5


@pytest.mark.parametrize("interrupted_table", ["bundles", "customer_activity"])
def test_interrupted_load_preserves_last_committed_state(
    spark, tmp_path, interrupted_table
):
    schema = "customer_id long, invoice_date timestamp_ntz, sales_amount double"
    load_df = create_local_dataframe(
        spark, [(1, datetime(2024, 1, 1), 1.0), (1, datetime(2024, 9, 1), 1.0)], schema
    )
    refresh = CustomerRefresh(spark, tmp_path)
    write_marker = batch_tables.touch

    def fail_on_table_marker(session, file):
        if f"/{interrupted_table}-90d/" in file:
            raise OSError("stopped by the test")
        write_marker(session, file)

    refresh.merge("first", load_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batch_tables, "touch", fail_on_table_marker)
        refresh.merge("second", load_df)
    assert (
        refresh.finished_loads(),
        refresh.customers.read().first().frequency_lifetime,
    ) == (["first"], 1)
    refresh.merge("second", load_df)
    assert (
        refresh.finished_loads(),
        refresh.customers.read().first().frequency_lifetime,
    ) == (["first", "second"], 2)


def test_score_upsert_is_idempotent_and_rejects_out_of_order_runs(spark, tmp_path):
    def upsert_scores(month, bands):
        rows = [(customer_id, month / 10, band) for customer_id, band in bands.items()]
        scores_df = create_local_dataframe(
            spark, rows, "customer_id long, risk_score double, risk_band string"
        )
        return ScoreStore(spark, tmp_path).merge(datetime(2024, month, 1), scores_df)

    assert upsert_scores(2, {1: "Low", 2: "Low", 3: "High"}) and upsert_scores(
        3, {1: "Medium", 3: "Critical"}
    )
    assert not upsert_scores(2, {9: "Low"})
    assert upsert_scores(4, {1: "High", 2: "Critical", 4: "Low"})
    with pytest.raises(InvalidInputError, match="older"):
        upsert_scores(1, {1: "Low"})
    expected = [
        (1, 0.4, "High", "Medium", 3, True),
        (2, 0.4, "Critical", None, 2, False),
        (3, 0.3, "Critical", "High", 2, True),
        (4, 0.4, "Low", None, 1, False),
    ]
    assert_same_rows(ScoreStore(spark, tmp_path).read(), expected)


def test_cli_trains_then_scores(spark, small_data_dir, tmp_path):
    input_dir = tmp_path / "drop"
    batch_dir = tmp_path / "out"
    score_dir = tmp_path / "today"
    input_dir.mkdir()
    assert (
        cli.main(["batch", "--input", str(input_dir), "--output", str(batch_dir)]) == 1
    )
    for file in read_table_rows(small_data_dir, "order_csv_files"):
        (input_dir / file["file_name"]).write_bytes(file["file_bytes"])

    assert (
        cli.main(
            [
                "score",
                "--input",
                str(input_dir),
                "--output",
                str(score_dir),
                "--model",
                str(batch_dir / "model"),
            ]
        )
        == 1
    )
    options = [
        "--models",
        "logistic",
        "--seed",
        "7",
        "--churn-days",
        "60",
        "--model-version",
        "spring",
    ]
    assert (
        cli.main(
            ["batch", "--input", str(input_dir), "--output", str(batch_dir), *options]
        )
        == 0
    )
    assert (
        read_manifest(batch_dir)["random_state"],
        read_manifest(batch_dir)["churn_days"],
    ) == (7, 60)

    assert (
        cli.main(
            [
                "score",
                "--input",
                str(input_dir),
                "--output",
                str(score_dir),
                "--model",
                str(batch_dir / "model"),
            ]
        )
        == 0
    )
    current_scores = spark.read.parquet(
        ParquetTables(score_dir).path("current_scores")
    ).toPandas()
    assert len(current_scores) > len(
        read_report_rows(batch_dir, "churn_scores")
    ) and set(current_scores.model_version) == {"spring"}


def test_cli_lists_and_runs_queries(spark, small_data_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert (
        "\nmonthly_volume: Transactions per calendar month" in capsys.readouterr().out
    )
    for name in ("monthly_volume", "risk_band_summary"):
        assert (
            cli.main(
                ["query", name, "--data", small_data_dir, "--output", str(tmp_path)]
            )
            == 0
        )
    assert names(tmp_path / "tables") == {
        "monthly_volume_result",
        "risk_band_summary_result",
    }
    assert names(tmp_path / "reports") == {"riskband_summary"}
