"""Tests for the physical plans of queries that scan all order lines, and for cluster reliability safeguards."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ebbline.errors import InvalidInputError
from ebbline.queries import customers, orders, profiles
from ebbline.storage import materialize, get_shared_folder, stage
from tests.support import assert_scalable_plan, get_physical_plan


def steps(plan, operator_pattern):
    return len(re.findall(rf"^\(\d+\) {operator_pattern}", plan, re.MULTILINE))


def test_customer_activity_uses_one_pruned_scan_and_one_pre_aggregated_shuffle(
    spark, small_data_dir
):
    plan = get_physical_plan(customers.customer_activity(spark, small_data_dir))
    assert [
        steps(plan, name)
        for name in ("Scan", "Exchange", "HashAggregate", r"\w*Join", "Sort")
    ] == [1, 1, 2, 0, 0]
    assert (
        "ReadSchema: struct<quantity:double,invoice_date:timestamp_ntz,unit_price:double,customer_id:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(invoice_date)]" in plan


@pytest.mark.parametrize("query", [orders.clean_orders, orders.split_by_cutoff])
def test_row_level_transformations_do_not_shuffle(spark, small_data_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_data_dir))


@pytest.mark.parametrize(
    "query",
    [
        orders.negative_amount_treatments,
        profiles.monthly_volume,
        orders.api_pull_audit,
        orders.read_order_files,
    ],
)
def test_summaries_and_readers_scan_source_table_once(spark, small_data_dir, query):
    assert steps(get_physical_plan(query(spark, small_data_dir)), "Scan") == 1


def test_csv_records_are_parsed_once_in_jvm_regardless_of_filters(
    spark, small_data_dir
):
    records_df = orders.read_order_files(spark, small_data_dir)
    plan = get_physical_plan(records_df)
    filtered_plan = get_physical_plan(
        records_df.filter("customer_id > 0 AND sales_amount > 0")
    )
    assert not re.search("Python|Arrow", plan)
    assert filtered_plan.count("RLIKE") == plan.count("RLIKE") > 0


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(3)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.sum("id").over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable_plan(unscalable_df)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_files = set(Path(checkpoint_dir).rglob("part-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(Path(checkpoint_dir).rglob("part-*")) - existing_files
        and steps(get_physical_plan(materialized_df), "Range") == 0
    )
    assert all(checkpoint_dir in path for path in stage(materialized_df).inputFiles())


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
