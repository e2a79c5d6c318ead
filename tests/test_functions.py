"""Tests for column expressions on edge cases that naive implementations get wrong."""

import math
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from ebbline.functions.numeric import (
    money_sum,
    repair_score,
    round_half_even,
    rounded_ratio,
    sigmoid,
)
from ebbline.functions.parsing import parse_id, parse_instant, parse_number, parse_time
from ebbline.functions.temporal import timestamp_ntz_literal, full_days_between
from ebbline.session import create_local_dataframe


def assert_maps(spark, function, cases, input_type="string"):
    df = create_local_dataframe(
        spark, [[value] for value in cases], f"value {input_type}"
    )
    assert (
        dict(
            zip(cases, [row[0] for row in df.select(function(col("value"))).collect()])
        )
        == cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 12 ": 12.0, "-3.5": -3.5, "+.5": 0.5, "7.": 7.0, "1.5e1": 15.0}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "3,50",
        "n/a",
        "1d",
        "0x10",
        "1 2",
        "5\n",
        None,
    ]
    assert_maps(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_id_requires_integers_and_preserves_64_bit_precision(spark):
    valid = {
        "417": 417,
        " 417.0 ": 417,
        "4.17e2": 417,
        "-3": -3,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [
        "417.5",
        "guest",
        "",
        "NaN",
        "9223372036854775808",
        "1e30",
        "1e-999999999",
        None,
    ]
    assert_maps(spark, parse_id, valid | dict.fromkeys(invalid))


def test_parse_time_accepts_only_valid_timestamps(spark):
    valid = {
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        " 12/31/2023 23:59 ": datetime(2023, 12, 31, 23, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2/30/2024 9:05",
        "13/1/2024 0:00",
        "2024-03-07",
        "2024-03-07 24:00:00",
        "2024",
        "pending",
        None,
    ]
    assert_maps(spark, parse_time, valid | dict.fromkeys(invalid))


def test_parse_time_supports_additional_formats(spark):
    cases = {
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        "x": None,
    }
    assert_maps(spark, lambda text: parse_time(text, ["dd.MM.yyyy HH:mm"]), cases)


def test_parse_instant_converts_to_utc(spark):
    valid = {
        "2011-06-15T12:00:00+02:00": datetime(2011, 6, 15, 10),
        "2024-11-03T01:30:00-05:00": datetime(2024, 11, 3, 6, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-01-01T00:00:00.123456789Z ": datetime(2024, 1, 1, 0, 0, 0, 123456),
        "2024-01-01T00:00:00.000001+00:30": datetime(2023, 12, 31, 23, 30, 0, 1),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01",
        "2024-01-01T00:00",
        "2024-01-01T00:00:00 CET",
        None,
    ]
    assert_maps(spark, parse_instant, valid | dict.fromkeys(invalid))


def test_full_days_between_counts_complete_24_hour_periods(spark):
    cases = {
        datetime(2024, 3, 10, 23): 0,
        datetime(2024, 3, 10, 1): 1,
        datetime(2024, 3, 9, 1, 0, 0, 1): 1,
    }
    assert_maps(
        spark,
        lambda start: full_days_between(
            start, timestamp_ntz_literal(datetime(2024, 3, 11, 1))
        ),
        cases,
        "timestamp_ntz",
    )


def test_rounds_half_to_even(spark):
    assert_maps(
        spark,
        lambda value: round_half_even(value, 1),
        {0.25: 0.2, 0.75: 0.8, 0.26: 0.3},
        "double",
    )
    assert_maps(
        spark,
        lambda count: rounded_ratio(count, lit(2000), 3),
        {1: 0.0, 3: 0.002, 1001: 0.5},
        "long",
    )


def test_repair_score_and_sigmoid_handle_extreme_values(spark):
    assert_maps(
        spark,
        repair_score,
        {math.nan: 0.0, -math.inf: 0.0, math.inf: 1.0, 0.3: 0.3, None: None},
        "double",
    )
    assert_maps(spark, sigmoid, {-1e9: 0.0, 0.0: 0.5, 1e9: 1.0}, "double")


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(-(10**9), 10**10)) / 10**7 for _ in range(2000)]
    df = create_local_dataframe(
        spark, [[float(amount)] for amount in amounts], "amount double"
    )
    totals = {
        df.repartition(num_partitions).agg(money_sum(col("amount"))).first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert len(totals) == 1
    assert totals.pop() == pytest.approx(float(sum(amounts)), rel=1e-15)


def test_money_sum_does_not_overflow(spark):
    df = create_local_dataframe(spark, [[1e200], [3e200], [None]], "amount double")
    assert df.agg(money_sum(col("amount"))).first()[0] == pytest.approx(4e200)
