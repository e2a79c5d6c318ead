"""Shared fixtures: one Spark session for all tests, and the data directories under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from ebbline.operators import ordering
from ebbline.session import build_session
from tests.support import assert_scalable_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark config for one test. Use only for keys at their defaults, since teardown unsets them."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def checked_plans(spark, monkeypatch):
    """Check the query plan of every checkpointed or written DataFrame, since the final plan omits that lineage."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: assert_scalable_plan(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: assert_scalable_plan(df) or write(df))
    )


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the minimum slice size so small inputs are split into many slices, as large tables are."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 3)
