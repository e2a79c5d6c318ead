"""Read and write bucketed Parquet datasets, so joins and aggregations on the bucket key avoid a shuffle.

Spark tracks bucketing only through its catalog. This module registers external tables under random names
and drops them immediately, which leaves the data files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.session import get_shuffle_partitions
from ebbline.storage import new_scratch_path

# Limit the row group size: readers may decompress a whole group at once, which is costly for long texts.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's maximum number of buckets."""
    return min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory, bucketed by ``key``. Each task writes one file per bucket it has rows for."""
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=path, **_PARQUET_OPTIONS
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_bucketed`. The key and bucket count must match the write."""
    columns_ddl = schema.toNullable().toDDL()
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        storage_ddl = (
            f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {storage_ddl}"
        )
        return spark.table(table_name)


def stage_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory, bucketed by ``key``."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "buckets")
    num_buckets = bucket_count(spark)
    write_bucketed(df, path, key, num_buckets)
    return read_bucketed(spark, path, df.schema, key, num_buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ebbline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
