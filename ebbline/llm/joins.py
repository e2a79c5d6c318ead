"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ebbline.functions.columns import explode_range, quoted
from ebbline.session import get_shuffle_partitions

HOT_KEY_ROWS = 250
MAX_BROADCAST_BYTES = 16 << 20
_HOT_KEYS_PER_TASK = 4


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys to spread their rows across tasks.

    The most frequent keys are identified first. Their rows are salted and their lookup rows replicated once per
    salt. Any other key holds at most a quarter of a task's share and is joined unsalted, so a bucketed lookup table
    avoids a shuffle.

    Args:
        df: The skewed side, read more than once. Salts are derived from row content, so task retries are deterministic.
        lookup: The lookup table, with one row per key.
        key: The join key column, present on both sides.
        how: "inner" or "left".
        keys: A cheaper projection of ``df``, used to count keys and to choose the salt columns.
    """
    keys = df if keys is None else keys
    hot_keys = find_hot_keys(keys, key)
    collected_keys = hot_keys.toArrow()
    if collected_keys.num_rows == 0:
        return df.join(lookup, key, how)
    return salted_join(
        df,
        lookup,
        key,
        df.sparkSession.createDataFrame(collected_keys, hot_keys.schema),
        keys.columns,
        how,
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys, at most four per shuffle partition, with the number of salts for each."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.groupBy(col(key).alias("_hot")).count().filter(col("count") > HOT_KEY_ROWS)
    )
    n_salts = least(ceil(col("count") / HOT_KEY_ROWS), lit(n_partitions)).alias("_ways")
    return (
        key_counts.orderBy(desc("count"))
        .limit(_HOT_KEYS_PER_TASK * n_partitions)
        .select("_hot", n_salts)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join as in :func:`skew_join`, using a materialized result of :func:`find_hot_keys`."""
    hot_keys = broadcast(hot_keys)
    is_hot = col(key).eqNullSafe(col("_hot"))
    salt = pmod(xxhash64(*map(quoted, salt_columns)), col("_ways"))
    salted = df.join(hot_keys, is_hot).withColumn("_salt", salt).drop("_hot", "_ways")
    replicated = (
        lookup.join(hot_keys, is_hot)
        .withColumn("_salt", explode_range(0, col("_ways") - 1))
        .drop("_hot", "_ways")
    )
    unsalted = df.join(hot_keys, is_hot, "left_anti").join(lookup, key, how)
    return unsalted.unionByName(
        salted.join(replicated, [key, "_salt"], how).drop("_salt")
    )


def join_text(
    df: DataFrame, lookup: DataFrame, key: str, text_column: str
) -> DataFrame:
    """Left-join one text per numeric key, using a broadcast join if the lookup is small and a skew join otherwise."""
    estimated_bytes = lookup.agg(F.sum(octet_length(text_column) + 64)).first()[0] or 0
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, "left")
    return skew_join(df, lookup, key, "left")
