"""Partition rows into size-bounded shards by extendible hashing (Fagin et al., 1979), using only Spark SQL.

A row's address is a hash of its key, and a bucket holds the addresses that begin with its prefix. Starting from
the empty prefix, a bucket is split on the next bit if and only if it exceeds the byte limit. A shard can therefore
be looked up by key alone, and adding rows never moves existing ones, except within a bucket that has to split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ebbline.errors import InvalidInputError
from ebbline.functions.columns import explode_range, alias_columns, quoted
from ebbline.llm.joins import find_hot_keys, salted_join
from ebbline.operators.ordering import running_totals
from ebbline.storage import materialize, stage

ADDRESS_BITS = 62
MAX_BROADCAST_SLOTS = 200_000
SHARD_COLUMNS = ("row_bytes", "depth", "prefix", "shard")

# Number of split levels resolved per aggregation pass. The first pass goes a few bits beyond the expected depth.
_BITS_PER_PASS = 8
_SPARE_BITS = 2


@dataclass(frozen=True)
class BucketDirectory:
    """The extendible hashing directory of a table.

    Attributes:
        buckets: ``depth``, ``prefix`` and ``bytes`` of each non-empty bucket. A bucket exceeds the limit only
            if all its rows have the same address, so that it cannot be split further.
        bits: The number of leading address bits used to index the directory.
    """

    buckets: DataFrame
    bits: int

    def slots(self) -> DataFrame:
        """Map each slot (leading-bits value) to its buckets: one that may span other slots, or several deeper ones."""
        first_slot = expr(
            f"shiftright(shiftleft(prefix, {ADDRESS_BITS} - depth), {ADDRESS_BITS - self.bits})"
        )
        num_slots = expr(f"shiftleft(1L, greatest({self.bits} - depth, 0))")
        bucket_slots = self.buckets.withColumn(
            "_slot", explode_range(first_slot, first_slot + num_slots - 1)
        )
        return bucket_slots.groupBy("_slot").agg(
            collect_list(struct("depth", "prefix", "bytes")).alias("_buckets")
        )


def address(key: Column | str) -> Column:
    """Return the 62-bit hash whose prefix determines a key's bucket. Null keys are hashed like any other."""
    return shiftrightunsigned(xxhash64(key), 64 - ADDRESS_BITS)


def assign_shards(
    df: DataFrame, max_bytes: int, key: str = "doc_id", size: Column | None = None
) -> DataFrame:
    """Add ``row_bytes``, the ``depth`` and ``prefix`` of the row's bucket, and the name of its ``shard``.

    A shard name is "s" followed by its prefix in binary. No shard exceeds ``max_bytes``, unless it holds a single
    row. Rows with the same key, including null, are colocated if they fit; otherwise they go to overflow shards
    named after the bucket with a numeric suffix. Existing columns with these four names are replaced, all others
    are preserved, and empty input produces an empty result.

    Args:
        df: The input, which must be deterministic because it is read more than once.
        max_bytes: The maximum shard size in bytes.
        key: The column to hash.
        size: The row size in bytes; defaults to the byte length of ``text``. Null and negative sizes count as 0.
    """
    if max_bytes < 2:
        raise InvalidInputError("a shard must have room for at least two bytes")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in SHARD_COLUMNS
    ]
    row_bytes = greatest(
        (octet_length("text") if size is None else size).cast("long"), lit(0)
    )
    row_struct = struct(*map(quoted, passthrough_cols))
    with_sizes = df.select(
        *alias_columns(
            {
                "_row": row_struct,
                "_address": address(quoted(key)),
                "row_bytes": row_bytes,
            }
        )
    )
    directory = build_directory(with_sizes.select("_address", "row_bytes"), max_bytes)
    num_buckets, largest_bucket_bytes = directory.buckets.agg(
        count("*"), F.max("bytes")
    ).first()

    with_slots = with_sizes.withColumn("_slot", _address_prefix(directory.bits))
    if 2**directory.bits + num_buckets <= MAX_BROADCAST_SLOTS:
        with_slots = with_slots.join(broadcast(directory.slots()), "_slot")
    else:
        hot_keys = materialize(find_hot_keys(with_slots, "_slot"))
        with_slots = salted_join(
            with_slots,
            materialize(directory.slots()),
            "_slot",
            hot_keys,
            ["_address", "row_bytes"],
        )
    matching_bucket = expr(
        f"filter(_buckets, b -> shiftright(_address, {ADDRESS_BITS} - b.depth) = b.prefix)"
    )
    shard_name = expr("concat('s', substr(bin(shiftleft(1L, depth) | prefix), 2))")
    sharded = with_slots.select(
        "_row", "row_bytes", inline(matching_bucket)
    ).withColumn("shard", shard_name)
    if num_buckets and largest_bucket_bytes > max_bytes:
        within_limit = col("bytes") <= max_bytes
        sharded = sharded.filter(within_limit).unionByName(
            _assign_overflow_shards(sharded.filter(~within_limit), max_bytes)
        )
    return sharded.select("_row.*", *SHARD_COLUMNS)


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory, one Parquet file per shard, and read it back."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def build_directory(row_sizes: DataFrame, max_bytes: int) -> BucketDirectory:
    """Build the directory from (address, bytes) rows, splitting oversized buckets until they fit or cannot split."""
    pending = stage(
        row_sizes.toDF("_address", "bytes")
        .groupBy("_address")
        .agg(F.sum("bytes").alias("bytes"))
    )
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    bits = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, ADDRESS_BITS)
    leaf_buckets, min_depth, max_depth = [], 0, bits
    while True:
        buckets = materialize(_buckets(pending, min_depth, max_depth, max_bytes))
        leaf_buckets.append(buckets.filter(~col("splits")).drop("splits"))
        oversized = buckets.filter(col("splits") & (col("depth") == max_depth)).select(
            "prefix"
        )
        if oversized.count() == 0:
            return BucketDirectory(reduce(DataFrame.union, leaf_buckets), bits)
        pending = stage(
            pending.join(
                oversized, _address_prefix(max_depth) == col("prefix"), "left_semi"
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, ADDRESS_BITS)


def _buckets(
    addresses: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the depth range that are the root or come from a split, each with a ``splits`` flag."""
    prefix_totals = addresses.groupBy(_address_prefix(max_depth).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), count("*").alias("n")
    )
    paths = prefix_totals.withColumn("depth", explode_range(min_depth, max_depth))
    paths = paths.withColumn("prefix", expr(f"shiftright(cell, {max_depth} - depth)"))
    nodes = paths.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("bytes"), F.sum("n").alias("n")
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.sum("n").over(sibling_window) > 1
    )
    reachable_nodes = nodes.withColumn(
        "reached", (col("depth") == 0) | parent_splits
    ).filter("reached")
    return reachable_nodes.select(
        "depth",
        "prefix",
        "bytes",
        ((col("bytes") > max_bytes) & (col("n") > 1)).alias("splits"),
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute unsplittable buckets across numbered shards, without sending a whole bucket to one task.

    Rows are sorted by descending size, and those whose start offsets fall in the same ``max_bytes // 2`` interval
    share a shard. Row weights are capped at half the limit, so any larger row gets its own shard.
    """
    half_limit = max_bytes // 2
    weight = least("row_bytes", lit(half_limit))
    with_row_ids = stage(df.withColumn("_serial", monotonically_increasing_id()))
    with_offsets = running_totals(
        with_row_ids,
        [-col("row_bytes"), col("_serial")],
        {"_end": weight},
        by=["shard"],
    )
    overflow_index = call_function("div", col("_end") - weight, lit(half_limit))
    return with_offsets.withColumn(
        "shard", concat_ws("-", "shard", overflow_index.cast("string"))
    ).select(*df.columns)


def _address_prefix(bits: int) -> Column:
    return shiftright("_address", ADDRESS_BITS - bits)
