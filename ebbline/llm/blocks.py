"""Block storage that avoids shuffling large text rows.

Rows are written once in blocks of a few megabytes, bucketed by block ID. Metadata computed later is shuffled
to the matching block, so the text itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_set,
    octet_length,
    shiftright,
)

from ebbline.llm.bucketed import stage_bucketed
from ebbline.llm.kernels.blocks import (
    REPLY_SCHEMA,
    ROW_BITS,
    RowNumberAssigner,
    BlockAggregator,
)
from ebbline.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

BLOCK_BYTES = 4 << 20

# Each task aggregates the keys for this much text, about two million words.
_TEXT_BYTES_PER_BUCKET = 12 << 20


def stage_blocks(rows: DataFrame, payload_col: str) -> DataFrame:
    """Stage ``rows`` with a unique ``row`` number and a ``block`` ID, sizing blocks by the bytes in ``payload_col``."""
    block_bytes = BLOCK_BYTES

    def assign_row_numbers(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(RowNumberAssigner(block_bytes).take, sizes)

    row_number = arrow_udf(assign_row_numbers, "long").asNondeterministic()(
        octet_length(payload_col)
    )
    return _stage_by_block(rows.withColumn("row", row_number))


def map_into_blocks(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str, payload_col: str
) -> DataFrame:
    """Fuse ``rows.mapInArrow(func, schema)`` with :func:`stage_blocks` to use one Python worker per task, not two."""
    block_bytes = BLOCK_BYTES

    def map_with_row_numbers(batches: Batches) -> Batches:
        assigner = RowNumberAssigner(block_bytes)
        for batch in func(batches):
            yield batch.append_column(
                "row", assigner.take(pc.binary_length(batch[payload_col]))
            )

    return _stage_by_block(rows.mapInArrow(map_with_row_numbers, f"{schema}, row long"))


def block_id(row: str) -> Column:
    """Return the block ID for a row number column."""
    return shiftright(row, ROW_BITS)


def apply_per_block(
    blocks: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to the rows of each block, cogrouped with that block's ``metadata`` if provided."""
    if metadata is None:
        return blocks.groupBy("block").applyInArrow(func, schema)
    # Spark prunes columns that both sides inherit from the same table unless they are re-aliased.
    aliased = metadata.toDF(*metadata.columns)
    return (
        blocks.groupBy("block")
        .cogroup(aliased.groupBy("block"))
        .applyInArrow(func, schema)
    )


def only_rows(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Semi-join ``blocks`` with ``rows``, a single-column DataFrame of row numbers."""
    joined = blocks.join(_group_by_block(rows), "block")
    return joined.filter(array_contains("_rows", col("row"))).drop("_rows")


def except_rows(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Anti-join ``blocks`` with ``rows``, a single-column DataFrame of row numbers."""
    joined = blocks.join(_group_by_block(rows), "block", "left")
    return joined.filter(
        col("_rows").isNull() | ~array_contains("_rows", col("row"))
    ).drop("_rows")


def estimate_bucket_count(blocks: DataFrame) -> int:
    """Estimate the bucket count for a word-level aggregation over ``blocks`` from their ``text_bytes``."""
    total_bytes = blocks.agg(F.sum("text_bytes")).first()[0] or 0
    return max(
        get_shuffle_partitions(blocks.sparkSession),
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
    )


def answer(requests: DataFrame, aggregator: BlockAggregator) -> DataFrame:
    """Aggregate the blocks' requests by bucket and return the replies."""
    return requests.groupBy("bucket").applyInArrow(aggregator.replier(), REPLY_SCHEMA)


def _stage_by_block(numbered_rows: DataFrame) -> DataFrame:
    return stage_bucketed(numbered_rows.withColumn("block", block_id("row")), "block")


def _group_by_block(rows: DataFrame) -> DataFrame:
    return (
        rows.toDF("row")
        .groupBy(block_id("row").alias("block"))
        .agg(collect_set("row").alias("_rows"))
    )
