"""Exact isotonic regression of churn on a model's output, for any number of models at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from ebbline.kernels.pooling import pool_partition
from ebbline.operators.ordering import slice_count
from ebbline.storage import materialize


def isotonic_blocks(
    df: DataFrame, by: Sequence[str], num_rows: int | None = None
) -> DataFrame:
    """Fit a non-decreasing least-squares regression of ``churned`` on ``x`` per group and return its constant blocks.

    Pool adjacent violators (PAVA) gives the same result in any merge order. Range partitions of ``x`` are
    therefore pooled in parallel, leaving few blocks each, and the ranges are widened until each group's
    remaining blocks are known to fit in one task. ``num_rows`` is the input row count, if known.
    """
    blocks_df = materialize(
        df.groupBy(*by, col("x").alias("x_min")).agg(
            F.max("x").alias("x_max"),
            count("*").alias("cases"),
            count_if(col("churned") == 1).alias("churners"),
        )
    )

    def pool_violators(partitioned_df: DataFrame) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions(*by, "x_min")
        return sorted_df.mapInArrow(
            partial(pool_partition, by=tuple(by)), sorted_df.schema
        )

    spark, prev_num_blocks = df.sparkSession, None
    while num_rows is None or slice_count(spark, num_rows) > 1:
        max_group_size, num_blocks = (
            blocks_df.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
        )
        if num_blocks == prev_num_blocks or slice_count(spark, max_group_size) == 1:
            break
        blocks_df = materialize(
            pool_violators(
                blocks_df.repartitionByRange(
                    slice_count(spark, num_blocks), *by, "x_min"
                )
            )
        )
        prev_num_blocks = num_blocks

    return pool_violators(blocks_df.repartition(*by)).select(
        *by,
        row_number().over(Window.partitionBy(*by).orderBy("x_min")).alias("block_no"),
        "x_min",
        "x_max",
        "cases",
        "churners",
        (col("churners") / col("cases")).alias("calibrated"),
    )
