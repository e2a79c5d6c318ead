"""Compute exact ranks and running totals without shuffling a large group into a single partition.

A window ordered over all customers, or over all customers of one model, runs in a single task. This module
range-partitions rows into slices of similar size using sampled boundaries. Each slice is windowed in its own
task and offset by the totals of preceding slices. Sampling affects only partition balance, never the result.

The input is read up to four times, so it must be deterministic; materialize it first if it is expensive.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from ebbline.functions.columns import array_literal, alias_columns
from ebbline.operators.search import count_below
from ebbline.session import get_shuffle_partitions

MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 4_000_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


def with_rank(
    df: DataFrame,
    sort_keys: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "_rank",
    size: int | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its ``by`` group, and the group size as ``<name>_total``."""
    return running_totals(df, sort_keys, {name: lit(1)}, by, size)


def running_totals(
    df: DataFrame,
    sort_keys: Sequence[Column],
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Add the running sum of each count as ``<name>`` and its group total as ``<name>_total``.

    Args:
        df: Input DataFrame.
        sort_keys: Ascending sort keys that are unique within a group. Negate a numeric key to sort descending.
        counts: Non-null integer expressions to accumulate, keyed by output column name.
        by: Grouping columns. Any number of groups is supported.
        size: Approximate row count, if known. Avoids a count action.
    """
    group_key = struct(
        *alias_columns({f"g{i}": col(name) for i, name in enumerate(by)} or {"g0": 0})
    )
    key = struct(
        group_key.alias("grp"),
        *alias_columns({f"k{i}": column for i, column in enumerate(sort_keys)}),
    )
    keyed_df = df.withColumn("_key", key)
    boundaries = _sample_range_boundaries(
        keyed_df.select("_key"), df.count() if size is None else size
    )
    sliced_df = _assign_slice_parts(keyed_df, boundaries)
    boundary_totals = []
    if boundaries:
        boundary_totals = _collect_boundary_totals(sliced_df, counts)
        sliced_df = sliced_df.drop("_key").repartitionById(
            len(boundaries) + 1, "_slice"
        )

    window = Window.partitionBy("_slice", *by).orderBy(*sort_keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, count in counts.items():
        running_offsets, total_offsets = _compute_offsets(
            boundary_totals, name, 3 * (len(boundaries) + 1)
        )
        totals[name] = _apply_offsets(
            F.sum(count).over(running_window), running_offsets
        )
        totals[f"{name}_total"] = _apply_offsets(
            F.sum(count).over(full_window), total_offsets
        )
    return sliced_df.drop("_key").withColumns(totals).drop("_slice", "_part")


def slice_count(spark: SparkSession, size: int) -> int:
    """Return the number of range partitions for ``size`` rows, balancing parallelism and partition size."""
    target_slices = min(
        size // MIN_SLICE_ROWS, _SLICES_PER_TASK * get_shuffle_partitions(spark)
    )
    return max(1, target_slices, math.ceil(size / MAX_SLICE_ROWS))


def _sample_range_boundaries(keys: DataFrame, size: int) -> list[dict]:
    """Sample ascending boundary keys that split the rows into slices of similar size."""
    num_slices = slice_count(keys.sparkSession, size)
    if num_slices == 1:
        return []
    sample_df = keys.sample(min(1.0, num_slices * _SAMPLES_PER_SLICE / size), seed=0)
    sorted_keys = json.loads(
        sample_df.agg(to_json(sort_array(collect_list("_key")))).first()[0]
    )
    step = max(1, len(sorted_keys) // num_slices)
    return sorted_keys[step - 1 : -1 : step]


def _assign_slice_parts(keyed_df: DataFrame, boundaries: list[dict]) -> DataFrame:
    """Add ``_slice`` and ``_part``. Each slice has three parts: lower-boundary, interior and upper-boundary groups."""
    sorted_boundaries = sort_array(
        array_literal(boundaries, keyed_df.schema["_key"].dataType.simpleString())
    )
    sliced_df = count_below(
        keyed_df.withColumn("_cuts", sorted_boundaries),
        "_slice",
        "_cuts",
        "_key",
        len(boundaries),
    )
    part_index_sql = "CASE _key.grp WHEN get(_cuts, _slice - 1).grp THEN 0 WHEN get(_cuts, _slice).grp THEN 2 ELSE 1 END"
    return sliced_df.withColumn("_part", expr(f"3 * _slice + {part_index_sql}")).drop(
        "_cuts"
    )


def _collect_boundary_totals(
    df: DataFrame, counts: Mapping[str, Column]
) -> list[list[Row]]:
    """Collect ordered per-part totals for each boundary group. Interior groups never span slices."""
    group_key = when(col("_part") % 3 != 1, col("_key.grp"))
    totals = df.groupBy("_part", group_key.alias("_group")).agg(
        *alias_columns({name: F.sum(n) for name, n in counts.items()})
    )
    parts_by_group: dict[Row, list[Row]] = {}
    for part in sorted(totals.collect(), key=lambda part: part["_part"]):
        if part["_group"] is not None:
            parts_by_group.setdefault(part["_group"], []).append(part)
    return list(parts_by_group.values())


def _compute_offsets(
    boundary_totals: list[list[Row]], name: str, size: int
) -> tuple[list[int], list[int]]:
    """Return per-part offsets: the group's sum of ``name`` over preceding parts and over all other parts."""
    running_offsets = [0] * size
    total_offsets = [0] * size
    for parts in boundary_totals:
        group_total = sum(part[name] for part in parts)
        running_sum = 0
        for part in parts:
            running_offsets[part["_part"]], total_offsets[part["_part"]] = (
                running_sum,
                group_total - part[name],
            )
            running_sum += part[name]
    return running_offsets, total_offsets


def _apply_offsets(local_sum: Column, offsets: list[int]) -> Column:
    return (
        local_sum + array_literal(offsets, "long")[col("_part")]
        if any(offsets)
        else local_sum
    )
