"""Distributed computation of exact quantiles.

Spark's ``percentile`` collects every distinct value in one task. This module instead counts each distinct
value, computes cumulative counts range by range, and collects only the two values around each target position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ebbline.functions.columns import explode_rows, quoted
from ebbline.operators.ordering import running_totals
from ebbline.storage import materialize


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    weight: str | None = None,
) -> dict[str, list[float]]:
    """Return linearly interpolated quantiles for each column, or an empty list for a column with no values.

    Nulls are ignored. ``weight`` names an optional column of frequency weights.
    """
    row_weight = col(weight) if weight else lit(1)
    doubles = {name: col(quoted(name)).cast("double") for name in columns}
    unpivoted = df.select(
        explode_rows(
            {"measure": name, "value": doubles[name], "copies": row_weight}
            for name in columns
        )
    )
    value_counts = (
        unpivoted.dropna(subset="value")
        .groupBy("measure", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    ranked = running_totals(
        materialize(value_counts), [col("value")], {"seen": col("copies")}, ["measure"]
    )

    # A value occupies positions [seen - copies, seen - 1]. Keep it if any is less than 1 from a target position.
    next_index = col("seen")
    max_index = col("seen_total") - 1
    prev_index = next_index - col("copies") - 1
    neighbour_conditions = [
        (prev_index * level.denominator < max_index * level.numerator)
        & (max_index * level.numerator < next_index * level.denominator)
        for level in levels
    ]
    neighbours: dict[str, list[Row]] = {name: [] for name in columns}
    for row in ranked.filter(reduce(or_, neighbour_conditions)).collect():
        neighbours[row.measure].append(row)
    return {
        name: [_interpolate_quantile(rows, level) for level in levels if rows]
        for name, rows in neighbours.items()
    }


def _interpolate_quantile(neighbours: list[Row], level: Fraction) -> float:
    def value_at(index: int) -> float:
        return next(
            row.value for row in neighbours if row.seen - row.copies <= index < row.seen
        )

    position = (neighbours[0].seen_total - 1) * level
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    return low + (high - low) * float(position % 1)
