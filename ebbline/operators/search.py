"""Binary search and interpolation over sorted arrays, using expressions that support Spark code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ebbline.functions.columns import evaluate_once, array_literal, quoted


def count_below(
    df: DataFrame, output_col: str, edges_col: str, value_col: str, max_edges: int
) -> DataFrame:
    """Add the number of elements in the ascending array ``edges_col`` that are strictly less than ``value_col``.

    The binary search is unrolled into one column per step. A loop in a higher-order function would be
    shorter, but Spark evaluates those in interpreted mode, which is many times slower.
    """
    num_steps = max_edges.bit_length()
    step_cols = [f"_found_{step}" for step in range(num_steps + 1)]
    exprs = [f"0 AS {step_cols[0]}"]
    for step in range(num_steps):
        stride = 2 ** (num_steps - step - 1)
        probe = f"get({quoted(edges_col)}, {step_cols[step]} + {stride - 1})"
        exprs.append(
            f"{step_cols[step]} + if({probe} < {quoted(value_col)}, {stride}, 0) AS {step_cols[step + 1]}"
        )
    return (
        df.selectExpr("*", *exprs)
        .select("*", evaluate_once(**{output_col: col(step_cols[-1])}))
        .drop(*step_cols)
    )


def interpolate(
    df: DataFrame, col_name: str, knots: Sequence[float], values: Sequence[float]
) -> DataFrame:
    """Linearly interpolate a column between strictly ascending ``knots``, clamping outside their range."""
    curve = {
        "_knots": array_literal(knots, "double"),
        "_heights": array_literal(values, "double"),
    }
    return interpolate_per_row(df.withColumns(curve), col_name, len(knots))


def interpolate_per_row(df: DataFrame, col_name: str, max_knots: int) -> DataFrame:
    """Like :func:`interpolate`, but use each row's ``_knots`` and ``_heights`` columns, then drop them."""
    indexed = count_below(df, "_right", "_knots", col_name, max_knots)
    left = "greatest(_right - 1, 0)"
    right = "least(_right, size(_knots) - 1)"
    fraction = f"coalesce(try_divide({quoted(col_name)} - _knots[{left}], _knots[{right}] - _knots[{left}]), 0D)"
    interpolated = (
        f"_heights[{left}] + (_heights[{right}] - _heights[{left}]) * {fraction}"
    )
    return indexed.withColumn(col_name, expr(interpolated)).drop(
        "_knots", "_heights", "_right"
    )
