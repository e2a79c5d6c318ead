"""Numeric expressions that safely handle nulls, NaN and division by zero."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    isnan,
    lit,
    rint,
    try_divide,
    when,
)

from ebbline.functions.columns import quoted

_COARSE_UNITS = 1e4
_FINE_UNITS = 1e6


def is_missing(value: Column) -> Column:
    """Return true for null and NaN."""
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < math.inf


def filled_sql(name: str) -> str:
    """Return SQL that casts a column to double and fills null and NaN with 0."""
    return f"coalesce(nanvl(double({quoted(name)}), 0D), 0D)"


def filled(name: str) -> Column:
    """Cast a column to double and fill null and NaN with 0."""
    return expr(filled_sql(name))


def bin_index(name: str, edges: Iterable[float]) -> Column:
    """Return the right-inclusive bin index by counting edges strictly below the value. Intended for few edges."""
    return expr(
        " + ".join(
            ["0", *[f"int({quoted(name)} > double('{edge!r}'))" for edge in edges]]
        )
    )


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float = 0.0
) -> Column:
    """Divide two columns, returning ``otherwise`` if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(otherwise))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even and scaling back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the rounded ratio of two counts, scaling before dividing so that rounding ties stay exact."""
    scale = 10.0**decimals
    return rint(try_divide(numerator * scale, denominator)) / scale


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability; extreme margins saturate at 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def repair_score(score: Column) -> Column:
    """Map NaN and negative infinity to 0 and positive infinity to 1."""
    return when(is_finite(score), score).otherwise((score == math.inf).cast("double"))


def money_sum(amount: Column) -> Column:
    """Sum monetary amounts deterministically, regardless of row order; return 0 for empty input.

    A plain floating-point sum depends on partitioning, which is enough to break a tie or move a customer
    across a quintile boundary. Each amount is therefore split into integer ten-thousandths and an integer
    remainder at ten decimal places. Integers add exactly in doubles, at a fraction of the cost of decimals and
    with no overflow; totals beyond about 9e11 fall back to ordinary floating-point rounding.
    """
    scaled = amount * _COARSE_UNITS
    coarse = rint(scaled)
    fine = rint((scaled - coarse) * _FINE_UNITS)
    return coalesce(
        (F.sum(coarse) + F.sum(fine) / _FINE_UNITS) / _COARSE_UNITS, lit(0.0)
    )
