"""Helpers for aliasing, exploding and caching column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    sequence,
    struct,
)

T = TypeVar("T")


def reused(build: Callable[[], T]) -> Callable[[], T]:
    """Cache large static expressions per SparkContext, since building each node requires a JVM call."""
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each expression or literal with its key, for use in ``select`` or ``agg``."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that explodes each input row into the given output rows."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def explode_range(start: Column | int, end: Column | int) -> Column:
    """Return a generator expression that emits one row per integer from ``start`` to ``end``, inclusive."""
    return explode(sequence(lit(start), lit(end)))


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions so that each is evaluated once per row.

    Spark inlines a projected expression into every downstream filter that references it. It does not inline
    through a generator, so a single-row generator acts as an optimization barrier and avoids repeated parsing.
    """
    return explode_rows([columns])


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal that remains a single node in the query plan regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
