"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbline.queries import (
    backtests,
    customers,
    evaluation,
    explanations,
    orders,
    profiles,
    risk,
    runs,
    scoring,
    streams,
    training,
)

_MODULES = (
    runs,
    orders,
    customers,
    profiles,
    training,
    evaluation,
    explanations,
    scoring,
    risk,
    backtests,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
