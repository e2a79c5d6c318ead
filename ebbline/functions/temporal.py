"""Date arithmetic on ``timestamp_ntz`` columns and calendar months."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    floor,
    lit,
    make_date,
    month,
    pmod,
    unix_micros,
    year,
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal with microsecond precision."""
    return expr(
        f"make_dt_interval({duration.days}, 0, 0, {duration.seconds}.{duration.microseconds:06d})"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + unix_micros(
        timestamp
    ) * interval_literal(timedelta(microseconds=1))


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``; for example, 23:00 to 01:00 is 0."""
    return (end - start).cast("interval day").cast("long")


def month_number(timestamp: Column) -> Column:
    """Return the month index (months since year 0), so that consecutive months are consecutive integers."""
    return year(timestamp) * 12 + month(timestamp) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, lit(12)) + 1, lit(1)
    )


def month_label(month_index: Column) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return date_format(month_start(month_index), "yyyy-MM")
