"""Strict parsers for numbers, ids and timestamps in string columns. Invalid input becomes null.

Spark's casts are too permissive for order feeds (``1d``, ``NaN``, a bare year) and are slow to reject invalid
values, so each parser validates the format with a regex before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring_index,
    trim,
    try_to_timestamp,
    when,
)

from ebbline.functions.numeric import is_finite
from ebbline.functions.temporal import to_utc_ntz

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = _YEAR + r"-\d\d-\d\d"
_ISO_CLOCK = r"\d\d:\d\d:\d\d"

_NUMBER = rf"^{_MANTISSA}(?:[eE][+-]?\d++)?\z"
_PLAIN_ID = r"^[+-]?\d{1,18}(?:\.0*+)?\z"
_DECIMAL_ID = rf"^{_MANTISSA}(?:[eE][+-]?\d{{1,3}})?\z"
_ISO_TIME = rf"^{_ISO_DATE} {_ISO_CLOCK}\z"
_MONTH_FIRST_TIME = rf"^(\d\d?)/(\d\d?)/({_YEAR}) (\d\d?:\d\d)\z"
_INSTANT = rf"^{_ISO_DATE}[T ]{_ISO_CLOCK}(?:\.\d++)?"


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    text = trim(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER), when(is_finite(number), number))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer, also accepting forms such as ``417.0`` and ``4.17e2``."""
    text = trim(text)
    decimal_value = text.try_cast("decimal(38, 19)")
    return when(
        text.rlike(_PLAIN_ID), substring_index(text, ".", 1).try_cast("long")
    ).when(
        text.rlike(_DECIMAL_ID),
        when(decimal_value % 1 == 0, decimal_value.try_cast("long")),
    )


def parse_time(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy H:mm`` or one of ``extra_formats`` as ``timestamp_ntz``."""
    text = trim(text)
    normalized = when(text.rlike(_ISO_TIME), text).when(
        text.rlike(_MONTH_FIRST_TIME),
        regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4"),
    )
    utc_text = concat(text, lit(" Z"))
    fallbacks = [
        to_utc_ntz(try_to_timestamp(utc_text, lit(f"{pattern} X")))
        for pattern in extra_formats
    ]
    return coalesce(normalized.try_cast("timestamp_ntz"), *fallbacks)


def parse_instant(text: Column) -> Column:
    """Parse ISO 8601 with optional fractional seconds and offset (default UTC) as a UTC ``timestamp_ntz``."""
    text = trim(text)
    return when(text.rlike(_INSTANT + r"Z?\z"), text.try_cast("timestamp_ntz")).when(
        text.rlike(_INSTANT + r"[+-]\d\d:\d\d\z"),
        to_utc_ntz(text.try_cast("timestamp")),
    )
