"""Strictly parse JSON of any size, one nesting level at a time. Nested values remain strings.

Start with :func:`parse_json_value`. For duplicate object keys, the last value is used. The parser's only
hard limit is a nesting depth of 1,000, beyond which the input is treated as invalid.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    transform,
    when,
)

from ebbline.functions.columns import quoted

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
# In valid JSON, a quote that is followed by an opening bracket cannot be the end of a string.
_QUOTE_BEFORE_BRACKET = r'"(?=[{\[]|\\u00[57][bB])'


def parse_json_value(text: Column) -> Column:
    """Parse text containing exactly one valid JSON value; return null otherwise.

    The parser returns strings without their quotes. Strings that start with a bracket are prefixed with a space
    so that they cannot be mistaken for an array or an object.
    """
    escaped = regexp_replace(text, _QUOTE_BEFORE_BRACKET, '" ')
    # The parser ignores trailing content, so append the MD5 digest as a sentinel. Text cannot contain its own
    # digest, so the sentinel is the second element only if the input is exactly one value.
    wrapped = concat(lit("["), escaped, lit(',"'), md5(text), lit('"]'))
    parsed = array(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS))
    return transform(
        parsed, lambda items: when(get(items, 1) == md5(text), get(items, 0))
    )[0]


def list_items(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return from_json(
        when(value.startswith("["), value), "array<string>", _STRICT_JSON_OPTIONS
    )


def object_fields(value: Column, field_names: Iterable[str]) -> Column:
    """Return the given fields (case-sensitive) of a JSON object as a struct, or null for any other value."""
    schema = ", ".join(f"{quoted(name)} string" for name in field_names)
    return from_json(when(value.startswith("{"), value), schema, _STRICT_JSON_OPTIONS)
