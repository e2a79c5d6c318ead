"""Split CSV text into records and fields.

A field that starts with a quote may contain commas, line breaks and doubled quotes. Quotes elsewhere and
backslashes are treated literally. The patterns never backtrack, so they run in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

_QUOTED_TEXT = r'(?>[^"]*)(?:""[^"]*)*+'
_FIELD = rf'(?>(?:"{_QUOTED_TEXT}"?)?[^,\r\n]*)'
_RECORD = rf'(?=[ \t]*+[^\r\n])(?:[^"\r\n]+|(?<![^,\r\n])"{_QUOTED_TEXT}"?|")++'


def split_records(text: Column) -> Column:
    """Split CSV text into non-blank records."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first non-blank record without scanning the rest of the text."""
    return regexp_extract(text, _RECORD, 0)


def split_chunks(text: Column, lines_per_chunk: int) -> Column:
    """Split CSV text into chunks of complete records, after every ``lines_per_chunk`` unquoted line feeds."""
    line_pattern = rf'(?:[^"\n]++|(?<![^,\r\n])"{_QUOTED_TEXT}"?|")*+\n?'
    return regexp_extract_all(
        text, lit(rf"(?!\z)(?>{line_pattern}){{1,{lines_per_chunk}}}+"), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    content, suffix = (
        regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted field, so that the next line would not start a new record."""
    return element_at(split_records(concat(text, lit("\nnext"))), -1) != "next"
