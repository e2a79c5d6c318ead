"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from ebbline.llm.kernels.arrays import make_chunked


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the sanitized ``text`` column as an Arrow UDF, in chunks of a few megabytes."""
    text_udf = arrow_udf(make_chunked(func), from_arrow_type(return_type))
    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on its result.
    return text_udf.asNondeterministic()(sanitize_text())
