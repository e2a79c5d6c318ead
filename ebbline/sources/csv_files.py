"""Parse ISO-8859-1 order CSV files, using each file's own header.

Spark's CSV reader applies one header to all files, so it would misalign columns in a drop folder with mixed schemas.
This module splits each file into records and fields with SQL expressions instead, so no data leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    decode,
    get,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    transform,
    try_element_at,
    when,
)

from ebbline.functions.columns import (
    evaluate_once,
    array_literal,
    alias_columns,
    reused,
)
from ebbline.functions.csv_text import (
    first_record,
    split_fields,
    split_chunks,
    split_records,
    unquote,
)
from ebbline.session import get_shuffle_partitions, spread
from ebbline.sources.order_fields import HEADER_ALIASES, ORDER_FIELDS, cast_order_fields

ENCODING = "ISO-8859-1"
LARGE_FILE_BYTES = 16 << 20
BLOCK_RECORDS = 10_000


def read_order_files(files: DataFrame) -> DataFrame:
    """Parse the files in ``file_name`` and ``file_bytes`` into one typed row per record, without dropping any.

    Every byte is read once. The task that reads a large file only splits it into chunks, which are then parsed in
    parallel to avoid a straggler. If ``file_size`` is available to identify small files up front, their chunks
    are parsed in place; otherwise they are repartitioned too. Also supports streaming DataFrames.
    """
    if "file_size" in files.columns:
        is_large = col("file_size") > LARGE_FILE_BYTES
        small_file_chunks = _split_into_chunks(
            spread(files.filter(~is_large), "file_name")
        )
        chunks = small_file_chunks.union(
            _repartition_chunks(_split_into_chunks(files.filter(is_large)))
        )
    else:
        chunks = _repartition_chunks(_split_into_chunks(files))
    records = chunks.select(
        "*", posexplode(split_records(col("piece"))).alias("record_no", "record")
    )
    data_records = records.filter((col("piece_no") > 0) | (col("record_no") > 0))
    tokenized = data_records.select(
        "file_name", "positions", evaluate_once(fields=split_fields(col("record")))
    )
    return cast_order_fields(tokenized.select("file_name", *_raw_field_columns()))


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into chunks at record boundaries and add its field positions. The first chunk has the header."""
    text = col("text")
    trimmed_text = regexp_replace(
        decode("file_bytes", ENCODING), r"\A[ \t\r\n]*[\r\n]", ""
    )
    chunks = when(
        octet_length(text) > LARGE_FILE_BYTES, split_chunks(text, BLOCK_RECORDS)
    ).otherwise(array(text))
    return (
        files.select("file_name", evaluate_once(text=trimmed_text))
        .select("file_name", evaluate_once(header=first_record(text), pieces=chunks))
        .select("file_name", "pieces", evaluate_once(positions=_field_positions()))
        .select(
            "file_name", "positions", posexplode("pieces").alias("piece_no", "piece")
        )
    )


def _repartition_chunks(pieces: DataFrame) -> DataFrame:
    return pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "file_name", "piece_no"
    )


@reused
def _field_positions() -> Column:
    """Return the zero-based index of the first header column matching each order field's aliases, or -1 if absent."""
    alias_map = map_from_arrays(
        array_literal(HEADER_ALIASES, "string"),
        array_literal(HEADER_ALIASES.values(), "string"),
    )
    header_names = transform(
        split_fields(col("header")),
        lambda name: try_element_at(alias_map, unquote(name)),
    )
    order_fields = array_literal(ORDER_FIELDS, "string")
    return transform(
        order_fields, lambda name: array_position(header_names, name).cast("int") - 1
    )


@reused
def _raw_field_columns() -> list[Column]:
    positions = {
        name: col("positions")[index] for index, name in enumerate(ORDER_FIELDS)
    }
    raw_values = {
        name: nullif(unquote(get("fields", position)), lit(""))
        for name, position in positions.items()
    }
    return alias_columns({"has_amount": positions["sales_amount"] >= 0, **raw_values})
