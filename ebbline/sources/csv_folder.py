"""Read a folder of CSV files of any size.

Quoted line breaks make a CSV file unsplittable for Spark's built-in reader: a task that starts mid-file cannot
know whether it is inside a quoted field. This module computes the final quote state of each block of lines for both
initial states, then scans these two bits per block to find the blocks that start on a record boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    encode,
    first,
    floor,
    get,
    last,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from ebbline.functions.csv_text import has_unclosed_quote, split_records
from ebbline.sources.csv_files import BLOCK_RECORDS, ENCODING, LARGE_FILE_BYTES
from ebbline.sources.folders import read_folder
from ebbline.storage import stage


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.csv",
    large_bytes: int = LARGE_FILE_BYTES,
    block_lines: int = BLOCK_RECORDS,
) -> DataFrame:
    """Read the matching files as rows of ``file_name`` and ``file_bytes``.

    A large file is never loaded by a single task. It is read in parallel splits and returned as multiple rows
    with the same file name, each a chunk of complete records prefixed with a copy of the header.
    """
    files = read_folder(spark, folder, pattern)
    is_large = col("file_size") > large_bytes
    if files.filter(is_large).isEmpty():
        return files

    lines = spark.read.text(str(folder), lineSep="\n", pathGlobFilter=pattern).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("range_start"),
        decode(col("value").cast("binary"), ENCODING).alias("text"),
    )
    line_position = struct("range_start", monotonically_increasing_id().alias("line"))
    block_keys = [col("range_start"), floor(col("place.line") / block_lines)]
    blocks = stage(
        _concat_texts(
            lines.filter(is_large).withColumn("place", line_position), block_keys
        )
    )

    block_text = concat_ws("\n", "header", "text", "after_last_break")
    assigned_blocks = blocks.join(
        _assign_chunks(blocks), ["file_name", "place"]
    ).withColumn("text", block_text)
    chunks = _concat_texts(assigned_blocks, [col("piece")]).select(
        "file_name", length("text"), encode("text", ENCODING)
    )
    return files.filter(~is_large).union(stage(chunks.toDF(*files.columns)))


def _concat_texts(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Group by file and ``keys``, and concatenate ``text`` with newlines in ``place`` order."""
    sorted_texts = sort_array(collect_list(struct("place", "text")))
    aggs = [
        F.min("place").alias("place"),
        array_join(sorted_texts["text"], "\n").alias("text"),
    ]
    return (
        df.groupBy("file_name", "file_size", *keys)
        .agg(*aggs)
        .select("file_name", "file_size", "place", "text")
    )


def _assign_chunks(blocks: DataFrame) -> DataFrame:
    """Return each block's chunk number (``piece``), the ``header`` if it starts a later chunk, and any trailing newline."""
    text = col("text")
    if_plain = col("if_plain")
    if_quoted = col("if_quoted")
    summaries = blocks.withColumns(
        {
            "size": length(text) + 1,
            "if_plain": has_unclosed_quote(text).cast("int"),
            "if_quoted": has_unclosed_quote(concat(lit('"\n'), text)).cast("int"),
            "first_record": when(
                col("place.range_start") == 0, get(split_records(text), 0)
            ),
        }
    )
    file_window = Window.partitionBy("file_name").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    # A block either resets the quote state to a known value, preserves the incoming state, or flips it.
    flip_count = count_if(if_plain > if_quoted).over(preceding_window)
    last_reset = last(
        when(if_plain == if_quoted, if_plain + col("flips")), ignorenulls=True
    ).over(preceding_window)
    starts_record = (coalesce(last_reset, lit(0)) + col("flips")) % 2 == 0
    return (
        summaries.withColumn("flips", flip_count)
        .withColumn("starts_record", starts_record)
        .select(
            "file_name",
            "place",
            count_if("starts_record").over(file_window).alias("piece"),
            when(
                col("starts_record"),
                first("first_record", ignorenulls=True).over(preceding_window),
            ).alias("header"),
            when(F.sum("size").over(file_window) == col("file_size"), "").alias(
                "after_last_break"
            ),
        )
    )
