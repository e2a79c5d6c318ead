"""Load drop folders as DataFrames of ``file_name`` and ``file_bytes``, the input format of the file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from ebbline.session import create_local_dataframe
from ebbline.storage import iter_empty_file_names

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return one row per file whose name matches ``pattern``. File contents are read on the executors."""
    binary_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(folder))
    )
    non_empty_files = _as_file_table(binary_files)
    # Spark's scan skips zero-byte files, but they still have to be accounted for.
    empty_files = [
        (name, 0, b"") for name in iter_empty_file_names(spark, folder, pattern)
    ]
    return non_empty_files.union(
        create_local_dataframe(spark, empty_files, non_empty_files.schema)
    )


def watch_folder(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a streaming DataFrame with one row per incoming file whose name matches ``pattern``."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE)
    return _as_file_table(
        reader.options(pathGlobFilter=pattern, maxFilesPerTrigger=files_per_batch).load(
            str(folder)
        )
    )


def _as_file_table(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("file_size"),
        col("content").alias("file_bytes"),
    )
