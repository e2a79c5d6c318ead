"""Utilities for shared storage, reliable checkpoints and small files on any Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ebbline.errors import InvalidInputError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A reader may decode a whole row group at once, which matters when rows hold pages or file chunks.
_ROW_GROUP_BYTES = 16 << 20


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise InvalidInputError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = Path(tempfile.mkdtemp(prefix="ebbline-")).as_uri()
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return join_path(
        get_shared_folder(spark), "ebbline", f"{prefix}-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Create a scratch directory that is deleted on exit, and return an unused path inside it."""
    folder = new_shared_path(spark, "scratch")
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return join_path(folder, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet: more overhead than :func:`materialize`, but much faster to reread at scale."""
    folder = new_scratch_path(rows.sparkSession, "stage")
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Iterate over matching names in a directory in descending order, fetching each lazily from the JVM."""
    fs, path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    matches = fs.globStatus(path) or []
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def iter_empty_file_names(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Iterate over the names of matching zero-byte files, skipping those Spark treats as hidden."""
    fs, path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    empty_files = (
        status
        for status in fs.globStatus(path) or []
        if status.getLen() == 0 and status.isFile()
    )
    return (
        name
        for status in empty_files
        if not (name := status.getPath().getName()).startswith((".", "_"))
    )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small UTF-8 file to a hidden temporary path, then rename it so readers never see a partial write."""
    fs, path = _resolve_hadoop_path(spark, file)
    fs_package = spark._jvm.org.apache.hadoop.fs
    temp_path = fs_package.Path(path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    rename_options[0] = fs_package.Options.Rename.OVERWRITE
    fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, path, rename_options
    )


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, path = _resolve_hadoop_path(spark, file)
    fs.create(path, False).close()


class OwnedFolder:
    """A directory created by this run. Only these directories can be deleted through the library."""

    def __init__(self, rows: DataFrame, folder: str) -> None:
        """Write ``rows`` as Parquet, failing if the directory already exists."""
        rows.write.parquet(folder)
        self._system, self._path = _resolve_hadoop_path(rows.sparkSession, folder)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
