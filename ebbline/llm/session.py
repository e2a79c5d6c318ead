"""Prepare the Spark session and a newly loaded DataFrame for processing long texts in Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ebbline.session import spread

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def repartition_texts(df: DataFrame) -> DataFrame:
    """Repartition rows across all cores, and limit the size of the Arrow batches the session sends to Python.

    An executor holds several batch-sized buffers off-heap, and the default batch size is 64 MB. A user-configured
    batch size is not overridden.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return spread(df)
