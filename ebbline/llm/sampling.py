"""Deterministic, bounded sampling for model training, independent of row order and partitioning."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def bottom_k_sample(df: DataFrame, k: int) -> pa.Table:
    """Collect the ``k`` rows with the smallest ``lot``, a 64-bit hash unique to each row. Scans the input twice.

    Rows whose hash is far above the expected cutoff are filtered out first, so that the input to the final task
    does not grow with the number of partitions.
    """
    max_hash = min(2**64 * (2 * k + 100) // max(df.count(), 1), 2**64 - 1) - 2**63
    return df.filter(col("lot") <= max_hash).orderBy("lot").limit(k).toArrow()
