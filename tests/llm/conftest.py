"""Fixtures that make small inputs exercise the code paths used for large tables."""

import pytest

from ebbline.llm import blocks, joins
from ebbline.llm.kernels import arrays


@pytest.fixture
def tiny_blocks(monkeypatch, configure):
    """Shrink block, chunk and Arrow batch sizes, and treat keys with three or more rows as hot keys."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 500)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
