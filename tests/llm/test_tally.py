"""Tests for BlockAggregator against reference counts, ranging from one message per block to one per key."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ebbline.llm.kernels.arrays import mix64
from ebbline.llm.kernels.blocks import BlockAggregator


def elsewhere(groups, counts):
    return np.bincount(groups, counts)[groups] - counts


def partition_by_column(table, column):
    return {
        value: table.filter(pc.field(column) == value)
        for value in set(table[column].to_pylist())
    }


@pytest.mark.parametrize("buckets", [1, 7, 8_000_000])
def test_each_block_receives_key_counts_from_other_blocks(buckets):
    rng = np.random.default_rng(buckets)
    aggregator = BlockAggregator(buckets, np.uint64, np.uint16, np.uint32, elsewhere)
    blocks = [mix64(rng.integers(1, 200, size, np.uint64)) for size in (300, 0, 1, 40)]
    totals = Counter(np.concatenate(blocks).tolist())
    block_counts = [np.unique(block, return_counts=True) for block in blocks]
    requests = [
        aggregator.request(block_id, keys, keys, counts, b"m" * block_id)
        for block_id, (keys, counts) in enumerate(block_counts)
    ]
    replies = pa.concat_tables(
        map(
            aggregator.replier(),
            partition_by_column(pa.concat_tables(requests), "bucket").values(),
        )
    )

    for block_id, (keys, counts) in enumerate(block_counts):
        block_replies = partition_by_column(replies, "block")[block_id]
        other_counts, metadata = aggregator.read(block_replies)
        assert other_counts.tolist() == [
            totals[key] - count for key, count in zip(keys.tolist(), counts.tolist())
        ]
        assert (metadata, sum(block_replies["hits"].to_pylist())) == (
            b"m" * block_id,
            np.count_nonzero(other_counts),
        )
