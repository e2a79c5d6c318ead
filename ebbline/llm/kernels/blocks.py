"""Assign row numbers by block, and aggregate keys across blocks using packed messages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from ebbline.llm.kernels.arrays import run_offsets, pack_runs, run_starts
from ebbline.llm.kernels.words import utf8_buffer

# A row number encodes the input partition, the block within that partition, and the offset within that block.
ROW_BITS = 13
_BLOCK_BITS = 20

REQUEST_SCHEMA = "block long, bucket long, keys binary, values binary"
REPLY_SCHEMA = "block long, bucket long, values binary, hits long"


class RowNumberAssigner:
    """Assigns row numbers within a task's partition, starting a new block whenever the current one is full."""

    def __init__(self, block_bytes: int) -> None:
        self._block_bytes, self._filled = block_bytes, 0
        self._next = TaskContext.get().partitionId() << (_BLOCK_BITS + ROW_BITS)

    def take(self, sizes: pa.Array) -> pa.Array:
        """Assign numbers to the next rows, given their sizes in bytes."""
        row_numbers = []
        for size in sizes.fill_null(0).to_pylist():
            if self._filled and self._filled + size > self._block_bytes:
                self._next, self._filled = ((self._next >> ROW_BITS) + 1) << ROW_BITS, 0
            row_numbers.append(self._next)
            self._next, self._filled = self._next + 1, self._filled + size
        return pa.array(row_numbers, pa.int64())


@dataclass(frozen=True)
class BlockAggregator:
    """Aggregates by key across all blocks and sends the results back to each block.

    A block sends each distinct key once, so a hot key costs one entry per block. Replies preserve request order, so
    they need to carry neither positions nor keys. Messages hold fewer keys as the corpus grows, so packing and
    unpacking are vectorized across messages.

    Attributes:
        buckets: The number of hash ranges; each range is aggregated by one task.
        key_type: The key dtype. It only needs to distinguish keys within one bucket.
        value_type: The dtype of the value sent with each key.
        answer_type: The dtype of the result returned for each key.
        answer: Computes all results for a bucket from each entry's group index and value.
    """

    buckets: int
    key_type: type
    value_type: type
    answer_type: type
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def request(
        self,
        block_id: int,
        hashes: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
        state: bytes,
    ) -> pa.Table:
        """Build one message per bucket of the ascending ``hashes``, plus one that passes ``state`` back to the block."""
        buckets = ((hashes >> 32) * np.uint64(self.buckets) >> 32).astype(np.int64)
        starts = run_starts(buckets)
        offsets = np.append(starts, len(buckets))
        return pa.table(
            {
                "block": np.full(len(starts) + 1, block_id),
                "bucket": np.append(-1 - block_id, buckets[starts]),
                "keys": pa.concat_arrays(
                    [pa.array([b""]), pack_runs(keys.astype(self.key_type), offsets)]
                ),
                "values": pa.concat_arrays(
                    [
                        pa.array([state]),
                        pack_runs(values.astype(self.value_type), offsets),
                    ]
                ),
            }
        )

    def replier(self) -> Callable[[pa.Table], pa.Table]:
        """Return a function that aggregates one bucket's requests and builds the replies."""

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            routing_columns = {name: requests[name] for name in ("block", "bucket")}
            if requests["bucket"][0].as_py() < 0:
                return pa.table(
                    {**routing_columns, "values": requests["values"], "hits": [0]}
                )
            keys, offsets = _unpack_messages(requests["keys"], self.key_type)
            values, _ = _unpack_messages(requests["values"], self.value_type)
            results = self.answer(
                np.unique(keys, return_inverse=True)[1], values
            ).astype(self.answer_type)
            hits = np.diff(run_offsets(results != 0)[offsets])
            return pa.table(
                {**routing_columns, "values": pack_runs(results, offsets), "hits": hits}
            )

        return aggregate_bucket

    def read(self, replies: pa.Table) -> tuple[np.ndarray, bytes]:
        """Return a block's results in hash order, along with its pass-through state."""
        messages = replies.sort_by("bucket")["values"]
        return _unpack_messages(messages[1:], self.answer_type)[0], messages[0].as_py()


def _unpack_messages(
    messages: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into a flat array, with the start offset of each message and the end offset of the last."""
    data, offsets = utf8_buffer(messages)
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize
