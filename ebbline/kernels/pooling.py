"""Pool adjacent violators algorithm (PAVA) for isotonic regression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pool_partition(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent blocks of a sorted partition until the churn rate is strictly increasing within each group."""
    pending = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        pooled = _pool_blocks(
            batch if pending is None else pa.concat_batches([pending, batch]), by
        )
        last_group_start = np.flatnonzero(_group_starts(pooled, by))[-1]
        yield pooled.slice(0, last_group_start)
        pending = pooled.slice(last_group_start)
    if pending is not None:
        yield pending


def _pool_blocks(blocks: pa.RecordBatch, by: Sequence[str]) -> pa.RecordBatch:
    cases = blocks["cases"].to_numpy()
    churners = blocks["churners"].to_numpy()
    is_group_start, starts = _group_starts(blocks, by), np.arange(blocks.num_rows)
    while True:
        is_increasing = np.diff(churners / cases, prepend=-1.0) > 0
        boundaries = np.flatnonzero(is_increasing | is_group_start[starts])
        if len(boundaries) == len(starts):
            break
        cases, churners, starts = (
            np.add.reduceat(cases, boundaries),
            np.add.reduceat(churners, boundaries),
            starts[boundaries],
        )
    ends = np.append(starts[1:], blocks.num_rows) - 1
    merged = {"x_max": blocks["x_max"].take(ends), "cases": cases, "churners": churners}
    columns = [
        merged[name] if name in merged else blocks[name].take(starts)
        for name in blocks.schema.names
    ]
    return pa.record_batch(columns, schema=blocks.schema)


def _group_starts(blocks: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    is_group_start = np.arange(blocks.num_rows) == 0
    for name in by:
        is_group_start[1:] |= pc.not_equal(
            blocks[name][1:], blocks[name][:-1]
        ).to_numpy(zero_copy_only=False)
    return is_group_start
