"""Per-block kernels for finding repeated word windows, one window length (level) at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.kernels.arrays import coverage_mask, mix64, run_offsets
from ebbline.llm.kernels.blocks import BlockAggregator
from ebbline.llm.kernels.words import Words, window_hashes

DEDUPLICATED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


@dataclass(frozen=True)
class Block:
    """A block's documents, sorted by row number, and their words."""

    docs: pa.Table
    words: Words

    @classmethod
    def of(cls, docs: pa.Table) -> Block:
        docs = docs.sort_by("row")
        return cls(docs, Words.split(docs["text"]))

    def ids_at(self, starts: np.ndarray) -> np.ndarray:
        """Return the document id at each word position. Null ids become the int64 maximum so they sort last."""
        return (
            self.docs["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[self.words.texts[starts]]
        )


@dataclass(frozen=True)
class RepeatedWindowFinder:
    """Finds the windows of ``length`` words that occur more than once.

    ``short_keys`` allows a few false positives, which the next level filters out, but no false negatives.
    """

    length: int
    buckets: int
    short_keys: bool = False

    @property
    def tally(self) -> BlockAggregator:
        return BlockAggregator(
            self.buckets,
            np.uint32 if self.short_keys else np.uint64,
            np.uint8,
            bool,
            _is_repeated,
        )

    def first_request(self, docs: pa.Table) -> pa.Table:
        """Build the aggregation request for every window in a block."""
        block = Block.of(docs)
        return self._request(block, block.words.room >= self.length)

    def next_request(
        self, previous_level: RepeatedWindowFinder, docs: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Build the aggregation request for windows whose prefix and suffix both matched at ``previous_level``."""
        block = Block.of(docs)
        shift = self.length - previous_level.length
        is_match = np.zeros(len(block.words.hashes) + shift, bool)
        is_match[previous_level.survivors(block, replies)] = True
        return self._request(
            block,
            is_match[:-shift] & is_match[shift:] & (block.words.room >= self.length),
        )

    def survivors(self, block: Block, replies: pa.Table) -> np.ndarray:
        """Return the starting word positions of the windows that matched at this level."""
        results, candidate_bitmap = self.tally.read(replies)
        starts = np.flatnonzero(
            np.unpackbits(np.frombuffer(candidate_bitmap, np.uint8))
        )
        groups = np.unique(
            window_hashes(block.words.hashes, self.length)[starts], return_inverse=True
        )[1]
        return starts[
            results[groups] | self.tally.answer(groups, self._values(block, starts))
        ]

    def _values(self, block: Block, starts: np.ndarray) -> np.ndarray:
        return np.ones(len(starts), np.uint8)

    def _combined(self, groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.minimum(np.bincount(groups, values), 2)

    def _request(self, block: Block, candidate_mask: np.ndarray) -> pa.Table:
        starts = np.flatnonzero(candidate_mask)
        hashes, groups = np.unique(
            window_hashes(block.words.hashes, self.length)[starts], return_inverse=True
        )
        keys = hashes.copy()
        if not self.short_keys:
            # A second hash makes the key independent of the bucket, so their combined width grows with the corpus.
            keys[groups] = window_hashes(mix64(~block.words.hashes), self.length)[
                starts
            ]
        values = self._combined(groups, self._values(block, starts))
        return self.tally.request(
            block.docs["block"][0].as_py(),
            hashes,
            keys,
            values,
            bytes(np.packbits(candidate_mask)),
        )


@dataclass(frozen=True)
class EarlierWindowFinder(RepeatedWindowFinder):
    """Finds the windows of ``length`` words that also occur in a document with a smaller id."""

    @property
    def tally(self) -> BlockAggregator:
        return BlockAggregator(
            self.buckets,
            np.uint64,
            np.int64,
            bool,
            lambda groups, ids: ids > _min_id_per_group(groups, ids)[groups],
        )

    def _values(self, block: Block, starts: np.ndarray) -> np.ndarray:
        return block.ids_at(starts)

    def _combined(self, groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _min_id_per_group(groups, values)


def remove_matched_windows(
    level: RepeatedWindowFinder, docs: pa.Table, replies: pa.Table
) -> pa.Table:
    """Remove from each document the words covered by a window that matched at ``level``."""
    block = Block.of(docs)
    words = block.words
    doc_indices = block.words.texts
    is_removed = coverage_mask(
        level.survivors(block, replies), level.length, len(doc_indices)
    )
    n_removed = np.bincount(doc_indices[is_removed], minlength=len(docs))
    remaining_words = pa.LargeListArray.from_arrays(
        run_offsets(words.counts - n_removed), words.take(np.flatnonzero(~is_removed))
    )

    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = (
        is_removed[1:] & is_removed[:-1] & (doc_indices[1:] == doc_indices[:-1])
    )
    first = np.flatnonzero(is_removed & ~continues_span[:-1])
    last = np.flatnonzero(is_removed & ~continues_span[1:])
    doc_offsets = words.bounds[doc_indices[first]]
    spans = pa.StructArray.from_arrays(
        [first - doc_offsets, last + 1 - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(first, words.bounds), spans
            ),
            "text": pc.binary_join(
                remaining_words, pa.scalar(" ", pa.large_string())
            ).cast(pa.string()),
        }
    )


def find_rows_with_repeats(
    level: RepeatedWindowFinder, docs: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return the rows containing a window that matched at ``level``, with the window length."""
    block = Block.of(docs)
    rows = block.docs["row"].take(
        np.unique(block.words.texts[level.survivors(block, replies)])
    )
    return pa.table({"row": rows, "length": np.full(len(rows), level.length)})


def _is_repeated(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(groups, counts)[groups] > 1


def _min_id_per_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids
