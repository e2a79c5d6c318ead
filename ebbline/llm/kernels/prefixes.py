"""Prefix filtering for set similarity joins: sort shingles by frequency, build prefixes and prune candidate pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.kernels.arrays import (
    distinct,
    run_offsets,
    run_ids,
    ranges,
    run_starts,
)
from ebbline.llm.kernels.blocks import BlockAggregator
from ebbline.llm.kernels.words import Words, window_hashes

SHINGLE_SET_SCHEMA = "block long, row long, doc_id long, size long, shared array<long>"
# Each suffix has a bitmap of four 64-bit words, holding the parity of its shingle count in each of 256 hash buckets.
SUFFIX_COLUMNS = ("suffix_0", "suffix_1", "suffix_2", "suffix_3")
ENTRY_SCHEMA = (
    "shingle long, row long, size long, position long, indexed boolean"
    + "".join(f", {n} long" for n in SUFFIX_COLUMNS)
)
CANDIDATE_SCHEMA = "left long, right long, more boolean"

_SHINGLE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class PrefixFilter:
    """The stages of a Jaccard similarity join at ``threshold`` over shingles of ``shingle_words`` words."""

    shingle_words: int
    threshold: Fraction
    buckets: int

    @property
    def tally(self) -> BlockAggregator:
        """The aggregator for shingle document frequencies.

        Shingles whose truncated keys collide share a count, which causes no false negatives.
        """
        return BlockAggregator(
            self.buckets, np.uint32, np.uint16, np.uint32, _group_totals
        )

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that two sets of these sizes must share to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-self.threshold.numerator * size // self.threshold.denominator)

    def count_shingles(self, docs: pa.Table) -> pa.Table:
        """Build a block's request for the document frequency of each of its shingles."""
        hashes, _, shingle_idx = self._sets(docs)
        return self.tally.request(
            docs["block"][0].as_py(), hashes, hashes, np.bincount(shingle_idx), b""
        )

    def order_sets(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each document's set size and the shingles it shares with others, in ascending frequency order.

        The list is null if every prefix shingle is unique to the document, since it then cannot match any other.
        """
        hashes, doc_idx, shingle_idx = self._sets(docs)
        frequency = self.tally.read(responses)[0][shingle_idx]
        size = np.bincount(doc_idx, minlength=len(docs))
        shared_counts = np.bincount(doc_idx[frequency > 1], minlength=len(docs))
        can_match = (size > 0) & (shared_counts >= self.least_partner(size))
        shared_idx = np.flatnonzero(can_match[doc_idx] & (frequency > 1))
        shared_idx = shared_idx[
            np.lexsort((frequency[shared_idx], doc_idx[shared_idx]))
        ]
        offsets = run_offsets(shared_counts * can_match)
        shingles = hashes[shingle_idx[shared_idx]].view(np.int64)
        shared = pa.ListArray.from_arrays(offsets, shingles, mask=pa.array(~can_match))
        return pa.table(
            {
                **{name: docs[name] for name in ("block", "row", "doc_id")},
                "size": size,
                "shared": shared,
            }
        )

    def prefix_entries(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one entry per shared shingle in a set's prefix, with the bitmap of the suffix that starts there.

        An entry is ``indexed`` if it is in the shorter indexing prefix, which suffices for the smaller set of a pair.
        """
        for batch in batches:
            boundaries = [
                *run_starts(np.cumsum(batch["size"].to_numpy()) // _SHINGLE_BATCH_SIZE),
                len(batch),
            ]
            yield from (
                self._entries(batch[start:stop])
                for start, stop in zip(boundaries, boundaries[1:])
            )

    def candidates(
        self, max_candidates: float, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pair each entry with the first ``max_candidates`` from other groups in its tile that pass all filters.

        Input must be sorted by tile, then with indexed entries first, then with the ``major`` group last. If an
        entry exceeds the limit, one extra pair is emitted with the ``more`` flag set.
        """
        for batch, tile_starts in _align_batches_to_tiles(batches):
            entries = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            tile_sizes = np.diff(tile_starts, append=len(batch))
            tile_offsets = np.repeat(tile_starts, tile_sizes)
            indexed_counts = np.repeat(
                np.add.reduceat(entries["indexed"], tile_starts, dtype=int), tile_sizes
            )
            non_major_counts = np.repeat(
                np.add.reduceat(
                    entries["indexed"] & ~entries["major"], tile_starts, dtype=int
                ),
                tile_sizes,
            )
            scan_limits = np.minimum(
                ranges(0, tile_sizes),
                np.where(entries["major"], non_major_counts, indexed_counts),
            )
            candidate_counts = np.zeros(len(batch), int)
            active_idx = np.flatnonzero(scan_limits)
            step = 0
            while len(active_idx):
                probe_idx, candidate_idx = self._passing(
                    entries, active_idx, tile_offsets[active_idx] + step
                )
                if len(probe_idx):
                    candidate_counts[probe_idx] += 1
                    left, right = np.sort(
                        [entries["row"][probe_idx], entries["row"][candidate_idx]],
                        axis=0,
                    )
                    yield pa.record_batch(
                        {
                            "left": left,
                            "right": right,
                            "more": candidate_counts[probe_idx] > max_candidates,
                        }
                    )
                step += 1
                active_idx = active_idx[
                    (scan_limits[active_idx] > step)
                    & (candidate_counts[active_idx] <= max_candidates)
                ]

    def _passing(
        self, entries: dict, probe_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry pairs that can meet the threshold, assuming this is their first shared shingle."""
        size = entries["size"][probe_idx]
        other_size = entries["size"][candidate_idx]
        suffix_len = size - entries["position"][probe_idx]
        other_suffix_len = other_size - entries["position"][candidate_idx]
        min_overlap = self.least_overlap(size, other_size)
        length_mask = np.minimum(size, other_size) >= self.least_partner(
            np.maximum(size, other_size)
        )
        position_mask = np.minimum(suffix_len, other_suffix_len) >= min_overlap
        valid_idx = np.flatnonzero(
            length_mask
            & position_mask
            & (entries["group"][probe_idx] != entries["group"][candidate_idx])
        )
        probe_idx, candidate_idx, max_distance = (
            probe_idx[valid_idx],
            candidate_idx[valid_idx],
            (suffix_len + other_suffix_len - 2 * min_overlap)[valid_idx],
        )
        # Each differing parity bit implies at least one shingle that is in only one of the two suffixes.
        hamming_distance = sum(
            np.bitwise_count(
                (entries[n][probe_idx] ^ entries[n][candidate_idx]).view(np.uint64)
            ).astype(int)
            for n in SUFFIX_COLUMNS
        )
        suffix_mask = hamming_distance <= max_distance
        return probe_idx[suffix_mask], candidate_idx[suffix_mask]

    def _sets(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's sorted distinct shingle hashes and its sorted (document index, shingle index) pairs."""
        words = Words.split(pc.ascii_lower(docs["text"]))
        starts = np.flatnonzero(words.room >= self.shingle_words)
        doc_idx = [words.texts[starts]]
        shingles = [window_hashes(words.hashes, self.shingle_words)[starts]]
        for length in range(1, self.shingle_words):
            short_doc_idx = np.flatnonzero(words.counts == length)
            positions = ranges(words.bounds[short_doc_idx], words.counts[short_doc_idx])
            doc_idx.append(short_doc_idx)
            shingles.append(window_hashes(words.hashes[positions], length)[::length])
        hashes, shingle_idx = np.unique(np.concatenate(shingles), return_inverse=True)
        pairs = distinct(np.concatenate(doc_idx) << 32 | shingle_idx)
        return hashes, pairs >> 32, pairs & 0xFFFFFFFF

    def _entries(self, sets: pa.RecordBatch) -> pa.RecordBatch:
        size = sets["size"].to_numpy()
        shared_counts = pc.list_value_length(sets["shared"]).to_numpy()
        shingles = sets["shared"].flatten().to_numpy()
        offsets = run_offsets(shared_counts)
        prefix_counts = shared_counts - self.least_partner(size) + 1
        set_idx = run_ids(prefix_counts)
        shingle_idx = ranges(offsets[:-1], prefix_counts)
        size, end = size[set_idx], offsets[1:][set_idx]
        entries = {
            "shingle": shingles[shingle_idx],
            "row": sets["row"].to_numpy()[set_idx],
            "size": size,
        }
        entries |= {
            "position": size - (end - shingle_idx),
            "indexed": end - shingle_idx >= self.least_overlap(size, size),
        }
        for word_idx, name in enumerate(SUFFIX_COLUMNS):
            bits = (shingles >> 6 & 3 == word_idx).astype(np.int64) << (shingles & 63)
            parity = np.append(0, np.bitwise_xor.accumulate(bits))
            entries[name] = parity[end] ^ parity[shingle_idx]
        return pa.record_batch(entries)


def _group_totals(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.bincount(groups, counts), np.iinfo(np.uint32).max)[groups]


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the input so that no tile spans two batches, yielding each batch with its tile start offsets."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        tile_starts = run_starts(batch["shingle"].to_numpy(), batch["tile"].to_numpy())
        if tile_starts[-1]:
            yield batch[: tile_starts[-1]], tile_starts[:-1]
        pending = batch[tile_starts[-1] :]
    if pending is not None:
        yield pending, np.zeros(1, int)
