"""Match document windows against benchmark items using SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.kernels.arrays import (
    distinct,
    mix64,
    run_offsets,
    run_ids,
    ranges,
    run_starts,
)
from ebbline.llm.kernels.quotes import QuoteMatcher, min_intact_shingles
from ebbline.llm.kernels.words import Words, window_hashes

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)
BLOOM_CHUNK_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "bits": pa.binary(),
        "shortest": pa.int64(),
        "lightest": pa.int64(),
    }
)
# A fingerprint is indexed by each of its eight bytes.
FINGERPRINT_BLOCKS = 8

_LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_WINDOW_BATCH_SIZE = 1024
_VERIFY_BATCH_SHINGLES = 1 << 16
# The Bloom prefilter quantizes the threshold to this many steps, rounding down, so it can use integer sums.
_THRESHOLD_STEPS = 256
_BLOOM_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes and weight prefix sums for a batch of texts. Text ``i`` starts at ``bounds[i]``.

    Its word hashes (``words``) and word weights start at ``word_bounds[i]``.
    """

    hashes: np.ndarray
    weight_before: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    word_weights: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Shingles:
        """Build shingles of lowercase alphanumeric words, weighted by the total byte length of their words."""
        words = Words.split(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
            ),
            _LETTER_OR_DIGIT,
        )
        starts = np.flatnonzero(words.room >= shingle_words)
        byte_offsets = run_offsets(words.lengths)
        weights = byte_offsets[starts + shingle_words] - byte_offsets[starts]
        hashes = window_hashes(words.hashes, shingle_words)[starts]
        bounds = np.searchsorted(starts, words.bounds)
        return cls(
            hashes,
            run_offsets(weights),
            bounds,
            words.hashes,
            words.lengths.astype(np.int32),
            words.bounds,
        )

    def weight(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the total weight of each window."""
        return self.weight_before[starts + length] - self.weight_before[starts]

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute each window's SimHash from prefix sums of the weighted bits. ``starts`` must be ascending."""
        strides = np.minimum(np.diff(starts, append=starts[-1] + length), length)
        shingle_idx = ranges(starts, strides)
        offsets = run_offsets(strides)[:-1]
        bits = np.unpackbits(self.hashes[shingle_idx].view(np.uint8)).reshape(-1, 64)
        bit_sums = np.zeros((len(shingle_idx) + 1, 64), np.int64)
        np.cumsum(bits * self.weight(shingle_idx, 1)[:, None], axis=0, out=bit_sums[1:])
        majority = (
            2 * (bit_sums[offsets + length] - bit_sums[offsets])
            > self.weight(starts, length)[:, None]
        )
        return np.packbits(majority).view(np.uint64)

    def similarities(
        self,
        starts: np.ndarray,
        length: int,
        other: Shingles,
        other_starts: np.ndarray,
        other_length: int,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of shingle multisets for paired windows of ``self`` and ``other``."""
        self_idx = starts[:, None] + np.arange(length)
        other_idx = other_starts[:, None] + np.arange(other_length)
        hashes = np.hstack([self.hashes[self_idx], other.hashes[other_idx]])
        signed_weights = np.hstack(
            [self.weight(self_idx, 1), -other.weight(other_idx, 1)]
        )
        pair_idx = np.repeat(np.arange(len(starts)), length + other_length)
        order = np.argsort(hashes).ravel()
        runs = run_starts(pair_idx, hashes[pair_idx, order])
        l1_distance = np.bincount(
            pair_idx[runs],
            np.abs(np.add.reduceat(signed_weights[pair_idx, order], runs)),
        )
        total_weight = np.abs(signed_weights).sum(axis=1)
        return (total_weight - l1_distance) / (total_weight + l1_distance)

    def without_repeats(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Deduplicate each text's windows by shingle multiset, keeping the first. ``starts`` must be ascending."""
        text_ids = np.searchsorted(self.bounds, starts, "right").astype(np.uint64)
        multiset_hashes = (
            self._hashes_before[starts + length] - self._hashes_before[starts]
        )
        return starts[
            np.sort(np.unique(multiset_hashes + mix64(text_ids), return_index=True)[1])
        ]

    @cached_property
    def _hashes_before(self) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(self.hashes))


@dataclass(frozen=True)
class HammingIndex:
    """Finds all fingerprints within a Hamming radius using multi-index hashing (Norouzi et al., 2012).

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // FINGERPRINT_BLOCKS`` bits in
    at least one block, so probing each block's neighbours within that distance gives no false negatives.
    """

    prints: np.ndarray
    radius: int
    members: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> HammingIndex:
        keys = _block_keys(fingerprints).ravel()
        order = np.argsort(keys)
        return cls(fingerprints, radius, order // FINGERPRINT_BLOCKS, keys[order])

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= self.radius // FINGERPRINT_BLOCKS
        )
        pairs = []
        for block in _block_keys(queries).T:
            probes = (block[:, None] ^ flip_masks).ravel()
            starts = np.searchsorted(self.keys, probes)
            counts = np.searchsorted(self.keys, probes, "right") - starts
            query_idx = np.repeat(np.arange(len(probes)) // len(flip_masks), counts)
            member_idx = self.members[ranges(starts, counts)]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self.prints[member_idx])
                <= self.radius
            )
            pairs.append(
                query_idx[within_radius] * len(self.prints) + member_idx[within_radius]
            )
        return np.divmod(distinct(np.concatenate(pairs)), len(self.prints))


class Matcher:
    """Finds the best window meeting the threshold for each text and benchmark item, falling back to a quote match."""

    def __init__(
        self, items: pa.Table, shingle_words: int, threshold: float, radius: int
    ) -> None:
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._ids = items["item_id"].to_pylist()
        self._items = Shingles.of(items["text"], shingle_words)
        self._vocabulary, self._quotes = distinct(self._items.hashes), QuoteMatcher(
            self._items, shingle_words, threshold
        )
        starts = self._items.bounds[:-1]
        lengths = np.diff(self._items.bounds)
        self._by_length = {}
        for length in distinct(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            fingerprints = np.concatenate(
                [
                    self._items.fingerprints(batch, length)
                    for batch in _parts(starts[item_indices])
                ]
            )
            min_weight = self._items.weight(starts[item_indices], length).min()
            self._by_length[length] = (
                item_indices,
                min_weight,
                HammingIndex.of(fingerprints, radius),
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        docs = Shingles.of(texts, self._shingle_words)
        in_vocab = pc.is_in(docs.hashes, pa.array(self._vocabulary)).to_numpy(
            zero_copy_only=False
        )
        best_matches: list[dict] = [{} for _ in texts]
        for start, length, item_idx, similarity in self._verified(docs, in_vocab):
            text_idx = np.searchsorted(docs.bounds, start, "right") - 1
            if similarity > best_matches[text_idx].get(item_idx, (0,))[-1]:
                offset = start - int(docs.bounds[text_idx])
                best_matches[text_idx][item_idx] = (
                    self._ids[item_idx],
                    offset,
                    offset + length + self._shingle_words - 1,
                    similarity,
                )
        for (text_idx, item_idx), quote in self._quotes(docs, in_vocab).items():
            best_matches[text_idx].setdefault(item_idx, (self._ids[item_idx], *quote))
        return pa.array(
            [list(matches.values()) for matches in best_matches], MATCHES_TYPE
        )

    def _verified(
        self, docs: Shingles, in_vocab: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (start, length, item index, similarity) for each candidate that meets the threshold."""
        for starts, length, item_indices, item_length in self._candidates(
            docs, in_vocab
        ):
            for batch in _parts(
                np.arange(len(starts)), 1 + _VERIFY_BATCH_SHINGLES // item_length
            ):
                item_starts = self._items.bounds[item_indices[batch]]
                similarities = docs.similarities(
                    starts[batch], length, self._items, item_starts, item_length
                )
                is_match = similarities >= self._threshold
                for pair_idx, similarity in zip(
                    batch[is_match], similarities[is_match].tolist()
                ):
                    yield int(starts[pair_idx]), length, int(
                        item_indices[pair_idx]
                    ), similarity

    def _candidates(
        self, docs: Shingles, in_vocab: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray, int]]:
        """Yield (window starts, window length, item indices, item length) for pairs within the Hamming radius.

        A window has the same length as the item, or covers the whole text if the text is shorter.
        A window is pruned before fingerprinting if its shingles in the benchmark vocabulary carry too little weight
        to meet the threshold, or if an earlier window of its text has the same shingles. Neither affects the results.
        """
        cum_hit_weights = run_offsets(np.diff(docs.weight_before) * in_vocab)
        text_hit_weights = np.diff(cum_hit_weights[docs.bounds])
        sizes = np.diff(docs.bounds)
        whole_texts = np.flatnonzero(
            (sizes > 0) & (sizes < max(self._by_length, default=0))
        )
        whole_texts = whole_texts[
            text_hit_weights[whole_texts]
            / docs.weight(docs.bounds[whole_texts], sizes[whole_texts])
            >= self._threshold
        ]
        for length, (item_indices, min_weight, index) in self._by_length.items():
            eligible = text_hit_weights / min_weight >= self._threshold
            long_texts, short_texts = (
                np.flatnonzero((sizes >= length) & eligible),
                whole_texts[(sizes[whole_texts] < length) & eligible[whole_texts]],
            )
            starts = ranges(docs.bounds[long_texts], sizes[long_texts] - length + 1)
            hit_ratio = (
                cum_hit_weights[starts + length] - cum_hit_weights[starts]
            ) / docs.weight(starts, length)
            starts_by_size = {
                size: docs.bounds[short_texts[sizes[short_texts] == size]]
                for size in distinct(sizes[short_texts]).tolist()
            }
            starts_by_size[length] = docs.without_repeats(
                starts[hit_ratio >= self._threshold], length
            )
            for size, starts in starts_by_size.items():
                for batch in _parts(starts):
                    window_idx, member_idx = index.near(docs.fingerprints(batch, size))
                    yield batch[window_idx], size, item_indices[member_idx], length


class BloomPrefilter:
    """Filters out texts that cannot match any item, using a Bloom filter of ``size`` bytes over the item shingles.

    A match requires a window, at least as long as the shortest item, in which item shingles either make up at least
    ``threshold`` of the weight or meet the minimum count for a quote. A shorter text is treated as a single window.
    A more saturated filter produces more false positives, but never false negatives.
    """

    def __init__(self, size: int, shingle_words: int, threshold: float) -> None:
        self._bits = np.zeros(size, np.uint8)
        self._shortest = np.iinfo(np.int32).max
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._lightest = np.iinfo(np.int64).max

    def add(self, items: pa.Array) -> None:
        """Add the shingles of the given item texts to the filter."""
        shingles = Shingles.of(items, self._shingle_words)
        lengths = np.diff(shingles.bounds)
        self._shortest = int(lengths[lengths > 0].min(initial=self._shortest))
        weights = shingles.weight(shingles.bounds[:-1], lengths)
        self._lightest = int(weights[lengths > 0].min(initial=self._lightest))
        np.bitwise_or.at(self._bits, *self._probes(shingles.hashes))

    def pieces(self) -> pa.RecordBatch:
        """Serialize the filter in chunks so that filters of the same size can be merged by parallel tasks."""
        offsets = range(0, len(self._bits), _BLOOM_CHUNK_BYTES)
        rows = [
            (
                offset,
                self._bits[offset : offset + _BLOOM_CHUNK_BYTES].tobytes(),
                self._shortest,
                self._lightest,
            )
            for offset in offsets
        ]
        return pa.record_batch(list(map(list, zip(*rows))), BLOOM_CHUNK_SCHEMA)

    def add_pieces(self, pieces: pa.Table) -> None:
        """Merge chunks from other filters of the same size into this filter."""
        for chunk in pieces.to_pylist():
            self._bits[
                chunk["offset"] : chunk["offset"] + _BLOOM_CHUNK_BYTES
            ] |= np.frombuffer(chunk["bits"], np.uint8)
            self._shortest = min(self._shortest, chunk["shortest"])
            self._lightest = min(self._lightest, chunk["lightest"])

    def known_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle hashes that pass the Bloom filter. May include false positives."""
        docs = Shingles.of(texts, self._shingle_words)
        hits = self._known(docs.hashes)
        return pa.ListArray.from_arrays(
            run_offsets(hits)[docs.bounds], docs.hashes[hits].view(np.int64)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        docs = Shingles.of(texts, self._shingle_words)
        hits = self._known(docs.hashes)
        scores = hits * _THRESHOLD_STEPS - int(self._threshold * _THRESHOLD_STEPS)
        weights = np.diff(docs.weight_before)
        is_short = np.diff(docs.bounds) < self._shortest
        min_union = np.maximum(np.diff(docs.weight_before[docs.bounds]), self._lightest)
        maybe_similar = is_short & (
            np.diff(run_offsets(weights * hits)[docs.bounds]) / min_union
            >= self._threshold
        )
        maybe_similar |= self._has_window(docs, weights * scores, 0)
        maybe_quote = is_short | self._has_window(
            docs, scores, -(self._shingle_words + 1) * _THRESHOLD_STEPS
        )
        min_hits = min_intact_shingles(
            self._shortest, self._shingle_words, self._threshold
        )
        return pa.array(
            maybe_similar
            | maybe_quote & (np.diff(run_offsets(hits)[docs.bounds]) >= min_hits)
        )

    def _has_window(
        self, docs: Shingles, scores: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Flag texts with a window, no shorter than the shortest item, whose scores sum to at least ``min_score``."""
        cum_scores = run_offsets(scores)
        text_idx = run_ids(np.diff(docs.bounds))
        # Shift each text below all preceding ones so the running minimum resets at text boundaries.
        shift = text_idx * (np.ptp(cum_scores) + 1)
        running_min = np.minimum.accumulate(cum_scores[:-1] - shift) + shift
        starts = np.flatnonzero(
            np.arange(len(text_idx)) + self._shortest <= docs.bounds[text_idx + 1]
        )
        candidates = starts[
            cum_scores[starts + self._shortest] - running_min[starts] >= min_score
        ]
        return np.bincount(text_idx[candidates], minlength=len(docs.bounds) - 1) > 0

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        byte_idx, masks = self._probes(hashes)
        return (self._bits[byte_idx] & masks).all(axis=1)

    def _probes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte indices and bit masks of each shingle's four probes.

        A quote match needs only a few shingles, so the false positive rate must be low.
        """
        probe_hashes = np.column_stack([hashes, mix64(hashes)]).view(np.uint32)
        return (probe_hashes >> 3) % len(self._bits), (1 << (probe_hashes & 7)).astype(
            np.uint8
        )


def united_pieces(pieces: pa.Table) -> pa.Table:
    """Merge Bloom filter chunks that share an offset into a single chunk."""
    bits = np.bitwise_or.reduce(
        [np.frombuffer(chunk, np.uint8) for chunk in pieces["bits"].to_pylist()]
    )
    min_values = {
        name: pc.min(pieces[name]).as_py()
        for name in ("offset", "shortest", "lightest")
    }
    return pa.Table.from_pylist(
        [{"bits": bits.tobytes(), **min_values}], BLOOM_CHUNK_SCHEMA
    )


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint8).reshape(
        -1, FINGERPRINT_BLOCKS
    ) + 256 * np.arange(FINGERPRINT_BLOCKS)


def _parts(values: np.ndarray, size: int = _WINDOW_BATCH_SIZE) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
