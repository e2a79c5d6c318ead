"""Homomorphic multiset hashing of a text's paragraphs: each maps to a wide vector, summed modulo 2**32."""

from __future__ import annotations

from hashlib import shake_128

import numpy as np
import pyarrow as pa

from ebbline.llm.kernels.arrays import GOLDEN_RATIO_64, mix64, run_ids, run_starts
from ebbline.llm.kernels.words import Words, utf8_buffer

# The first lanes of a paragraph vector are uniformly random and determine equality. The rest are a signed sketch
# of its phrases, so their inner products estimate the phrase overlap between two texts, in bytes.
LANES = 256
_RANDOM_LANES = 32

# A phrase is a word plus the next two in its paragraph. Each 16-bit chunk of its hash selects a lane in one group.
_PHRASE_WORDS = 3
_GROUPS = 4
_GROUP_LANES = (LANES - _RANDOM_LANES) // _GROUPS

_NOT_LINE_FEED = bytes(byte != ord("\n") for byte in range(256))
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprints(texts: pa.Array) -> pa.Array:
    """Compute each text's fingerprint as the sum of its paragraph vectors."""
    paragraphs = Words.split(texts, _NOT_LINE_FEED)
    return _pack_lanes(
        np.hstack(
            [
                _random_sums(paragraphs),
                _phrase_sums(Words.split(texts), paragraphs.starts),
            ]
        )
    )


def added(one: pa.Array, other: pa.Array) -> pa.Array:
    """Return the fingerprints of the combined paragraphs of ``one`` and ``other``."""
    return _pack_lanes(_unpack_lanes(one) + _unpack_lanes(other))


def subtracted(one: pa.Array, other: pa.Array) -> pa.Array:
    """Return the fingerprints of ``one`` with the paragraphs of ``other`` removed."""
    return _pack_lanes(_unpack_lanes(one) - _unpack_lanes(other))


def likenesses(one: pa.Array, other: pa.Array) -> pa.Array:
    """Compute the Tanimoto similarity of the signed lanes, clipped to [0, 1]. Two empty texts score 1."""
    one, other = (
        _unpack_lanes(side)[:, _RANDOM_LANES:].view(np.int32).astype(float)
        for side in (one, other)
    )
    dot_product = np.einsum("ij,ij->i", one, other)
    squared_distance = np.square(one - other).sum(axis=1)
    return pa.array(
        np.divide(
            dot_product,
            dot_product + squared_distance,
            out=np.ones(len(one)),
            where=squared_distance > 0,
        ).clip(0, 1)
    )


def _random_sums(paragraphs: Words) -> np.ndarray:
    text_idx = run_ids(paragraphs.counts)
    sums = np.zeros((len(paragraphs.counts), _RANDOM_LANES), np.uint32)
    ends = paragraphs.starts + paragraphs.lengths
    for batch_start in range(0, len(text_idx), _PARAGRAPH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _PARAGRAPH_BATCH_SIZE)
        spans = zip(paragraphs.starts[batch].tolist(), ends[batch].tolist())
        digests = b"".join(
            [
                shake_128(paragraphs.data[start:end]).digest(4 * _RANDOM_LANES)
                for start, end in spans
            ]
        )
        vectors = np.frombuffer(digests, "<u4").reshape(-1, _RANDOM_LANES)
        starts = run_starts(text_idx[batch])
        sums[text_idx[batch][starts]] += np.add.reduceat(
            vectors, starts, dtype=np.uint32
        )
    return sums


def _phrase_sums(words: Words, paragraph_starts: np.ndarray) -> np.ndarray:
    """Compute each text's signed sketch, weighting phrases by the square root of their first word's byte length.

    Phrases never cross a line feed, so the sketch stays additive over paragraphs.
    """
    paragraph_idx = np.searchsorted(paragraph_starts, words.starts, "right")
    phrase_hashes = words.hashes
    for offset in range(1, _PHRASE_WORDS):
        next_hashes = np.zeros_like(phrase_hashes)
        next_hashes[:-offset] = words.hashes[offset:] * (
            paragraph_idx[offset:] == paragraph_idx[:-offset]
        )
        phrase_hashes = mix64(phrase_hashes * GOLDEN_RATIO_64 + next_hashes)
    weights = np.rint(2 * np.sqrt(words.lengths + 1))
    row_offsets = words.texts * _GROUP_LANES
    group_sums = []
    for hash_chunks in phrase_hashes.astype("<u8").view("<u2").reshape(-1, _GROUPS).T:
        buckets = row_offsets + (hash_chunks >> 1) % _GROUP_LANES
        signed_weights = np.where(hash_chunks & 1, weights, -weights)
        group_sums.append(
            np.bincount(
                buckets, signed_weights, len(words.counts) * _GROUP_LANES
            ).reshape(-1, _GROUP_LANES)
        )
    return np.hstack(group_sums).astype(np.int64).astype(np.uint32)


def _unpack_lanes(packed: pa.Array) -> np.ndarray:
    data, offsets = utf8_buffer(packed.fill_null(bytes(4 * LANES)))
    if np.any(np.diff(offsets) != 4 * LANES):
        raise ValueError(f"a fingerprint has {4 * LANES} bytes")
    return np.frombuffer(data, "<u4").reshape(-1, LANES)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(lanes.astype("<u4").tobytes())]
    return pa.Array.from_buffers(pa.binary(4 * LANES), len(lanes), buffers).cast(
        pa.binary()
    )
