"""Vectorized word splitting and hashing that operates directly on Arrow buffers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ebbline.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    run_offsets,
    run_ids,
    ranges,
)

# Lookup table of word bytes: everything except ASCII whitespace (space, and tab through carriage return).
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, stored as byte ranges of ``data``. Text ``i`` starts at word index ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: bytes = NOT_SPACE
    ) -> Words:
        """Split texts into maximal runs of word bytes. A null text has no words."""
        data, offsets = utf8_buffer(texts)
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            data,
            starts,
            lengths,
            np.searchsorted(starts, offsets),
            hash_spans(data, starts, lengths),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """For each word, the index of the text that contains it."""
        return run_ids(self.counts)

    @property
    def room(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as strings."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * positions)


def utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets, including the final end offset."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if len(array) == 0:
        return b"", np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def char_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = (
        mix64(chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    chunk_offsets = 8 * ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + chunk_offsets]
        & _LOW_BYTES[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_chunks) + chunk_offsets.astype(np.uint64)),
        run_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` elements by repeatedly combining the hashes of two half-size windows."""
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = mix64(
            hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:] + np.uint64(span + step)
        )
        span += step
    return hashes
