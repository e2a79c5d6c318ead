"""Tokenize texts, compute their Hilbert curve keys, and split the token ids at sequence boundaries."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ebbline.llm.kernels.arrays import (
    run_offsets,
    run_ids,
    pack_runs,
    ranges,
    split_batches,
)
from ebbline.llm.kernels.words import Words, utf8_buffer

TOKENIZED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
PIECE_SCHEMA = """
    doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, curve_key long
"""

MAX_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 1024
_VECTOR_SIZE = 1024


class Encoder:
    """Encodes texts with a tokenizer. With ``by_word``, it encodes each distinct word once and caches its token ids."""

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and the text offsets including the final end offset."""
        if not self._by_word:
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                )
            ]
            return np.fromiter(itertools.chain(*ids), np.uint32), run_offsets(
                np.fromiter(map(len, ids), int)
            )
        hashes, inverse = np.unique(words.hashes, return_inverse=True)
        unique_idx = np.empty(len(hashes), int)
        unique_idx[inverse] = np.arange(len(inverse))
        if (
            len(self._hashes) > MAX_REMEMBERED_WORDS
            or len(self._ids) > 8 * MAX_REMEMBERED_WORDS
        ):
            self._forget()
        cache_misses = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, "right"
        )
        self._remember(
            hashes[cache_misses], words.take(unique_idx[cache_misses]).to_pylist()
        )
        cache_idx = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_idx][inverse]
        counts = self._counts[cache_idx][inverse]
        return self._ids[ranges(starts, counts)], run_offsets(counts)[words.bounds]

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [self._ids]
        counts = np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + run_offsets(counts)[:-1]
        )
        self._hashes, self._counts = np.insert(
            self._hashes, insert_idx, hashes
        ), np.insert(self._counts, insert_idx, counts)
        self._ids = np.concatenate(ids)


def tokenize(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Compute each document's Hilbert curve key and its token ids, with ``eos_id`` appended."""
    for batch in split_batches(batches, "text"):
        words = Words.split(batch["text"])
        ids, offsets = encoder.encode(batch["text"], words)
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        bits = min(62 // dimensions, 16)
        keys = hilbert_keys(
            np.minimum(
                project_to_unit_cube(words, dimensions) * 2**bits, 2**bits - 1
            ).astype(np.int64),
            bits,
        )
        columns = {
            "doc_id": batch["doc_id"],
            "curve_key": keys,
            "doc_tokens": np.diff(offsets),
        }
        yield pa.record_batch({**columns, "ids": pack_runs(ids.astype("<u4"), offsets)})


def split_at_sequence_boundaries(
    docs: pa.Table, doc_offsets: pa.Table, sequence_tokens: int
) -> pa.Table:
    """Split a block's documents at sequence boundaries, given their token stream offsets in the ``place`` column."""
    rows = docs["row"].to_numpy()
    doc_offsets = doc_offsets.sort_by("row")
    doc_starts = doc_offsets["place"].to_numpy()[
        np.searchsorted(doc_offsets["row"].to_numpy(), rows)
    ]
    doc_ends = doc_starts + docs["doc_tokens"].to_numpy()
    chunk_counts = (doc_ends - 1) // sequence_tokens - doc_starts // sequence_tokens + 1
    doc_idx = run_ids(chunk_counts)
    sequence_ids = ranges(doc_starts // sequence_tokens, chunk_counts)
    chunk_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_tokens)
    chunk_lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_tokens)
        - chunk_starts
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": chunk_starts - doc_starts[doc_idx],
            "length": chunk_lengths,
            "ids": pack_runs(
                np.frombuffer(utf8_buffer(docs["ids"])[0], "<u4"),
                run_offsets(chunk_lengths),
            ),
            "doc_tokens": docs["doc_tokens"].take(doc_idx),
            "sequence_id": sequence_ids,
            "offset": chunk_starts % sequence_tokens,
            "curve_key": docs["curve_key"].take(doc_idx),
        }
    )


def project_to_unit_cube(words: Words, dimensions: int) -> np.ndarray:
    """Map each text to a point in the unit cube using a fixed random projection of its hashed word counts.

    Unit vectors project to standard normal coordinates, which a logistic function makes approximately uniform.
    """
    flat_idx = words.texts * _VECTOR_SIZE + (words.hashes % _VECTOR_SIZE).astype(int)
    counts = np.bincount(flat_idx, minlength=len(words.counts) * _VECTOR_SIZE).reshape(
        -1, _VECTOR_SIZE
    )
    vectors = np.sqrt(counts / np.maximum(words.counts, 1)[:, None])
    projection = np.random.RandomState(0).standard_normal((dimensions, _VECTOR_SIZE))
    return 1 / (1 + np.exp(-1.7 * np.einsum("tv,dv->td", vectors, projection)))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each grid cell using Skilling's transform (2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level, axis in itertools.product(range(bits - 1, -1, -1), axes):
        # The interleaved bits are the key's Gray code, so decode by XORing each with the previous key bit.
        keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys
