"""Detect partial or lightly edited quotes of items, since a few edits break most of a short item's shingles."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np

from ebbline.llm.kernels.arrays import (
    distinct,
    run_offsets,
    run_ids,
    ranges,
    run_starts,
)

if TYPE_CHECKING:
    from ebbline.llm.kernels.simhash import Shingles

_BATCH_SIZE = 1 << 16


def min_intact_shingles(
    num_shingles: np.ndarray | int, shingle_words: int, threshold: float
) -> np.ndarray:
    """Return the minimum number of an item's shingles that a quote must leave unchanged.

    This is the ``threshold`` fraction of its shingles minus those affected by a single-word edit, and at least 1.
    """
    return np.maximum(1, threshold * num_shingles - shingle_words)


class QuoteMatcher:
    """Aligns an item with a document at each shared shingle and compares them word by word.

    An alignment allows one inserted or deleted word. It is a quote if the matching words make up at least
    ``threshold`` of the item's weight and at least :func:`min_intact_shingles` shingles are unchanged. No alignment
    that meets these conditions is missed.
    """

    def __init__(self, items: Shingles, shingle_words: int, threshold: float) -> None:
        self._items = items
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._order = np.argsort(items.hashes)

    def __call__(
        self, docs: Shingles, hit_mask: np.ndarray
    ) -> dict[tuple[int, int], tuple[int, int, float]]:
        """Return the start, end and score of the best quote for each (document, item) pair.

        ``hit_mask`` marks the document shingles that occur in any item.
        """
        best_matches = {}
        for doc_idx, item_idx, starts, num_words in self._places(docs, hit_mask):
            for shift, scores in self._shares(
                docs, doc_idx, item_idx, starts, num_words
            ):
                for i in np.flatnonzero(scores >= self._threshold).tolist():
                    pair = int(doc_idx[i]), int(item_idx[i])
                    rank = (
                        float(scores[i]),
                        shift == 0,
                        -int(starts[i]),
                        int(starts[i]) + num_words + shift,
                    )
                    best_matches[pair] = max(rank, best_matches.get(pair, rank))
        word_counts = np.diff(docs.word_bounds).tolist()
        return {
            pair: (max(0, -neg_start), min(end, word_counts[pair[0]]), score)
            for pair, (score, _, neg_start, end) in best_matches.items()
        }

    def _places(
        self, docs: Shingles, hit_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Yield candidate alignments (document, item and starting word offset), batched by item word count."""
        hits = np.flatnonzero(hit_mask)
        cumulative_hits = run_offsets(hit_mask)
        item_lengths = np.diff(self._items.bounds)
        first_match = np.searchsorted(
            self._items.hashes, docs.hashes[hits], "left", self._order
        )
        match_counts = (
            np.searchsorted(self._items.hashes, docs.hashes[hits], "right", self._order)
            - first_match
        )
        for batch in np.split(
            np.arange(len(hits)), run_starts(np.cumsum(match_counts) // _BATCH_SIZE)
        )[1:]:
            doc_shingle_idx = hits[batch][run_ids(match_counts[batch])]
            item_shingle_idx = self._order[
                ranges(first_match[batch], match_counts[batch])
            ]
            doc_idx = np.searchsorted(docs.bounds, doc_shingle_idx, "right") - 1
            item_idx = (
                np.searchsorted(self._items.bounds, item_shingle_idx, "right") - 1
            )
            start = doc_shingle_idx - (item_shingle_idx - self._items.bounds[item_idx])
            window_start, window_end = np.clip(
                [start - 1, start + item_lengths[item_idx] + 1],
                docs.bounds[doc_idx],
                docs.bounds[doc_idx + 1],
            )
            min_hits = min_intact_shingles(
                item_lengths[item_idx], self._shingle_words, self._threshold
            )
            has_min_hits = (
                cumulative_hits[window_end] - cumulative_hits[window_start] >= min_hits
            )
            alignments = _distinct_rows(
                np.column_stack([doc_idx, item_idx, start - docs.bounds[doc_idx]])[
                    has_min_hits
                ]
            )
            # Also try adjacent offsets, since the shared shingle may come after the inserted or deleted word.
            alignments = _distinct_rows(
                np.vstack([alignments + [0, 0, shift] for shift in (-1, 0, 1)])
            )
            for length in distinct(item_lengths[alignments[:, 1]]).tolist():
                length_group = alignments[item_lengths[alignments[:, 1]] == length]
                batch_size = 1 + _BATCH_SIZE // length
                for offset in range(0, len(length_group), batch_size):
                    yield *length_group[
                        offset : offset + batch_size
                    ].T, length + self._shingle_words - 1

    def _shares(
        self,
        docs: Shingles,
        doc_idx: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
        num_words: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item's matched weight fraction with its suffix shifted by 0, -1 (deletion) or 1 (insertion)."""
        item_word_idx = self._items.word_bounds[item_idx, None] + np.arange(num_words)
        shingle_words = self._shingle_words
        weights = self._items.word_weights[item_word_idx]
        cumulative_weights = {}
        cumulative_intact = {}
        doc_start = docs.word_bounds[doc_idx, None]
        doc_end = docs.word_bounds[doc_idx + 1, None]
        for shift in (0, -1, 1):
            doc_word_idx = doc_start + starts[:, None] + shift + np.arange(num_words)
            match_mask = (
                (doc_start <= doc_word_idx)
                & (doc_word_idx < doc_end)
                & (
                    docs.words.take(doc_word_idx, mode="clip")
                    == self._items.words[item_word_idx]
                )
            )
            cumulative_matches = _prefix_sums(match_mask)
            cumulative_weights[shift] = _prefix_sums(match_mask * weights)
            cumulative_intact[shift] = _prefix_sums(
                cumulative_matches[:, shingle_words:]
                - cumulative_matches[:, :-shingle_words]
                == shingle_words
            )

            prefix_end = np.arange(num_words)
            suffix_start = prefix_end + (shift < 0)
            matched_weight = (
                cumulative_weights[0][:, prefix_end]
                + cumulative_weights[shift][:, -1:]
                - cumulative_weights[shift][:, suffix_start]
            )
            intact_counts = cumulative_intact[0].take(
                prefix_end - shingle_words + 1, 1, mode="clip"
            )
            intact_counts += cumulative_intact[shift][:, -1:] - cumulative_intact[
                shift
            ].take(suffix_start, 1, mode="clip")
            has_min_intact = intact_counts >= min_intact_shingles(
                num_words - shingle_words + 1, shingle_words, self._threshold
            )
            yield shift, (matched_weight * has_min_intact).max(axis=1) / weights.sum(
                axis=1
            )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values), values.shape[1] + 1), np.int64)
    np.cumsum(values, axis=1, out=sums[:, 1:])
    return sums


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    sorted_rows = rows[np.lexsort(rows.T)]
    return sorted_rows[run_starts(*sorted_rows.T)]
