"""A text classifier over averaged embeddings of hashed word and character n-grams (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.kernels.arrays import mix64, run_ids
from ebbline.llm.kernels.words import (
    Words,
    hash_spans,
    char_start_mask,
    utf8_buffer,
    window_hashes,
)

_CHAR_NGRAM_SIZES = (2, 3, 4)

# Sentinel hashes for two word-independent n-grams: the end of a text, and any bigram that repeats the same word.
_END_OF_TEXT = np.uint64(0)
_SAME_WORD_AGAIN = np.uint64(1)


@dataclass(frozen=True)
class NGrams:
    """The n-grams of a batch of texts as hash bucket indices. Within-word n-grams are stored once per distinct word."""

    size: int
    text_of_word: np.ndarray
    kind_of_word: np.ndarray
    kind_of_inner: np.ndarray
    inner: np.ndarray
    text_of_outer: np.ndarray
    outer: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> NGrams:
        """Hash words and character n-grams into ``inner``, and word bigrams and end-of-text markers into ``outer``."""
        words = Words.split(texts)
        vocab_ids, hashes = pd.factorize(words.hashes)
        unique_idx = np.empty(len(hashes), int)
        unique_idx[vocab_ids] = np.arange(len(vocab_ids))
        ngram_vocab_ids, ngrams = _char_ngrams(words.take(unique_idx))

        bigram_starts = np.flatnonzero(words.room > 1)
        text_of_word = words.texts
        bigrams = np.where(
            vocab_ids[bigram_starts] == vocab_ids[bigram_starts + 1],
            _SAME_WORD_AGAIN,
            window_hashes(words.hashes, 2)[bigram_starts],
        )
        inner = np.concatenate([hashes, *ngrams])
        outer = np.append(bigrams, np.full(len(texts), _END_OF_TEXT))
        return cls(
            len(texts),
            text_of_word,
            vocab_ids,
            np.concatenate([np.arange(len(hashes)), *ngram_vocab_ids]),
            (inner % np.uint64(num_buckets)).view(np.int64),
            np.append(text_of_word[bigram_starts], np.arange(len(texts))),
            (outer % np.uint64(num_buckets)).view(np.int64),
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``values`` over all n-grams of each text."""
        word_sums = np.bincount(self.kind_of_inner, values[self.inner])
        inner_sums = np.bincount(
            self.text_of_word, word_sums[self.kind_of_word], self.size
        )
        return inner_sums + np.bincount(
            self.text_of_outer, values[self.outer], self.size
        )

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty buckets and their relative n-gram frequencies."""
        buckets, inverse = np.unique(
            np.append(self.inner, self.outer), return_inverse=True
        )
        counts = np.append(
            np.bincount(self.kind_of_word)[self.kind_of_inner], np.ones(len(self.outer))
        )
        return buckets.astype(np.int32), (
            np.bincount(inverse, counts) / counts.sum()
        ).astype(np.float32)


@dataclass(frozen=True)
class SubwordModel:
    """One learned embedding per bucket, and a softmax layer over a text's mean embedding."""

    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        num_buckets: int,
        dimensions: int,
        epochs: int,
        rate: float,
        seed: int,
    ) -> SubwordModel:
        """Minimise cross-entropy on 0/1 labels with per-example SGD, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        examples = [
            NGrams.of(texts[index : index + 1], num_buckets).shares()
            for index in range(len(texts))
        ]
        vectors = np.zeros((num_buckets, dimensions), np.float32)
        output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        for index, step_size in zip(
            order.tolist(), np.linspace(rate, 0, len(order), endpoint=False).tolist()
        ):
            buckets, freqs = examples[index]
            embeddings = vectors.take(buckets, axis=0)
            mean = freqs @ embeddings
            error = _softmax(mean @ output)
            error[labels[index]] -= 1
            # Divide by the squared norm so the update to the mean embedding is independent of text length.
            vectors[buckets] = embeddings - freqs[:, None] * (
                step_size / (freqs @ freqs) * (output @ error)
            )
            output -= step_size / (1 + mean @ mean) * np.outer(mean, error)
        return cls(vectors, output)

    def scorer(self) -> Scorer:
        """Build a scorer for inference in tasks. Averaging is linear, so logits can be precomputed per bucket."""
        return Scorer((self.vectors @ self.output).T.copy())


@dataclass(frozen=True)
class Scorer:
    """Predicts the probability of label 1 for each text from per-bucket class logits."""

    logits: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.Array:
        num_buckets = self.logits.shape[1]
        ngrams = NGrams.of(texts, num_buckets)
        mean_logits = np.array(
            [ngrams.sums(logits) for logits in self.logits]
        ) / ngrams.sums(np.ones(num_buckets, np.float32))
        return pa.array(_softmax(mean_logits)[1])


def _char_ngrams(words: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the word indices and hashes of the code point n-grams of space-padded words, for each n-gram size."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = utf8_buffer(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    starts = np.flatnonzero(char_start_mask(np.frombuffer(data, np.uint8)))
    char_hashes = mix64(hash_spans(data, starts, np.diff(starts, append=len(data))))
    word_idx = run_ids(np.diff(np.searchsorted(starts, offsets)))
    ngram_starts = [
        np.flatnonzero(word_idx[: 1 - n] == word_idx[n - 1 :])
        for n in _CHAR_NGRAM_SIZES
    ]
    return [word_idx[idx] for idx in ngram_starts], [
        window_hashes(char_hashes, n)[idx]
        for n, idx in zip(_CHAR_NGRAM_SIZES, ngram_starts)
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
