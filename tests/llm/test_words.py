"""Tests for word tokenization and hashing against a pure-Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm.kernels import arrays
from ebbline.llm.kernels.words import Words, window_hashes
from tests.llm.support import split_words

TEXTS = st.lists(st.none() | st.text("ab \n\x00é🙂 ", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_reference_on_sliced_array(texts):
    words = Words.split(pa.array(["before", *texts, "after"], pa.string())[1:-1])
    expected = [word for text in texts for word in split_words(text)]
    assert words.take(arrays.ranges(0, [len(expected)])).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(st.lists(st.sampled_from(["a", "b"]), max_size=60), st.integers(1, 14))
@settings(deadline=None, database=None)
def test_window_hashes_are_equal_iff_words_are_equal(words, window_size):
    hashes = window_hashes(Words.split(pa.array([" ".join(words)])).hashes, window_size)
    windows = [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_fill_to_byte_limit_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 5)
    texts = pa.array(["ab", None, "cde", "f", "a long one", "", "g"])
    assert [(chunk.start, chunk.stop) for chunk in arrays.chunk_slices(texts)] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 7),
    ]
