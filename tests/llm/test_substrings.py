"""Tests for substring deduplication against a brute-force index of all word windows."""

import math
import random
from collections import Counter

import pytest

from ebbline.llm import queries, queries_sql, substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    random_words,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows


def windows(text, window_size):
    words = split_words(text)
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def without_repeats(rows, window_size):
    min_doc_ids = {}
    for doc_id, text in rows:
        for window in windows(text, window_size):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    for doc_id, text in rows:
        rank = math.inf if doc_id is None else doc_id
        duplicate_starts = [
            pos
            for pos, window in enumerate(windows(text, window_size))
            if min_doc_ids[window] < rank
        ]
        removed, words = {
            pos + offset for pos in duplicate_starts for offset in range(window_size)
        }, split_words(text)
        boundaries = sorted(removed ^ {pos + 1 for pos in removed})
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(words), len(removed), spans, " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


@pytest.fixture(scope="module")
def quoting():
    """Build rows with variable-length excerpts from one source text. About a third are exact duplicates."""
    rng = random.Random(8)
    source = random_words(rng, 70)

    def sample_excerpt():
        start = rng.randrange(60)
        return " ".join(source[start : start + rng.randrange(1, 20)])

    texts = [
        f"{sample_excerpt()}\n{prose(rng, rng.randrange(3))}\t{sample_excerpt()}"
        for _ in range(60)
    ]
    texts += [" ".join(source)] * 30 + [
        *EDGE_CASE_TEXTS,
        "la " * 40,
        " ".join(source).upper(),
        prose(rng, 30_000),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[-2],
        (None, texts[0]),
        (None, "la " * 13),
        (2**63 - 2, "la " * 12),
    ]


@pytest.mark.parametrize("window, first", [(13, 4), (8, 1), (3, 4)])
def test_passage_deduplication_matches_brute_force(
    spark, tiny_blocks, quoting, window, first
):
    actual = substrings.remove_repeated_passages(
        make_documents(spark, quoting), window, first
    )
    assert_same_rows(actual, list(without_repeats(quoting, window)))


def test_window_size_doubles_until_no_duplicates_remain(spark, tiny_blocks, quoting):
    counts = Counter(
        window
        for _, text in quoting
        for size in (9, 18, 36, 72)
        for window in windows(text, size)
    )
    expected = [
        (
            doc_id,
            max(
                [
                    size
                    for size in (9, 18, 36, 72)
                    if any(counts[w] > 1 for w in windows(text, size))
                ],
                default=0,
            ),
        )
        for doc_id, text in quoting
    ]
    assert {length for _, length in expected} == {0, 9, 18, 36}
    assert_same_rows(
        substrings.longest_repeats(make_documents(spark, quoting), 9), expected
    )


@pytest.mark.parametrize("size", [0, 3])
def test_stops_after_first_level_without_duplicates(spark, monkeypatch, size):
    levels, original_stage = [], substrings.stage
    monkeypatch.setattr(
        substrings, "stage", lambda df: levels.append(df) or original_stage(df)
    )
    rows = [(doc_id, prose(random.Random(doc_id), 40)) for doc_id in range(size)]
    assert_same_rows(
        substrings.remove_repeated_passages(make_documents(spark, rows)),
        list(without_repeats(rows, 50)),
    )
    assert len(levels) == 1


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.deduplicated_passages(spark, data_dir),
        data_dir,
        queries_sql.DEDUPLICATED_PASSAGES,
    )
