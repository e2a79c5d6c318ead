"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import math
import random
import string
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from ebbline.errors import InvalidInputError
from ebbline.llm import jaccard, queries, queries_sql
from ebbline.llm.kernels.prefixes import PrefixFilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import as_tuples, assert_matches_sql, assert_same_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    similarities = {
        (i, j): Fraction(len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a & b
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def find_duplicate_groups(rows, shingle_size, threshold):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in find_similar_pairs(shingle_sets, threshold):
        merged = groups[left] | groups[right]
        groups = [merged if i in merged else group for i, group in enumerate(groups)]
    group_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingle_set), group_id)
        for row, shingle_set, group_id in zip(rows, shingle_sets, group_ids)
    ]


@pytest.fixture(scope="module")
def families():
    """Return rows with near-threshold clusters, a transitive chain, exact duplicates and texts with very few words."""
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B\n",
        "Ü",
        "ü",
        "a a a a",
        "a a a",
    ]
    for num_words, cluster_size in [(8, 6), (30, 25), (70, 10)]:
        base_words = random_words(rng, num_words)
        texts += [
            " ".join(apply_random_edits(rng, base_words, rng.randrange(5)))
            for _ in range(cluster_size)
        ]
    chain_words = random_words(rng, 60)
    texts += [" ".join(chain_words[start : start + 30]) for start in range(0, 30, 3)]
    texts += [" ".join(rng.choices("xyz", k=rng.randint(3, 30))) for _ in range(30)]
    return list(zip(rng.sample(range(-50, 2**62), len(texts)), texts))


def test_groups_match_brute_force_with_tiling_and_null_or_duplicate_ids(
    spark, monkeypatch, tiny_blocks, families
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 4)
    rows = [
        *families,
        families[30],
        families[30],
        (None, families[31][1]),
        (None, "alone"),
        (families[0][0], "twin"),
    ]
    assert_same_rows(
        jaccard.near_duplicate_groups(make_documents(spark, rows), 3, 0.7),
        find_duplicate_groups(rows, 3, 0.7),
    )


def test_returns_all_similar_pairs_of_distinct_texts(
    spark, monkeypatch, tiny_blocks, families
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 5)
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(families, reverse=True)
    }
    ids = list(min_id_by_text.values())
    expected_pairs = find_similar_pairs(
        [shingles(text, 2) for text in min_id_by_text], 0.6
    )
    actual = jaccard.similar_pairs(make_documents(spark, families), 2, 0.6)
    assert 0.6 in expected_pairs.values()
    assert_same_rows(
        actual.links,
        [
            (*sorted([ids[i], ids[j]]), similarity)
            for (i, j), similarity in expected_pairs.items()
        ],
    )
    assert_same_rows(
        actual.members,
        [(doc_id, min_id_by_text[text or ""]) for doc_id, text in families],
    )


def test_deduplicates_large_cluster_with_few_verifications(spark, monkeypatch):
    rng = random.Random(5)
    original_verified = jaccard._Corpus.verified
    verified_pairs = []

    def record_verified_pairs(corpus, pairs):
        verified_pairs.extend(as_tuples(pairs))
        return original_verified(corpus, pairs)

    monkeypatch.setattr(jaccard._Corpus, "verified", record_verified_pairs)
    base_words = random_words(rng, 200)
    rows = [
        (900 - i, " ".join(apply_random_edits(rng, base_words, 1))) for i in range(600)
    ]
    docs_df = make_documents(
        spark, [*rows, rows[-1], (1, None), (2, None), (3, "other")]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, docs_df.filter("doc_id <= 301").distinct())
    assert len(verified_pairs) == len(set(verified_pairs)) < 5 * len(rows)


def test_length_positional_and_suffix_filters_prune_candidates():
    prefix_filter = PrefixFilter(1, Fraction(4, 5), 1)
    base_shingles = list(range(40))

    def count_candidates(size, shared_shingles):
        batch = pa.record_batch(
            {
                "row": [1, 2],
                "size": [40, size],
                "shared": [base_shingles, shared_shingles],
            }
        )
        (entries,) = prefix_filter.prefix_entries([batch])
        entries = entries.filter(np.equal(entries["shingle"], 0))
        assert len(entries) == 2
        columns = {
            **entries.to_pydict(),
            "tile": [0, 0],
            "group": [1, 2],
            "major": [False, False],
        }
        return sum(
            map(len, prefix_filter.candidates(math.inf, [pa.record_batch(columns)]))
        )

    assert count_candidates(40, base_shingles[:36]) == 1
    assert count_candidates(51, list(range(51))) == 0, "too long"
    assert (
        count_candidates(40, base_shingles[:34]) == 0
    ), "the first shared shingle comes too late"
    assert (
        count_candidates(40, [*range(30), *range(100, 110)]) == 0
    ), "the suffixes differ"


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    docs_df = make_documents(spark, [])
    assert jaccard.near_duplicate_groups(docs_df).collect() == []
    with pytest.raises(InvalidInputError):
        jaccard.near_duplicate_groups(docs_df, threshold=0)


def test_query_matches_reference_sql(spark, small_data_dir):
    result_df = queries.near_duplicate_components(spark, small_data_dir)
    assert_matches_sql(result_df, small_data_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
