"""Test benchmark matching against a brute-force comparison of every window with every item."""

import itertools
import random
import re
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ebbline.llm import decontamination, queries
from ebbline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from ebbline.llm.kernels.simhash import HammingIndex, Matcher, Shingles, BloomPrefilter
from ebbline.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, apply_random_edits, prose
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

ITEM_SCHEMA = "item_id long, text string"


def ngram_weights(words, size):
    weights = Counter()
    for shingle in zip(*[words[offset:] for offset in range(size)]):
        weights[shingle] += len("".join(shingle).encode())
    return weights


def find_best_match(words, item_words, config):
    size = len(item_words)
    span = config.shingle_words
    candidates = []
    word_at = dict(enumerate(words))
    anchors = [
        pos - n
        for pos in word_at
        for n in range(size - span + 1)
        if words[pos : pos + span] == item_words[n : n + span]
    ]
    starts = {start + offset for start in anchors for offset in (-1, 0, 1)}
    for start, shift, edit_pos in itertools.product(starts, (-1, 0, 1), range(size)):
        match_mask = [
            word_at.get(start + n + shift * (n >= edit_pos)) == word
            for n, word in enumerate(item_words)
        ]
        match_mask[edit_pos] &= shift >= 0
        segments = (
            (match_mask[:edit_pos], match_mask[edit_pos:]) if shift else (match_mask,)
        )
        similarity = len(
            "".join(itertools.compress(item_words, match_mask)).encode()
        ) / len("".join(item_words).encode())
        shingle_matches = (
            all(segment[n : n + span])
            for segment in segments
            for n in range(len(segment) - span + 1)
        )
        if similarity >= config.threshold and sum(shingle_matches) >= max(
            1, config.threshold * (size - span + 1) - span
        ):
            candidates.append((similarity, shift == 0, -start, start + size + shift))
    best = sorted(candidates)[-1:]
    return [
        {
            "start": max(0, -neg_start),
            "end": min(end, len(words)),
            "similarity": similarity,
        }
        for similarity, _, neg_start, end in best
    ]


def find_all_matches(text, items, config):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    matches = []
    for item_id, item in items:
        item = re.findall(r"[^\W_]+", item.lower())
        target = ngram_weights(item, config.shingle_words)
        windows = []
        for start in range(max(1, len(words) - len(item) + 1)):
            window = ngram_weights(
                words[start : start + len(item)], config.shingle_words
            )
            windows.append(
                ((window & target).total() / (window | target).total(), -start)
            )
        similarity, start = max(windows, default=(0, 0))
        if similarity >= config.threshold:
            end = min(len(item) - start, len(words))
            matches.append(
                {
                    "item_id": item_id,
                    "start": -start,
                    "end": end,
                    "similarity": similarity,
                }
            )
        else:
            matches += [
                {"item_id": item_id, **match}
                for match in find_best_match(words, item, config)
            ]
    return matches


@pytest.fixture(scope="module")
def leaks():
    """Return synthetic benchmark items and documents with exact, reformatted, edited, partial or no copies of them."""
    rng = random.Random(9)
    items = [
        *enumerate(prose(rng, size, "abcdéß") for size in (5, 12, 40, 40, 70)),
        (9, "to be or not " * 4),
    ]
    texts = [
        *EDGE_CASE_TEXTS[:5],
        items[0][1],
        items[2][1][:150],
        items[2][1][150:],
        f"{items[1][1]} {items[3][1]} " * 2,
    ]
    for _, item in items:
        texts.append(
            f"{prose(rng, 9)} “{item.replace('a', 'A').replace('é', 'É').replace(' ', ',' + chr(10))}”—end"
        )
        variants = [
            " ".join(apply_random_edits(rng, item.split(), num_edits))
            for num_edits in (1, 1, 2, 6)
        ]
        texts += [f"{prose(rng, 4)} {variant} {prose(rng, 4)}" for variant in variants]
    return items, [*enumerate(texts), (None, items[1][1]), (5, texts[5])]


@pytest.mark.parametrize(
    "matching, index_bytes", [(MatchConfig(), 10_000), (MatchConfig(2, 0.7, 23), 500)]
)
def test_matches_agree_with_brute_force(
    spark, monkeypatch, tiny_blocks, leaks, matching, index_bytes
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", index_bytes)
    items, rows = leaks
    benchmark_df = create_local_dataframe(
        spark,
        [*items, (77, items[1][1]), (78, None), (79, "one"), (None, "")],
        ITEM_SCHEMA,
    )
    docs_df = make_documents(spark, rows).withColumn("matches", lit("old"))
    expected = [
        (doc_id, find_all_matches(text, items, matching)) for doc_id, text in rows
    ]
    assert any(match["similarity"] < 1 for _, matches in expected for match in matches)
    assert_same_rows(
        find_benchmark_items(docs_df, benchmark_df, matching).select(
            "doc_id", "matches"
        ),
        expected,
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, matching)
    assert_same_rows(
        clean_df.select("doc_id", "matches"),
        [(doc_id, "old") for doc_id, matches in expected if not matches],
    )
    assert "Exchange" not in get_physical_plan(clean_df)


@pytest.mark.parametrize("size", [1, 40, 10_000])
@pytest.mark.parametrize("shortest_item", [0, 1, 2])
def test_bloom_prefilter_has_no_false_negatives(leaks, size, shortest_item):
    items = leaks[0][shortest_item:]
    texts = [text or "" for _, text in leaks[1]]
    prefilter = BloomPrefilter(size, 5, 0.8)
    assert not any(prefilter(pa.array(texts)).to_pylist())
    for batch in ([], items[:2], [(8, "too short")], items[2:]):
        prefilter.add(pa.array([text for _, text in batch], pa.string()))
    candidate_mask = prefilter(pa.array(texts)).to_pylist()
    assert all(
        is_candidate
        for is_candidate, text in zip(candidate_mask, texts)
        if find_all_matches(text, items, MatchConfig())
    )
    assert candidate_mask == [prefilter(pa.array([text]))[0].as_py() for text in texts]


def test_sharded_benchmark_does_not_stage_clean_documents(spark, monkeypatch, leaks):
    items = leaks[0][1:]
    rng = random.Random(3)
    staged_dfs = []
    original_stage = decontamination.stage
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 500)
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    clean_rows = [(doc_id, prose(rng, 300)) for doc_id in range(100, 300)]
    docs_df = make_documents(
        spark,
        [
            *clean_rows,
            *[(item_id, f"{prose(rng, 50)} {text}") for item_id, text in items],
        ],
    )
    assert_same_rows(
        drop_contaminated(
            docs_df, create_local_dataframe(spark, items, ITEM_SCHEMA)
        ).select("doc_id", "text"),
        clean_rows,
    )
    assert len(staged_dfs) > 2 and max(df.count() for df in staged_dfs) == len(items)


def test_sharded_benchmark_text_is_not_collected_to_driver(spark, monkeypatch, leaks):
    (items, rows), collected_columns, staged_dfs = leaks, [], []
    docs_df = make_documents(spark, rows)
    benchmark_df = create_local_dataframe(spark, items, ITEM_SCHEMA)
    original_to_arrow = type(docs_df).toArrow
    original_stage = decontamination.stage
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 200)
    monkeypatch.setattr(decontamination, "LOT_BYTES", 700, raising=False)
    monkeypatch.setattr(
        decontamination, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    monkeypatch.setattr(
        type(docs_df),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    result_df = find_benchmark_items(docs_df, benchmark_df)
    assert "text" not in collected_columns and len(staged_dfs) == 3
    expected = [
        (doc_id, find_all_matches(text, items, MatchConfig())) for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "matches"), expected)


@pytest.mark.parametrize("radius", [0, 7, 8, 20])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(60)]
    probes = [
        fingerprint ^ sum(1 << n for n in rng.sample(range(64), radius + extra_bits))
        for fingerprint in fingerprints
        for extra_bits in (0, 1)
    ]
    probes.append(
        fingerprints[0] ^ sum(1 << 8 * (bit % 8) + bit // 8 for bit in range(radius))
    )
    pairs = itertools.product(enumerate(probes), enumerate(fingerprints))
    expected = {
        (i, j)
        for (i, probe), (j, fingerprint) in pairs
        if (probe ^ fingerprint).bit_count() <= radius
    }
    actual = HammingIndex.of(np.array(fingerprints, np.uint64), radius).near(
        np.array(probes, np.uint64)
    )
    assert set(zip(*actual)) == expected


def test_sliding_window_simhash_matches_weighted_bit_majority():
    shingles = Shingles.of(pa.array([prose(random.Random(1), 60)]), 3)
    starts = [0, 1, 2, 9, 40]
    for start, actual in zip(
        starts, shingles.fingerprints(np.array(starts), 10).tolist()
    ):
        window = list(
            zip(shingles.hashes.tolist(), np.diff(shingles.weight_before).tolist())
        )[start : start + 10]
        votes = [sum(w if h >> bit & 1 else -w for h, w in window) for bit in range(64)]
        assert actual == sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_repeated_windows_are_deduplicated_before_verification(monkeypatch):
    items = [(1, "to be or not " * 10 + "to"), (2, "ha " * 20)]
    verified_windows = []
    original_similarities = Shingles.similarities
    texts = ["well " + "to be or not " * 100, "ha " * 300, "ha " * 300, "ha " * 19]
    matcher = Matcher(pa.table(list(zip(*items)), ["item_id", "text"]), 5, 0.8, 20)
    monkeypatch.setattr(
        Shingles,
        "similarities",
        lambda *args: verified_windows.extend(args[1]) or original_similarities(*args),
    )
    assert matcher(pa.array(texts)).to_pylist() == [
        find_all_matches(text, items, MatchConfig()) for text in texts
    ]
    assert len(verified_windows) < 10


@pytest.mark.parametrize("matching", [MatchConfig(2, 0.5, 64), MatchConfig(3, 0.8, 64)])
def test_similarities_are_exact_for_small_vocabulary(matching):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices(["a", "of", "then"], k=size))
        for size in (6, 9, 9, 25, 0, 5, 40, 90, 200)
    ]
    items = list(enumerate(texts[:4]))
    matcher = Matcher(
        pa.table(list(zip(*items)), ["item_id", "text"]), *astuple(matching)
    )
    actual = [
        sorted(matches, key=lambda match: match["item_id"])
        for matches in matcher(pa.array(texts)).to_pylist()
    ]
    assert actual == [find_all_matches(text, items, matching) for text in texts]


def test_detects_single_word_edits_and_near_complete_quotes(data_dir):
    items = read_table_rows(data_dir, "benchmark")
    matcher = Matcher(pa.Table.from_pylist(items), *astuple(MatchConfig()))
    prefilter = BloomPrefilter(100_000, 5, 0.8)
    prefilter.add(pa.array([item["text"] for item in items]))
    for item in items:
        words = re.findall(r"[^\W_]+", item["text"].lower())
        weights = [len(word.encode()) for word in words]
        # The edits and surrounding padding are synthetic test data.
        editable_positions = [
            pos for pos, weight in enumerate(weights) if 5 * weight < sum(weights)
        ]
        edits = itertools.product(
            editable_positions, [(["qqq"], 1), ([], 1), (["qqq"], 0)]
        )
        quotes = [
            words[:pos] + inserted + words[pos + num_deleted :]
            for pos, (inserted, num_deleted) in edits
        ]
        for start in (0, 1, 2):
            ends = [
                end
                for end in range(len(words) + 1)
                if 5 * sum(weights[start:end]) >= 4 * sum(weights)
            ]
            quotes += [words[start:end] for end in ends[:1]]
        texts = pa.array(
            [
                " ".join([*padding, *quote, *padding])
                for quote in quotes
                for padding in ([], ["zzz"] * 20)
            ]
        )
        assert all(
            item["item_id"] in [match["item_id"] for match in matches]
            for matches in matcher(texts).to_pylist()
        )
        assert all(prefilter(texts).to_pylist())
        assert matcher(
            pa.array([" ".join(words[: len(words) // 2] + ["zzz"] * 40)])
        ).to_pylist() == [[]]


def test_text_shorter_than_item_is_treated_as_single_window():
    words = prose(random.Random(4), 300).split()
    items = [(1, " ".join(words))]
    prefilter = BloomPrefilter(10_000, 5, 0.8)
    prefilter.add(pa.array([items[0][1]]))
    texts = [
        " ".join(variant)
        for variant in (
            words[:-1],
            words[:150] + words[160:],
            words[150:] + words[:140],
            words[:99],
        )
    ]
    actual = Matcher(pa.table(list(zip(*items)), ["item_id", "text"]), 5, 0.8, 20)(
        pa.array(texts)
    ).to_pylist()
    assert actual == [find_all_matches(text, items, MatchConfig()) for text in texts]
    assert (
        list(map(bool, actual))
        == prefilter(pa.array(texts)).to_pylist()
        == [True, True, True, False]
    )


def test_empty_tables(spark, leaks):
    items, rows = leaks
    assert drop_contaminated(
        make_documents(spark, rows), create_local_dataframe(spark, [], ITEM_SCHEMA)
    ).count() == len(rows)
    assert (
        find_benchmark_items(
            make_documents(spark, []), create_local_dataframe(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_detects_item_at_end_of_long_document(spark, leaks):
    items, _ = leaks
    docs_df = make_documents(
        spark, [(1, f"{prose(random.Random(0), 400_000)} {items[2][1]}")]
    )
    (match,) = (
        find_benchmark_items(docs_df, create_local_dataframe(spark, items, ITEM_SCHEMA))
        .select("matches")
        .first()
        .matches
    )
    assert tuple(match) == (2, 400_000, 400_040, 1.0)


def test_query_flags_contaminated_documents(spark, data_dir):
    items = read_table_rows(data_dir, "benchmark")
    result_pdf = queries.benchmark_contamination(spark, data_dir).toPandas()
    docs = read_table_rows(data_dir, "documents")
    exact_match_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    flagged_ids = set(result_pdf.doc_id[result_pdf.contaminated])
    assert (
        len(result_pdf) == len(docs)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
    )
    for doc in docs:
        if doc["doc_id"] in flagged_ids - exact_match_ids:
            assert find_all_matches(
                doc["text"], [tuple(item.values()) for item in items], MatchConfig()
            )
