"""Tests for PII detection: regexes against reference patterns, and the tagger against brute force and held-out data.

All addresses and numbers in these tests are synthetic.
"""

import dataclasses
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from ebbline.llm import queries
from ebbline.llm.kernels import tagging
from ebbline.llm.kernels.lstm_crf import Network
from ebbline.llm.kernels.personal_data import (
    PII_KINDS,
    Span,
    find_candidate_positions,
    is_plausible,
    find_pattern_spans,
)
from ebbline.llm.kernels.tagging import Tagger, resolve_overlapping_spans
from ebbline.llm.pii import (
    TaggerTrainingConfig,
    build_training_examples,
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from ebbline.session import create_local_dataframe
from ebbline.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111111111111111"
FRAGMENTS = [
    *"@..+- (_é1٣",
    "a",
    "x.y",
    "255",
    "256",
    "0007",
    "1.2.3.4",
    "+49 30 ",
    CARD,
]
PII_VARIANTS = {
    "email": [
        "ann@example.org",
        "é @ ü.de",
        "ann [AT] example [dot] org",
        "ann{at)example.org",
    ],
    "ip": ["1.2.3.4", "1[.]2.3[.]4", "::1", "a:B:c:d:e:f:a:1", "fe80::a%eth"],
    "card": [CARD, "0" * 12, " and\n".join(CARD)],
    "phone": ["5550147", "(212) 555-0147", "0/1.2-3 (4)   5 6"],
}


def reference_pii_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            checksum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and checksum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            spans += [(kind, *match.span())] * is_valid[kind]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, small_data_dir):
    return fit_tagger(
        build_training_examples(read_table(spark, small_data_dir, "documents"))
    )


@pytest.fixture
def small_network():
    rng = np.random.default_rng(0)
    initial_weights = Network.untrained(
        np.arange(5), np.ones((3, 3), bool), 2, 3, 0
    ).weights
    return Network(
        *[weight + rng.normal(0, 0.5, weight.shape) for weight in initial_weights]
    )


@pytest.fixture
def batch_sizes(monkeypatch):
    """Record the number of windows in each batch passed to ``Network.decode``."""
    sizes, original_decode = [], Network.decode

    def decode_spy(network, scores):
        sizes.append(scores.shape[2])
        return original_decode(network, scores)

    monkeypatch.setattr(Network, "decode", decode_spy)
    return sizes


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
@settings(max_examples=1500, deadline=None, database=None)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_patterns_avoid_catastrophic_backtracking_on_long_runs():
    assert (
        find_pattern_spans(
            "a" * 10**6 + "@ " + "7" * 10**6 + " x " + "0" * 9000 + "1.2.3.4"
        )[0].kind
        == "ip"
    )


def test_decoding_and_loss_match_brute_force_enumeration(small_network):
    symbols = np.array([[0, 3, 1, 2, 1]]).T
    paths = list(itertools.product(range(3), repeat=5))
    scores = small_network.emissions(symbols) - [[3.5], [0], [0]]
    totals = np.array(
        [
            scores[range(5), p, 0].sum()
            + small_network.transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
    )
    assert tuple(small_network.decode(scores)[:, 0]) == paths[totals.argmax()]
    losses = [
        small_network.loss_and_gradients(symbols, np.array([path]).T)[0]
        for path in paths
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(small_network):
    symbols = np.array([[0, 3, 1, 2, 1], [2, 2, 0, 4, 4]]).T
    tags = np.array([[0, 1, 2, 2, 0], [1, 2, 0, 0, 0]]).T
    loss, gradients = small_network.loss_and_gradients(symbols, tags)
    for weight, gradient in zip(small_network.weights, gradients, strict=True):
        for index in np.ndindex(weight.shape):
            weight[index] += 1e-7
            numerical_gradient = (
                small_network.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-7
            weight[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_padding_does_not_change_emission_scores(small_network):
    unpadded, padded = (
        small_network.emissions(np.array([symbols]).T)
        for symbols in ([0, 3, 1], [0, 3, 1, 4, 4])
    )
    np.testing.assert_allclose(padded[:3], unpadded)


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    rng = random.Random(1)
    examples = build_training_examples(
        make_documents(spark, [(doc_id, prose(rng, 40)) for doc_id in range(50)]), 1500
    ).toArrow()
    votes = tagger._votes(examples["text"].combine_chunks())
    n_correct = 0
    n_expected = 0
    n_predicted = 0
    for i, row in enumerate(examples.to_pylist()):
        expected = {
            Span(**span) for span in row["spans"] if span["end"] < len(row["text"])
        }
        predicted = {
            span
            for span in resolve_overlapping_spans(row["text"], votes[i])
            if span.end < len(row["text"])
        }
        n_correct = n_correct + len(expected & predicted)
        n_expected = n_expected + len(expected)
        n_predicted = n_predicted + len(predicted)
    assert (
        n_expected > 500
        and n_correct / n_expected > 0.85
        and n_correct / n_predicted > 0.9
    )


def test_redacts_pattern_and_learned_spans_without_false_positives(
    spark, tiny_blocks, tagger
):
    cases = {
        "write to ann.lee@mail.example.org or 茶碗": "write to [EMAIL] or 茶碗",
        "🙂 call us on (212) 555-0147 today": "🙂 call us on [PHONE] today",
        "the host 2001:db8:85a3::7334 is down": "the host [IP] is down",
        "ask annlee [at] example [dot] org about it": "ask [EMAIL] about it",
        f"paid with {CARD} from 10.0.0.7 today": "paid with [CARD] from [IP] today",
    }
    non_pii = [
        *EDGE_CASE_TEXTS,
        "version 2.0. of 2024-03-11 cost $1,250.00",
        f"order {CARD[:-1]}2 on 10.0.0.700 at noon",
    ]
    docs = make_documents(
        spark, [(None, text) for text in [*cases, *cases, *non_pii]]
    ).withColumn("spans", lit("old"))
    redacted = redact_personal_data(docs, tagger)
    assert redacted.columns == docs.columns and "Exchange" not in get_physical_plan(
        redacted
    )
    assert_same_rows(
        redacted.select("text"),
        [[text] for text in [*cases.values(), *cases.values(), *non_pii]],
    )
    spans_by_text = {
        row.text: [tuple(span) for span in row.spans]
        for row in find_personal_data(docs, tagger).collect()
    }
    assert [spans_by_text[text] for text in list(cases)[:2]] == [
        [("email", 9, 33, False)],
        [("phone", 13, 27, True)],
    ]


def test_span_is_detected_once_regardless_of_window_boundaries(tagger):
    filler = prose(random.Random(2), 200)
    offsets = range(420, 530)
    texts = [f"{filler[: offset - 1]} 212-555-0147 {filler}" for offset in offsets]
    actual = tagger.spans(pa.array(texts)).to_pylist()
    assert actual == [
        [{"kind": "phone", "start": offset, "end": offset + 12, "learned": True}]
        for offset in offsets
    ]


@given(st.lists(st.sampled_from([*FRAGMENTS, ":", "[.]", "(at)"]), max_size=8))
@settings(max_examples=300, deadline=None, database=None)
def test_plausible_values_contain_a_candidate_position_in_any_context(fragments):
    context = "".join(fragments)
    for kind, values in PII_VARIANTS.items():
        for value in values:
            assert is_plausible(kind, value)
            assert any(
                0 <= pos - len(context) < len(value)
                for pos in find_candidate_positions(context + value + context)
            )


def test_windows_without_pii_candidates_are_not_decoded(tagger, batch_sizes):
    filler = "the weather was fine all day " * 400
    texts = [
        filler,
        f"in 1999 at 10:30 {filler}",
        f"{filler[:203]}212-555-0147 {filler}",
        "",
    ]
    actual = tagger.spans(pa.array(texts)).to_pylist()
    assert actual == [
        [],
        [],
        [{"kind": "phone", "start": 203, "end": 215, "learned": True}],
        [],
    ]
    assert sum(batch_sizes) == 1


@pytest.mark.parametrize("window, margin", [(512, 32), (40, 4), (16, 6)])
def test_prefiltering_windows_does_not_change_spans(
    monkeypatch, tagger, window, margin
):
    rng = random.Random(3)
    fragments = [*FRAGMENTS, *itertools.chain(*PII_VARIANTS.values())]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    for _ in range(600):
        texts.append(
            " ".join(
                f"{prose(rng, rng.randrange(90))} {rng.choice(fragments)}"
                for _ in range(3)
            )
        )
    tagger = dataclasses.replace(tagger, window=window, margin=margin)
    actual = tagger.spans(pa.array(texts)).to_pylist()
    monkeypatch.setattr(
        tagging,
        "_have_clues",
        lambda texts, bounds, begins, ends: np.ones(len(begins), bool),
    )
    assert actual == tagger.spans(pa.array(texts)).to_pylist()
    assert any(span["learned"] for spans in actual for span in spans)


def test_span_crossing_windows_without_candidates_is_decoded_in_few_batches(
    batch_sizes,
):
    card_only_tagger = Tagger.fit(pa.table({}), hidden=2, steps=0, rate=0.0, seed=0)
    card_only_tagger.network.bias[2 * PII_KINDS.index("card") + 2] = 10
    text = ("x" * 2000).join(CARD)
    actual = card_only_tagger.spans(
        pa.array(["no digits", text, "none here"])
    ).to_pylist()
    assert actual == [
        [],
        [{"kind": "card", "start": 0, "end": len(text), "learned": True}],
        [],
    ]
    assert len(batch_sizes) <= 3


def test_spans_stay_aligned_with_null_empty_and_duplicate_rows(
    spark, tiny_blocks, tagger
):
    phone_text = "call us on (212) 555-0147 today"
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in (phone_text, *EDGE_CASE_TEXTS)
    ]
    actual = find_personal_data(make_documents(spark, rows), tagger).select(
        "doc_id", "text", size("spans")
    )
    assert_same_rows(
        actual, [[doc_id, text, int(text == phone_text)] for doc_id, text in rows]
    )
    assert tagger.spans(pa.array([], pa.string())).to_pylist() == []


def test_overlap_resolution_merges_partial_spans_and_maximizes_total_score():
    text = f"{'a' * 90}@example.org 212-555-0147 10.0.0.7"
    partial = [(Span("email", 0, 70), 7.0), (Span("email", 40, 102), 6.0)]
    conflicting = [
        (Span("phone", 103, 118), 5.0),
        (Span("phone", 103, 115), 4.0),
        (Span("ip", 116, 124), 2.0),
    ]
    assert resolve_overlapping_spans(text, partial + conflicting) == [
        ("email", 0, 102),
        ("phone", 103, 115),
        ("ip", 116, 124),
    ]
    assert not any(is_plausible(kind, "plain words") for kind in PII_KINDS)


def test_falls_back_to_patterns_without_valid_training_examples(spark):
    untrained = fit_tagger(build_training_examples(make_documents(spark, [])))
    docs = make_documents(spark, [(1, "212-555-0147 or a@b.org")])
    assert (
        redact_personal_data(docs, untrained).first().text == "212-555-0147 or [EMAIL]"
    )
    assert find_personal_data(docs.limit(0), untrained).collect() == []
    rows = [
        (None, None),
        (
            "abc",
            [
                None,
                ("name", 0, 1),
                ("ip", -1, 2),
                ("ip", 1, None),
                ("ip", 7, 9),
                ("ip", 1, 99),
            ],
        ),
    ]
    malformed = create_local_dataframe(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    assert all(
        np.isfinite(weight).all()
        for weight in fit_tagger(
            malformed, TaggerTrainingConfig(steps=2)
        ).network.weights
    )


def test_query_returns_reference_spans_with_few_extras(
    spark, data_dir, monkeypatch, tagger
):
    monkeypatch.setattr(queries, "fit_tagger", lambda examples: tagger)
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    actual = queries.personal_data_spans(spark, data_dir).collect()
    n_docs_with_extras = 0
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_docs_with_extras += row.spans != ",".join(serialized_spans)
    assert len(actual) == len(texts) and n_docs_with_extras <= len(texts) / 100
