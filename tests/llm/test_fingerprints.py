"""Test algebraic properties of fingerprints and compare similarity estimates with exact paragraph overlap."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import concat_ws, lit

from ebbline.llm.fingerprints import (
    remove_paragraphs,
    add_paragraphs,
    merge_fingerprints,
    fingerprint,
    fingerprint_similarity,
)
from ebbline.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, apply_random_edits, prose
from tests.support import get_physical_plan


def test_fingerprints_match_iff_paragraph_multisets_match(spark, tiny_blocks):
    paragraphs = [str(i) for i in range(10_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n\n",
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "b\na\nb",
        "a b",
        "a\nb ",
        "one",
    ]
    texts += ["\n".join(paragraphs), "\n".join(reversed(paragraphs)), "a\n" * 2**16]
    result_df = make_documents(spark, [(None, text) for text in texts]).withColumn(
        "print", fingerprint("text")
    )
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.collect()
    multisets = [
        frozenset(Counter(filter(None, (row.text or "").split("\n"))).items())
        for row in rows
    ]
    fingerprints = [bytes(row.print) for row in rows]
    assert (
        len(set(zip(multisets, fingerprints)))
        == len(set(multisets))
        == len(set(fingerprints))
        == 12
    )
    assert fingerprints[0] == bytes(1024)
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []


def test_incremental_updates_match_recomputed_fingerprint(spark):
    rows = [
        ("a\nb\nb\nc", "b\nc", "d\n\né", "é\na\nd\nb"),
        (None, "x", "x", ""),
        ("a", None, None, "a"),
    ]
    edits_df = create_local_dataframe(
        spark, rows, "old string, deleted string, inserted string, new string"
    )
    updated = add_paragraphs(
        remove_paragraphs(fingerprint("old"), "deleted"), "inserted"
    )
    merge_matches_concat = merge_fingerprints(
        fingerprint("old"), fingerprint("new")
    ) == fingerprint(concat_ws("\n", "new", "old"))
    null_is_identity = merge_fingerprints(
        lit(None).cast("binary"), fingerprint("new")
    ) == fingerprint("new")
    assert set(
        edits_df.select(
            updated == fingerprint("new"), merge_matches_concat, null_is_identity
        ).collect()
    ) == {(True, True, True)}
    with pytest.raises(PythonException, match="1024 bytes"):
        edits_df.select(add_paragraphs(lit(b"short"), "new")).collect()


def test_similarity_estimates_length_weighted_paragraph_overlap(spark):
    rng = random.Random(2)
    rows = [(None, "", 1.0), ("a", "", 0.0), ("a\nb", "b\na", 1.0)]
    for _ in range(200):
        common, left_only, right_only = (
            [prose(rng, rng.randint(3, 60)) for _ in range(rng.randrange(8))]
            for _ in "abc"
        )
        overlap_ratio = len("".join(common)) / len(
            "".join([*common, *left_only, *right_only, "end"])
        )
        rows.append(
            (
                "\n".join([*common, *left_only, "end"]),
                "\n".join(right_only + common),
                overlap_ratio,
            )
        )
    pairs_df = create_local_dataframe(
        spark, rows, "one string, other string, share double"
    )
    result_pdf = pairs_df.select(
        "share",
        fingerprint_similarity(fingerprint("one"), fingerprint("other")).alias(
            "estimate"
        ),
    ).toPandas()
    errors = result_pdf.estimate - result_pdf.share
    assert list(errors[:3]) == [0, 0, 0] and result_pdf.estimate.between(0, 1).all()
    assert np.sqrt(np.mean(errors**2)) < 0.04 and errors.abs().max() < 0.15


def weighted_shingles(paragraph):
    words = paragraph.split()
    return Counter(
        {tuple(words[pos : pos + 3]): len(word) + 1 for pos, word in enumerate(words)}
    )


def test_similarity_reflects_edits_within_paragraph(spark):
    rng = random.Random(3)
    rows = [("a b  c", " a\tb c\r", 1.0), (" ", "", 1.0)]
    for num_edits in range(200):
        left = prose(rng, rng.randint(300, 400))
        right = " ".join([*apply_random_edits(rng, left.split(), num_edits), "end"])
        rows.append(
            (
                left,
                right,
                (weighted_shingles(left) & weighted_shingles(right)).total()
                / (weighted_shingles(left) | weighted_shingles(right)).total(),
            )
        )
    left = fingerprint("one")
    right = fingerprint("other")
    pairs_df = create_local_dataframe(
        spark, rows, "one string, other string, share double"
    )
    result_pdf = pairs_df.select(
        "share",
        fingerprint_similarity(left, right).alias("estimate"),
        (left == right).alias("same"),
    ).toPandas()
    errors = result_pdf.estimate - result_pdf.share
    assert (
        list(errors[:2]) == [0, 0]
        and not result_pdf.same.any()
        and result_pdf.share.min() < 0.3
    )
    assert np.sqrt(np.mean(errors**2)) < 0.04 and errors.abs().max() < 0.15
