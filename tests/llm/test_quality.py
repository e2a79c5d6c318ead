"""Tests for the quality classifier's held-out performance and training sample limits."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ebbline.llm import quality, queries
from ebbline.llm.kernels.subwords import NGrams
from ebbline.llm.quality import (
    QualityTrainingConfig,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from ebbline.session import create_local_dataframe
from tests.awkward_data import write_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    get_physical_plan,
    sigmoid,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_two_class_texts(seed, n_docs):
    """Generate texts whose words rarely repeat, so only character features separate odd IDs from even IDs."""
    rng = random.Random(seed)
    return [
        (doc_id, prose(rng, 30, "aeéioulmnr" if doc_id % 2 else "aeéiouxzq#"))
        for doc_id in range(n_docs)
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        make_documents(spark, make_two_class_texts(1, 60)),
        create_local_dataframe(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA),
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    scores = queries.quality_scores(spark, data_dir)
    labels = read_table_rows(data_dir, "labels")
    labeled = scores.toPandas().merge(pd.DataFrame(labels))
    assert list(labeled.held_out) == [is_held_out(doc_id) for doc_id in labeled.doc_id]
    test_set = labeled[labeled.held_out]
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() > 0.9
    assert pairwise_auc(test_set.score, test_set.quality) > 0.98

    flipped_labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    write_table(tmp_path, "labels", flipped_labels, data_dir)
    reordered_docs = [
        {**row, "lang": None}
        for row in reversed(read_table_rows(data_dir, "documents"))
    ]
    write_table(tmp_path, "documents", reordered_docs, data_dir)
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_character_ngrams_generalize_to_unseen_words(spark, model):
    docs = make_documents(spark, make_two_class_texts(2, 100)).withColumn(
        "score", lit("kept")
    )
    filtered = filter_by_quality(docs, model)
    assert_same_rows(filtered, docs.where("doc_id % 2 = 1"))
    assert "Exchange" not in get_physical_plan(filtered)


def test_score_is_softmax_of_mean_pooled_embedding(spark, tiny_blocks, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *make_two_class_texts(3, 6),
        (None, "la la la"),
        (None, "la la la"),
    ]
    scores = score_quality(
        make_documents(spark, rows).withColumn("score", lit("old")), model
    ).toPandas()
    for row in scores.itertuples():
        buckets, weights = NGrams.of(
            pa.array([row.text or ""]), len(model.vectors)
        ).shares()
        neg_logit, pos_logit = weights @ model.vectors[buckets] @ model.output
        assert row.score == pytest.approx(
            sigmoid(pos_logit - neg_logit), abs=1e-4
        ) and row.predicted == (row.score >= 0.5)
    # "né" has 8 features: the word, its space-padded 4-gram, five shorter n-grams and the end-of-text marker.
    assert list(NGrams.of(pa.array(["né", "", "a a"]), 99).sums(np.ones(99))) == [
        8,
        1,
        10,
    ]


def test_training_sample_is_capped_per_class_and_excludes_invalid_labels(spark):
    rows = (
        [(doc_id, "x" * (10 if doc_id % 2 else 40)) for doc_id in range(50)]
        + [(7, "x" * 10)] * 99
        + [(51, "x" * 999)]
    )
    invalid_labels = [(60, 0), (60, 1), (61, 2), (62, None), (None, 1)]
    labels = create_local_dataframe(
        spark,
        [(doc_id, doc_id % 2) for doc_id, _ in rows] + invalid_labels,
        LABEL_SCHEMA,
    )
    docs = make_documents(
        spark, rows + [(doc_id, "doubtful") for doc_id, _ in invalid_labels]
    )
    sample = quality._sample_training_texts(
        docs,
        labels,
        QualityTrainingConfig(max_training_rows=12, max_training_bytes=200),
    )
    assert sorted(sample["label"].to_pylist()) == [0] * 2 + [1] * 6
    assert (
        len(quality._sample_training_texts(docs, labels, QualityTrainingConfig())) == 51
    )


def test_handles_single_class_and_empty_training_sets(spark):
    docs = make_documents(spark, make_two_class_texts(4, 8))
    negative_only_model = fit_quality(
        docs,
        create_local_dataframe(
            spark, [(doc_id, 0) for doc_id in range(8)], LABEL_SCHEMA
        ),
    )
    assert filter_by_quality(docs, negative_only_model).count() == 0
    untrained = fit_quality(
        docs.limit(0), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert set(
        score_quality(docs, untrained).select("score", "predicted").collect()
    ) == {(0.5, 1)}
    assert score_quality(docs.limit(0), untrained).collect() == []
