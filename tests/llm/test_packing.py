"""Test that packing preserves each document's token IDs and Hilbert ordering clusters similar documents."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ebbline.errors import InvalidInputError
from ebbline.llm import queries
from ebbline.llm.kernels import tokens
from ebbline.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, prose, random_words
from tests.support import read_table_rows


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def assert_contiguous(pieces_pdf, sequence_length):
    global_offsets = pieces_pdf.sequence_id * sequence_length + pieces_pdf.offset
    assert list(global_offsets) == [0, *np.cumsum(pieces_pdf.length)[:-1]]
    assert (pieces_pdf.length > 0).all() and (
        pieces_pdf.offset + pieces_pdf.length <= sequence_length
    ).all()
    assert pieces_pdf.curve_key.is_monotonic_increasing


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = tokens.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_preserves_token_ids_of_every_row(
    spark, monkeypatch, tiny_blocks, tiny_slices, name, by_word
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ, é ́ <|endoftext|>x \x85 1,5",
        *["same words"] * 30,
    ]
    rows = [
        *enumerate(texts + [prose(rng, rng.randrange(200)) for _ in range(20)]),
        (3, "one"),
        (None, "no id"),
    ]
    pieces_df = pack_documents(
        make_documents(spark, rows), tokenizer_file(name), 1, 64, by_word=by_word
    )
    pieces_pdf = (
        pieces_df.toArrow()
        .to_pandas(integer_object_nulls=True)
        .sort_values(["sequence_id", "offset"])
    )
    assert_contiguous(pieces_pdf, 64)
    reconstructed = Counter()
    for _, doc_pieces in pieces_pdf.groupby((pieces_pdf.start == 0).cumsum()):
        assert list(doc_pieces.start) == [
            0,
            *np.cumsum(doc_pieces.length)[:-1],
        ] and set(doc_pieces.doc_tokens) == {doc_pieces.length.sum()}
        reconstructed[doc_pieces.doc_id.iloc[0], b"".join(doc_pieces.ids)] += 1
    expected = encode_texts(tokenizer_file(name), [text for _, text in rows])
    assert reconstructed == Counter(
        (doc_id, token_ids.tobytes()) for (doc_id, _), token_ids in zip(rows, expected)
    )


@pytest.mark.parametrize("words, last_length", [(10, 8), (11, 4)])
def test_pads_last_sequence_only_if_length_is_not_power_of_two(
    spark, words, last_length
):
    pieces_df = pack_documents(
        make_documents(spark, [(5, "a " * words)]), tokenizer_file(), 1, 8, by_word=True
    )
    full_sequence, last_sequence = (
        assemble_sequences(pieces_df, 7, 8).orderBy("sequence_id").collect()
    )
    (token_ids,) = encode_texts(tokenizer_file(), ["a " * words])
    assert list(np.frombuffer(full_sequence.ids + last_sequence.ids, "<u4")) == [
        *token_ids,
        *[7] * (8 + last_length - len(token_ids)),
    ]
    assert (last_sequence.n_tokens, last_sequence.offsets, last_sequence.doc_ids) == (
        words - 7,
        [0],
        [5],
    )


def test_hilbert_ordering_clusters_documents_by_topic(spark):
    rng = random.Random(6)
    topic_vocabularies = [random_words(rng, 30) for _ in range(10)]
    rows = [
        (doc_id, " ".join(rng.choices(topic_vocabularies[doc_id % 10], k=300)))
        for doc_id in range(300)
    ]
    pieces_df = pack_documents(
        make_documents(spark, rows), tokenizer_file(), 1, by_word=True
    ).where("start = 0")
    topic_ids = (
        pieces_df.orderBy("sequence_id", "offset").select("doc_id").toPandas().doc_id
        % 10
    )
    assert (topic_ids.diff() == 0).mean() > 0.7


def test_accepts_empty_input_and_rejects_by_word_for_whitespace_sensitive_tokenizer(
    spark,
):
    assert (
        pack_documents(make_documents(spark, []), tokenizer_file(), 1).collect() == []
    )
    with pytest.raises(InvalidInputError, match="white space"):
        pack_documents(
            make_documents(spark, []),
            tokenizer_file("byte_bpe_50k.json"),
            1,
            by_word=True,
        )


def test_query_checksums_match_tokenizer_output(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    token_ids_by_doc = dict(
        zip(
            [row["doc_id"] for row in rows],
            encode_texts(tokenizer_file(), [row["text"] for row in rows]),
        )
    )
    pieces_pdf = (
        queries.packed_pieces(spark, data_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert_contiguous(pieces_pdf, 2048)
    assert pieces_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in pieces_pdf.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
