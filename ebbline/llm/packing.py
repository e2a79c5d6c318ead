"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed word vector is projected to a few dimensions, and the documents are range-sorted by their
Hilbert curve index in that space. Their token ids are concatenated in this order and split into sequences, all
of which are full except the last. Only keys and lengths are sorted; the token ids stay in their blocks.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from ebbline.errors import InvalidInputError
from ebbline.llm.blocks import Batches, block_id, map_into_blocks, apply_per_block
from ebbline.llm.columns import doc_id, sanitize_text
from ebbline.llm.kernels.tokens import (
    PIECE_SCHEMA,
    TOKENIZED_SCHEMA,
    Encoder,
    split_at_sequence_boundaries,
    tokenize,
)
from ebbline.llm.kernels.words import Words
from ebbline.operators.ordering import running_totals

_WHITE_SPACE_PROBE = " Two  words,\tthen\r\nit's 42 more.\n"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_token_id: int,
    sequence_tokens: int = 2048,
    dimensions: int = 4,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, assigning each token to exactly one piece of one sequence.

    A null or empty text yields only the end token. Each row is a separate document, even if its id is null or
    duplicated; ties on the curve key are broken by document id. Other columns are ignored, and empty input
    produces no pieces.

    Args:
        docs: The documents to pack.
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver; it is broadcast to the executors.
        end_token_id: The token id appended to each document.
        sequence_tokens: The sequence length in tokens.
        dimensions: The number of Hilbert curve dimensions, from 1 to 16.
        by_word: Encode each distinct word only once, which is several times faster. Requires a tokenizer that
            splits on whitespace and discards it; tokenizers that fail a check on a probe text are rejected.

    Returns:
        One row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids`` as little-endian uint32
        values, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``curve_key``.
    """
    if sequence_tokens < 1 or not 1 <= dimensions <= 16:
        raise InvalidInputError(
            "a sequence needs a token, and the curve 1 to 16 dimensions"
        )
    blocks = _tokenize_into_blocks(
        docs, tokenizer_file, end_token_id, dimensions, by_word
    )
    sort_keys = [col("curve_key"), coalesce("doc_id", lit(0)), col("row")]
    end_offsets = running_totals(
        blocks.drop("ids", "block"), sort_keys, {"end": col("doc_tokens")}
    )
    start_offsets = end_offsets.select(
        block_id("row").alias("block"),
        "row",
        (col("end") - col("doc_tokens")).alias("place"),
    )
    return apply_per_block(
        blocks,
        lambda block, offsets: split_at_sequence_boundaries(
            block, offsets, sequence_tokens
        ),
        PIECE_SCHEMA,
        start_offsets,
    )


def assemble_sequences(
    pieces: DataFrame, pad_token_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Aggregate pieces into rows of ``sequence_id``, ``n_tokens``, per-piece ``offsets`` and ``doc_ids``, and ``ids``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded_ids = rpad(
        token_ids,
        (4 * padded_length).cast("int"),
        lit(pad_token_id.to_bytes(4, "little")),
    )
    boundary_cols = col("parts.offset").alias("offsets"), col("parts.doc_id").alias(
        "doc_ids"
    )
    return sequences.select(
        "sequence_id", "n_tokens", *boundary_cols, padded_ids.alias("ids")
    )


def _tokenize_into_blocks(
    docs: DataFrame,
    tokenizer_file: str,
    end_token_id: int,
    dimensions: int,
    by_word: bool,
) -> DataFrame:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word:
        probe = pa.array([_WHITE_SPACE_PROBE])
        encodings = [
            Encoder(tokenizer_json, per_word).encode(probe, Words.split(probe))[0]
            for per_word in (True, False)
        ]
        if not np.array_equal(*encodings):
            raise InvalidInputError(
                "this tokenizer depends on white space, so it cannot be applied word by word"
            )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"], by_word)
        return tokenize(batches, worker_cache["encoder"], end_token_id, dimensions)

    return map_into_blocks(
        docs.select(doc_id(), sanitize_text()),
        tokenize_batches,
        TOKENIZED_SCHEMA,
        "ids",
    )
