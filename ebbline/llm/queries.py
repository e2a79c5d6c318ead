"""Predefined queries that apply each operator to a full table in a data directory."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    substring_index,
    transform,
)

from ebbline.llm.decontamination import find_benchmark_items
from ebbline.llm.extraction import extract_main_text
from ebbline.llm.jaccard import near_duplicate_groups
from ebbline.llm.kernels.personal_data import PII_KINDS
from ebbline.llm.packing import pack_documents
from ebbline.llm.pii import build_training_examples, find_personal_data, fit_tagger
from ebbline.llm.quality import fit_quality, score_quality
from ebbline.llm.session import repartition_texts
from ebbline.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from ebbline.llm.substrings import remove_repeated_passages
from ebbline.llm.warc import (
    write_page_archive,
    sha1_hex_to_base32,
    get_header_field,
    read_archive,
)
from ebbline.sources.tables import read_table
from ebbline.storage import new_scratch_path

SHARD_BYTES = 16 << 20
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, and score every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_quality(repartition_texts(docs), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return the pieces with a checksum of their token ids."""
    pieces = training_pieces(
        repartition_texts(read_table(spark, data_dir, "documents")), tokenizer_dir
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word-level tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, sequence_tokens=2048, by_word=True
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return the metadata of each record."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    write_page_archive(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    records = read_archive(spark, archive_dir)
    warc_header = substring_index(col("record").cast("string"), "\r\n\r\n", 1).alias(
        "header"
    )
    records = records.select(
        warc_header,
        octet_length("payload").alias("size"),
        sha1("payload").alias("sha1"),
    )
    return records.select(
        get_header_field("Page-ID").cast("long").alias("page_id"),
        col("size").cast("long").alias("payload_bytes"),
        sha1_hex_to_base32(col("sha1")).alias("payload_digest"),
        get_header_field("WARC-Type").alias("record_type"),
        get_header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text, and read back their shard assignments."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARD_BYTES)
    return write_shards(
        sharded, output_dir or new_scratch_path(spark, "shards")
    ).select("doc_id", *SHARD_COLUMNS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that also occur in an earlier document, and return a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest that cover only the pattern matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagged = find_personal_data(
        repartition_texts(docs), fit_tagger(build_training_examples(docs))
    )
    tagged = tagged.withColumn("base", F.filter("spans", lambda span: ~span.learned))
    counts = [
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}')))").alias(
            f"n_{kind}"
        )
        for kind in PII_KINDS
    ]
    digest = sha2(_format_spans("base"), 256).alias("base_sha256")
    return tagged.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matched items and the highest similarity."""
    docs = repartition_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(repartition_texts(read_table(spark, data_dir, "pages")))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _format_spans(spans: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
