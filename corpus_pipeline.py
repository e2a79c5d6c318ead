"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their
names. Null text is treated as empty, every row is evaluated regardless of its id, duplicate rows are removed
unless they contain no words, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ebbline.llm.decontamination import drop_contaminated
from ebbline.llm.jaccard import drop_near_duplicates
from ebbline.llm.pii import build_training_examples, fit_tagger, redact_personal_data
from ebbline.llm.quality import fit_quality, filter_by_quality
from ebbline.llm.queries import training_pieces
from ebbline.llm.session import repartition_texts
from ebbline.sources.tables import read_table
from ebbline.storage import join_path, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects."""
    return filter_by_quality(
        repartition_texts(docs), fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(
        repartition_texts(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_personal_data(
        repartition_texts(docs), fit_tagger(build_training_examples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments packed into 2,048-token sequences."""
    return training_pieces(repartition_texts(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. By default, results are kept
    in the cluster's shared scratch directory until the application ends.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        result_df = stage_fn(spark, docs, sf_dir)
        result_df.write.parquet(join_path(base_dir, stage_name))
        docs = spark.read.schema(result_df.schema).parquet(
            join_path(base_dir, stage_name)
        )
    return docs
