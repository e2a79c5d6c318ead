"""Classify document quality with supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A document's
embeddings are averaged, and a softmax layer turns the mean into a probability. The model is trained on a bounded
sample of labelled documents, then scores each full text without a shuffle. Features come from the text only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from ebbline.errors import InvalidInputError
from ebbline.llm.columns import doc_id, apply_text_udf, sanitize_text
from ebbline.llm.kernels.subwords import SubwordModel
from ebbline.llm.sampling import bottom_k_sample
from ebbline.storage import materialize

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters for the quality classifier.

    Attributes:
        max_training_rows: The maximum number of training documents; each class is capped at half of it.
        max_training_bytes: The maximum size of the training text, also half per class. Documents are never truncated.
        buckets: The number of hash buckets for n-gram embeddings.
        dimensions: The embedding size.
        epochs: The number of stochastic gradient descent epochs.
        rate: The initial learning rate.
        seed: The random seed for sampling, weight initialization and example order.
    """

    max_training_rows: int = 4000
    max_training_bytes: int = 24 << 20
    buckets: int = 1 << 18
    dimensions: int = 8
    epochs: int = 6
    rate: float = 0.5
    seed: int = 0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> SubwordModel:
    """Train a classifier on the documents that have a ``quality`` (0 or 1) in ``labels``, joined on ``doc_id``.

    Null ids, other label values and ids with conflicting labels are excluded, and rows are deduplicated. With only
    one class the model favours that class for every text; with no labelled documents it scores every text 0.5.
    """
    if (
        min(training.max_training_rows, training.buckets) < 2
        or min(training.dimensions, training.epochs) < 1
    ):
        raise InvalidInputError(
            "training needs two rows, two buckets, one dimension and one epoch at least"
        )
    sample = _sample_training_texts(docs, labels, training)
    return SubwordModel.fit(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        training.buckets,
        training.dimensions,
        training.epochs,
        training.rate,
        training.seed,
    )


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Rows are scored independently, and null text is treated as empty. Existing columns with these names are replaced.
    """
    scored = docs.withColumn("score", apply_text_udf(model.scorer(), pa.float64()))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def filter_by_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return the rows that :func:`score_quality` classifies as high quality, unchanged."""
    return docs.filter(apply_text_udf(model.scorer(), pa.float64()) >= THRESHOLD)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, training: QualityTrainingConfig
) -> pa.Table:
    """Collect a bottom-k sample of each class within the row and byte limits. Only sampled texts are shuffled."""
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy(doc_id())
    label_ranges = labels_by_doc.agg(
        F.min("quality").cast("int").alias("label"), F.max("quality").alias("highest")
    )
    texts = docs.select(doc_id(), sanitize_text()).withColumn(
        "lot", xxhash64(lit(training.seed), "doc_id", "text")
    )
    max_class_rows = training.max_training_rows // 2
    max_class_bytes = training.max_training_bytes // 2
    sizes = texts.select("doc_id", "lot", octet_length("text").alias("size")).distinct()
    eligible = materialize(
        sizes.join(label_ranges.filter("label = highest"), "doc_id").select(
            "lot", "label", "size"
        )
    )

    class_samples = []
    for label in (0, 1):
        candidates = eligible.filter(
            (col("label") == label) & (col("size") <= max_class_bytes)
        )
        sample = bottom_k_sample(candidates, max_class_rows)
        class_samples.append(
            sample.filter(np.cumsum(sample["size"].to_numpy()) <= max_class_bytes)
        )
    sampled_hashes = broadcast(
        docs.sparkSession.createDataFrame(
            pa.concat_tables(class_samples), eligible.schema
        )
    )
    return (
        texts.join(sampled_hashes, "lot")
        .select("lot", "label", "text")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
