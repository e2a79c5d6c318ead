"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Patterns with checksum validation detect the common formats. A character-level bidirectional LSTM with CRF
transitions adds what they miss: national phone formats, obfuscated addresses, IPv6, and back-to-back numbers. It
decodes overlapping windows, whose spans are then reconciled across the full text and validated. A window is skipped
only if no tag sequence in it could produce a valid span. The model is trained on a bounded sample and applied
without a shuffle.

Rows are processed independently, regardless of id, and a null or empty text has no spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ebbline.llm.columns import apply_text_udf, sanitize_text
from ebbline.llm.kernels.examples import EXAMPLE_SCHEMA, generate_examples
from ebbline.llm.kernels.personal_data import PII_KINDS
from ebbline.llm.kernels.tagging import (
    SPANS_TYPE,
    WINDOW_SCHEMA,
    Tagger,
    training_windows,
)
from ebbline.llm.sampling import bottom_k_sample
from ebbline.storage import materialize


@dataclass(frozen=True)
class TaggerTrainingConfig:
    """Training hyperparameters for the PII tagger.

    Attributes:
        max_windows: The maximum number of 80-character training windows, half with spans and half without.
        hidden: The hidden state size in each direction.
        steps: The number of gradient steps.
        rate: The initial learning rate.
        seed: The random seed for sampling, weight initialization and batching.
    """

    max_windows: int = 16_000
    hidden: int = 16
    steps: int = 600
    rate: float = 0.02
    seed: int = 0


def fit_tagger(
    examples: DataFrame, training: TaggerTrainingConfig = TaggerTrainingConfig()
) -> Tagger:
    """Train a tagger on ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end`` in code points.

    Spans with a null field, a negative start or an unknown kind are ignored, and windows are deduplicated.
    With no examples, the tagger returns only the pattern matches.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: span.kind.isin(*PII_KINDS)
        & (span.start >= 0)
        & (span.end > span.start),
    )
    labelled = examples.select(
        sanitize_text(), coalesce(valid_spans, array()).alias("spans")
    )
    sample_hash = xxhash64(lit(training.seed), "symbols", "tags")
    windows = materialize(
        labelled.mapInArrow(training_windows, WINDOW_SCHEMA)
        .distinct()
        .withColumn("lot", sample_hash)
    )
    strata = [windows.where(col("positive") == positive) for positive in (True, False)]
    sample = pa.concat_tables(
        [bottom_k_sample(stratum, training.max_windows // 2) for stratum in strata]
    )
    return Tagger.fit(
        sample, training.hidden, training.steps, training.rate, training.seed
    )


def build_training_examples(docs: DataFrame, num_examples: int = 12_000) -> DataFrame:
    """Generate about ``num_examples`` synthetic labelled examples from an unlabelled corpus.

    Examples are excerpts of hash-sampled documents. Existing PII is labelled by the patterns, and random values are
    injected in many formats, including hard negatives such as dates, versions and keys, which stay unlabelled.
    """
    texts = docs.select(sanitize_text()).withColumn("lot", xxhash64("text"))
    sampled_hashes = bottom_k_sample(
        materialize(texts.select("lot").distinct()), max(1, num_examples // 4)
    )
    sampled_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sampled_hashes, "lot long")), "lot"
    ).distinct()
    examples_per_text = math.ceil(num_examples / max(1, len(sampled_hashes)))
    return materialize(
        sampled_texts.mapInArrow(
            lambda batches: generate_examples(batches, examples_per_text),
            from_arrow_schema(EXAMPLE_SCHEMA),
        )
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``, an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and a ``learned`` flag.

    Spans are sorted by start, then in ``PII_KINDS`` order. Pattern matches are always included, and may overlap
    if their kinds differ. An existing ``spans`` column is replaced; all other columns are preserved.
    """
    return docs.withColumn("spans", apply_text_udf(tagger.spans, SPANS_TYPE))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. "[EMAIL]". Nulls and texts without PII are unchanged."""
    return docs.withColumn(
        "text", coalesce(apply_text_udf(tagger.redacted, pa.string()), "text")
    )
