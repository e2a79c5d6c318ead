"""Detect documents that contain benchmark items, to keep evaluation data from leaking into training data.

A sliding window of each item's length moves over every document, one word at a time. Each window gets a 64-bit
SimHash (Charikar, 2002), a multi-index over the item fingerprints returns all candidates within a Hamming radius, and
candidates are verified by the exact weighted Jaccard similarity of the two shingle multisets. Case, punctuation and
line breaks are ignored. A document shorter than the item is a single window. The index is shipped to the executors,
so the corpus is never shuffled.

For short items, a single changed word alters too many shingles for this to work. Items are therefore also compared
word by word wherever a document shares enough shingles with them, and count as quoted if the matched fraction of their
weight reaches the threshold. A quote may cover part of the item, substitute words, and insert or delete one word. It
must contain at least one complete shingle.

A large benchmark stays on the executors and is indexed in partitions. A Bloom filter over all partitions first prunes
documents that cannot match. Only the remaining candidates are staged, and each is routed to the partitions it shares a
shingle with. The corpus is then scanned twice regardless of the partition count, and the result is the same.

Null and empty texts match nothing, and neither do items with fewer words than a shingle. Items are deduplicated by
text, keeping the smallest ``item_id``. Each document row is evaluated independently, regardless of its ID.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    octet_length,
    pmod,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ebbline.errors import InvalidInputError
from ebbline.functions.columns import explode_range
from ebbline.llm.columns import apply_text_udf, sanitize_text
from ebbline.llm.joins import skew_join
from ebbline.llm.kernels.arrays import make_chunked, split_batches
from ebbline.llm.kernels.simhash import (
    MATCHES_TYPE,
    BLOOM_CHUNK_SCHEMA,
    Matcher,
    BloomPrefilter,
    united_pieces,
)
from ebbline.operators.ordering import running_totals
from ebbline.session import get_shuffle_partitions
from ebbline.storage import materialize, stage

# Larger benchmarks are indexed in partitions of this size.
MAX_INDEX_BYTES = 8 << 20
MAX_BLOOM_FILTER_BYTES = 64 << 20
# Texts routed to one index partition are salted into groups of about this size to spread them across tasks.
LOT_BYTES = 16 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum weighted Jaccard similarity, and minimum fraction of an item's weight in a quote.
        radius: Maximum Hamming distance between candidate fingerprints. An exact copy of an item is always found.
            At a similarity of 0.8 about ten bits differ, and fewer than one window in a thousand exceeds 20.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 20


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``matches`` column with the best window for each ``benchmark`` item (``item_id``, ``text``) found.

    A match has ``item_id``, the window's ``start`` and ``end`` word offsets (end exclusive) and its ``similarity``.
    Ties go to the first window. If no window reaches the threshold, the best quote is reported, with the matched
    fraction of the item as its similarity. An existing ``matches`` column is replaced; all others are preserved.
    """

    def append_matches(df: DataFrame, matches: Column) -> DataFrame:
        return df.withColumn("matches", sort_array(concat("matches", matches)))

    return _match_and_apply(
        docs.withColumn("matches", array().cast(from_arrow_type(MATCHES_TYPE))),
        benchmark,
        config,
        append_matches,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows for which :func:`find_benchmark_items` finds a match, leaving the rest unchanged."""
    return _match_and_apply(
        docs, benchmark, config, lambda df, matches: df.where(F.size(matches) == 0)
    )


def _match_and_apply(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the documents and their matches. It must leave rows with no matches unchanged."""
    if (
        config.shingle_words < 1
        or not 0 < config.threshold <= 1
        or not 0 <= config.radius <= 64
    ):
        raise InvalidInputError(
            f"{config} needs a word per shingle, a threshold in (0, 1] and a radius of 0 to 64"
        )
    items = materialize(
        benchmark.groupBy(sanitize_text()).agg(
            F.min("item_id").cast("long").alias("item_id")
        )
    )
    size = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    if size <= MAX_INDEX_BYTES:
        return transform(
            docs,
            apply_text_udf(Matcher(items.toArrow(), *astuple(config)), MATCHES_TYPE),
        )

    offsets = running_totals(items, [xxhash64("text")], {"end": octet_length("text")})
    partitions = materialize(
        offsets.select(
            ceil(col("end") / MAX_INDEX_BYTES).alias("part"), "item_id", "text"
        )
    )
    bloom_filter = _build_bloom_filter(partitions, size, config)
    may_match = apply_text_udf(bloom_filter, pa.bool_())
    candidates = stage(docs.where(may_match))
    digest = unhex(sha2(sanitize_text(), 256))
    texts = stage(candidates.select(digest.alias("digest"), sanitize_text()).distinct())

    join_key, matches_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "matches")
    )
    matches = materialize(
        _find_matches_by_partition(texts, partitions, bloom_filter, config)
    ).toDF(join_key, matches_col)
    result = candidates.withColumn(join_key, digest).join(matches, join_key, "left")
    result = transform(
        result, coalesce(matches_col, array().cast(from_arrow_type(MATCHES_TYPE)))
    )
    return docs.where(~may_match).union(stage(result.drop(join_key, matches_col)))


def _build_bloom_filter(
    items: DataFrame, size: int, config: MatchConfig
) -> BloomPrefilter:
    """Build a Bloom filter over ``size`` bytes of items. Executors set and merge the bits; only those are collected."""
    filter_args = (
        min(size, MAX_BLOOM_FILTER_BYTES),
        config.shingle_words,
        config.threshold,
    )

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = BloomPrefilter(*filter_args)
        for batch in split_batches(batches, "text"):
            partial_filter.add(batch["text"])
        yield partial_filter.pieces()

    num_partitions = min(
        math.ceil(size / MAX_INDEX_BYTES), get_shuffle_partitions(items.sparkSession)
    )
    schema = from_arrow_schema(BLOOM_CHUNK_SCHEMA)
    bloom_filter = BloomPrefilter(*filter_args)
    chunks = (
        items.select("text")
        .repartition(num_partitions, "text")
        .mapInArrow(build_partial_filter, schema)
    )
    bloom_filter.add_pieces(
        chunks.groupBy("offset").applyInArrow(united_pieces, schema).toArrow()
    )
    return bloom_filter


def _find_matches_by_partition(
    texts: DataFrame,
    partitions: DataFrame,
    bloom_filter: BloomPrefilter,
    config: MatchConfig,
) -> DataFrame:
    """Return the ``digest`` and matches of each matching text. Every match shares a shingle with its item."""
    hashes = apply_text_udf(bloom_filter.known_shingles, pa.list_(pa.int64())).alias(
        "hashes"
    )
    shingle = explode(array_distinct("hashes")).alias("shingle")
    text_shingles = materialize(
        texts.select("digest", hashes).select("digest", shingle)
    )
    index = partitions.select("part", hashes).select("part", shingle)
    index = materialize(
        index.groupBy("shingle").agg(collect_set("part").alias("parts"))
    )
    routes = (
        skew_join(text_shingles, index, "shingle")
        .select("digest", explode("parts").alias("part"))
        .distinct()
    )
    routed = materialize(routes.join(texts, "digest"))

    salt_counts = broadcast(
        routed.groupBy("part").agg(
            ceil(F.sum(octet_length("text")) / LOT_BYTES).alias("lots")
        )
    )
    salted = routed.join(salt_counts, "part").withColumn(
        "salt", pmod(xxhash64("digest"), col("lots"))
    )
    replicated = materialize(partitions.join(salt_counts, "part")).withColumn(
        "salt", explode_range(0, col("lots") - 1)
    )

    def match_group(group: pa.Table, items: pa.Table) -> pa.Table:
        matches = make_chunked(Matcher(items, *astuple(config)))(
            group["text"].combine_chunks()
        )
        return pa.table({"digest": group["digest"], "matches": matches})

    schema = from_arrow_schema(
        pa.schema({"digest": pa.binary(), "matches": MATCHES_TYPE})
    )
    cogrouped = (
        salted.drop("lots")
        .groupBy("part", "salt")
        .cogroup(replicated.drop("lots").groupBy("part", "salt"))
    )
    matched = cogrouped.applyInArrow(match_group, schema).where(F.size("matches") > 0)
    return matched.groupBy("digest").agg(flatten(collect_list("matches")))
