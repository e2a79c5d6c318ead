"""Exact Jaccard similarity join of documents on word shingles, using prefix filtering (Xiao et al., 2008).

Each document is represented by its set of distinct shingles, with A-Z lowercased and words split on ASCII
whitespace. A text with fewer words than a shingle forms a single shingle. A null or blank text has an empty set
and matches nothing. Shingles are compared by their 64-bit hashes.

1. Identical texts are deduplicated first, so a large group of exact duplicates costs no more than one document.
2. Shingles are counted over the whole corpus, and each set is sorted rarest first. Similar sets must share a
   shingle within a short prefix. Most documents have a prefix of unique shingles and are pruned here.
3. Prefix entries are paired by shingle, in tiles of bounded size, subject to length, positional and suffix filters.
4. Each remaining candidate pair is verified once against both full sets.

Every row is treated as a separate document, even if its id is null or duplicated. Columns other than ``doc_id``
and ``text`` are ignored, whatever their names. Empty input produces an empty result.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from ebbline.errors import InvalidInputError
from ebbline.functions.columns import explode_range
from ebbline.llm.blocks import (
    answer,
    except_rows,
    stage_blocks,
    only_rows,
    apply_per_block,
    estimate_bucket_count,
)
from ebbline.llm.bucketed import stage_bucketed
from ebbline.llm.columns import doc_id
from ebbline.llm.components import connected_components
from ebbline.llm.joins import skew_join
from ebbline.llm.kernels.blocks import REQUEST_SCHEMA
from ebbline.llm.kernels.prefixes import (
    CANDIDATE_SCHEMA,
    ENTRY_SCHEMA,
    SHINGLE_SET_SCHEMA,
    PrefixFilter,
)
from ebbline.session import get_shuffle_partitions, create_local_dataframe
from ebbline.storage import materialize, stage

TILE_ENTRIES = 2048
_QUOTA_GROWTH = 32


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, without expanding exact duplicates into pairs.

    Attributes:
        links: ``left_id``, ``right_id`` and ``similarity`` for each similar pair of distinct texts.
        members: Each document's ``doc_id`` and its ``text_id``, the smallest id among documents with identical text.
    """

    links: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, shingle set size ``n_shingles``, and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. It is null only if all of those ids are null.
    """
    corpus = _Corpus.prepare(docs.select(doc_id(), "text"), shingle_words, threshold)
    return corpus.leaders().select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep a single row with the smallest id from each near-duplicate group, preserving all columns."""
    text_index = [name.lower() for name in docs.columns].index("text")
    aliases = [
        "text" if index == text_index else f"column_{index}"
        for index in range(len(docs.columns))
    ]
    corpus = _Corpus.prepare(
        docs.select("*", doc_id()).toDF(*aliases, "doc_id"), shingle_words, threshold
    )
    duplicates = corpus.leaders().filter(col("row") != col("leader.row")).select("row")
    return except_rows(corpus.blocks, duplicates).select(*aliases).toDF(*docs.columns)


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all similar pairs of distinct texts. For n near duplicates there are O(n^2); grouping needs only O(n)."""
    corpus = _Corpus.prepare(docs.select(doc_id(), "text"), shingle_words, threshold)
    entries = corpus.entries().withColumn("group", col("row"))
    candidates = corpus.candidates(
        skew_join(entries, _find_active_shingles(entries), "shingle"),
        math.inf,
        across=True,
    )
    ids = [
        least("left_id", "right_id").alias("left_id"),
        greatest("left_id", "right_id").alias("right_id"),
    ]
    links = corpus.verified(candidates).select(*ids, "similarity")
    return SimilarPairs(links, corpus.members.select("doc_id", "text_id"))


@dataclass(frozen=True)
class _Corpus:
    """Staged documents, each mapped to the canonical (``original``) row for its text, and those rows' shingle sets."""

    blocks: DataFrame
    members: DataFrame
    sets: DataFrame
    steps: PrefixFilter

    @classmethod
    def prepare(cls, docs: DataFrame, shingle_words: int, threshold: float) -> _Corpus:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise InvalidInputError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        digest = unhex(sha2(coalesce("text", lit("")), 256))
        blocks = stage_blocks(
            docs.withColumns({"digest": digest, "text_bytes": octet_length("text")}),
            "text",
        )

        rows = blocks.select("row", "doc_id", "digest")
        canonical = rows.groupBy("digest").agg(F.min(_rank()).alias("first"))
        canonical = canonical.select(
            "digest",
            col("first.row").alias("original"),
            col("first.doc_id").alias("text_id"),
        )
        members = stage(skew_join(rows, canonical, "digest").drop("digest"))
        duplicates = members.filter(col("row") != col("original")).select("row")
        unique_docs = except_rows(
            blocks.select("block", "row", "doc_id", "text"), duplicates
        )

        prefix_filter = PrefixFilter(
            shingle_words,
            Fraction(threshold).limit_denominator(10**6),
            estimate_bucket_count(blocks),
        )
        frequencies = answer(
            apply_per_block(
                unique_docs,
                lambda block: prefix_filter.count_shingles(block),
                REQUEST_SCHEMA,
            ),
            prefix_filter.tally,
        )
        sets = apply_per_block(
            unique_docs,
            lambda block, replies: prefix_filter.order_sets(block, replies),
            SHINGLE_SET_SCHEMA,
            frequencies,
        )
        return cls(blocks, members, stage_bucketed(sets, "block"), prefix_filter)

    def leaders(self) -> DataFrame:
        """Return each row with its shingle set size and the id and row of its group's representative (``leader``)."""
        texts = self.sets.select("row", "doc_id", col("size").alias("n_shingles"))
        texts = materialize(_with_group(texts, self._roots()))
        leaders = texts.groupBy("group").agg(F.min(_rank()).alias("leader"))
        texts = skew_join(texts, leaders, "group").select(
            col("row").alias("original"), "n_shingles", "leader"
        )
        rows = skew_join(self.members, materialize(texts), "original")
        return rows.withColumn(
            "leader", when(col("n_shingles") > 0, col("leader")).otherwise(_rank())
        )

    def entries(self) -> DataFrame:
        """Return the prefix entries of all shingle sets that could have a match."""
        candidate_sets = self.sets.filter(col("shared").isNotNull()).select(
            "row", "size", "shared"
        )
        prefix_filter = self.steps
        return stage(
            candidate_sets.mapInArrow(
                lambda batches: prefix_filter.prefix_entries(batches), ENTRY_SCHEMA
            )
        )

    def candidates(self, entries: DataFrame, quota: float, across: bool) -> DataFrame:
        """Return the distinct row pairs that pass the filters. ``more`` is set if the quota truncated the search."""
        sort_keys = [
            "shingle",
            "tile",
            desc("indexed"),
            "major",
            col("position") / col("size"),
            "row",
        ]
        tiles = _assign_tiles(entries, across).repartition(
            get_shuffle_partitions(entries.sparkSession), "shingle", "tile"
        )
        prefix_filter = self.steps
        pairs = tiles.sortWithinPartitions(*sort_keys).mapInArrow(
            lambda batches: prefix_filter.candidates(quota, batches), CANDIDATE_SCHEMA
        )
        return materialize(
            pairs.groupBy("left", "right").agg(F.max("more").alias("more"))
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their ids and Jaccard similarity."""
        joined = pairs
        for side in ("left", "right"):
            sets = only_rows(self.sets, pairs.select(side)).select(
                "row", "doc_id", "size", "shared"
            )
            joined = skew_join(
                joined,
                sets.toDF(side, f"{side}_id", f"{side}_size", f"{side}_set"),
                side,
                keys=pairs,
            )
        overlap = size(array_intersect("left_set", "right_set")).cast("long")
        total_size = col("left_size") + col("right_size")
        numerator, denominator = self.steps.threshold.as_integer_ratio()
        matches = joined.filter(
            (numerator + denominator) * overlap >= numerator * total_size
        )
        return matches.select(
            "left",
            "right",
            "left_id",
            "right_id",
            (overlap / (total_size - overlap)).alias("similarity"),
        )

    def _roots(self) -> DataFrame:
        """Compute the similarity graph's connected components without enumerating all pairs within a group.

        Each iteration generates up to a quota of candidates per entry from other groups, verifies the new pairs and
        merges the groups. The quota grows, and the loop ends only once an iteration has covered every remaining pair.
        """
        spark = self.sets.sparkSession
        entries = self.entries()
        columns = entries.columns
        roots = create_local_dataframe(spark, [], "node long, root long")
        checked_pairs = create_local_dataframe(spark, [], "left long, right long")
        for iteration in itertools.count():
            entries = _with_group(entries.select(*columns), roots)
            entries = stage(entries) if iteration else entries
            shingles = _find_active_shingles(entries)
            max_entries = shingles.agg(F.max("entries")).first()[0]
            if max_entries is None:
                break
            entries = skew_join(entries, shingles, "shingle")
            candidates = self.candidates(
                entries, _QUOTA_GROWTH**iteration, across=iteration > 0
            )
            new_pairs = materialize(
                candidates.drop("more").join(
                    checked_pairs, ["left", "right"], "left_anti"
                )
            )
            edges = materialize(self.verified(new_pairs).select("left", "right"))
            if edges.count():
                roots = connected_components(roots.union(edges))
            if (iteration > 0 or max_entries <= TILE_ENTRIES) and candidates.filter(
                "more"
            ).count() == 0:
                break
            checked_pairs = checked_pairs.union(new_pairs)
        return roots


def _rank() -> Column:
    """Build a sort key that orders rows by id, nulls last."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row")


def _with_group(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "row"), "row", "left")
    return joined.withColumn("group", coalesce("root", "row")).drop("root")


def _find_active_shingles(entries: DataFrame) -> DataFrame:
    """Return the shingles that could still connect two groups, with their entry count and largest group."""
    groups = entries.groupBy("shingle", "group").agg(
        count("*").alias("entries"), F.max("indexed").alias("indexed")
    )
    shingles = groups.groupBy("shingle").agg(
        F.sum("entries").alias("entries"),
        F.max(struct("entries", "group")).alias("largest"),
        F.max("indexed").alias("indexed"),
    )
    return materialize(
        shingles.filter("indexed AND entries > largest.entries").drop("indexed")
    )


def _assign_tiles(entries: DataFrame, across: bool) -> DataFrame:
    """Split each shingle's entries into parts, and replicate them to one ``tile`` per pair of parts to compare.

    Parts of the largest group need no comparison with each other. Without ``across``, each part is compared only
    with itself.
    """
    in_largest_group = (col("group") == col("largest.group")) & (
        col("largest.entries") > 1
    )
    minor_parts = ceil((col("entries") - col("largest.entries")) / TILE_ENTRIES)
    major_parts = ceil(col("largest.entries") / TILE_ENTRIES)
    is_split = col("entries") > TILE_ENTRIES
    entry_hash = xxhash64("shingle", "row")
    part = (
        when(~is_split, 0)
        .when(in_largest_group, minor_parts + pmod(entry_hash, major_parts))
        .otherwise(pmod(entry_hash, minor_parts))
    )
    n_replicas = (
        when(~is_split, 1)
        .when(in_largest_group, minor_parts)
        .otherwise(minor_parts + major_parts)
    )
    split_entries = entries.withColumns({"major": in_largest_group, "part": part})
    split_entries = split_entries.withColumn(
        "other", explode_range(0, n_replicas - 1) if across else col("part")
    )
    tile = shiftleft(least("part", "other"), 32) + greatest("part", "other")
    return split_entries.withColumn("tile", tile).drop(
        "entries", "largest", "part", "other"
    )
