"""Find and remove duplicate passages by prefix doubling (based on Karp, Miller and Rosenberg, 1972).

A window can repeat only if both its halves do, so only the shortest windows are compared exhaustively. Each later
level doubles the length of the remaining candidates, until none are left or the target length is reached. Texts
stay in their blocks. Each level shuffles one hash per distinct candidate and block, and returns one flag for each.

Texts are split on ASCII whitespace without normalization, and a null text has no words. Each row is a separate
document. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from ebbline.errors import InvalidInputError
from ebbline.llm.blocks import (
    answer,
    stage_blocks,
    apply_per_block,
    estimate_bucket_count,
)
from ebbline.llm.columns import doc_id
from ebbline.llm.kernels.blocks import REQUEST_SCHEMA
from ebbline.llm.kernels.doubling import (
    DEDUPLICATED_SCHEMA,
    RepeatedWindowFinder,
    EarlierWindowFinder,
    remove_matched_windows,
    find_rows_with_repeats,
)
from ebbline.storage import stage


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, initial_window_words: int = 4
) -> DataFrame:
    """Remove each word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input. Repeats within a document, or between rows with the same id,
    are kept. Null ids sort last. Doubling stops at ``window_words``, where the two halves may overlap, because
    every word of a longer repeat is already covered by its windows.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word index ranges (end
        exclusive), and ``text``, the remaining words joined by single spaces.
    """
    blocks, num_buckets = _stage_documents(
        docs, min(window_words, initial_window_words)
    )
    shorter_lengths = itertools.takewhile(
        lambda length: length < window_words, _doubling_lengths(initial_window_words)
    )
    levels = [
        *[
            RepeatedWindowFinder(length, num_buckets, short_keys=True)
            for length in shorter_lengths
        ],
        EarlierWindowFinder(window_words, num_buckets),
    ]
    *_, (last_level, replies) = _run_levels(blocks, levels)
    return apply_per_block(
        blocks,
        lambda block, block_replies: remove_matched_windows(
            last_level, block, block_replies
        ),
        DEDUPLICATED_SCHEMA,
        replies,
    )


def longest_repeats(docs: DataFrame, initial_window_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and ``repeat_words``: its largest doubling length with a repeated window, or 0.

    The window may recur in any document, including the same one. The longest repeated passage is shorter than
    twice the result, which helps when choosing ``window_words`` for a corpus.
    """
    blocks, num_buckets = _stage_documents(docs, initial_window_words)

    def find_repeats_at_level(
        level: RepeatedWindowFinder, replies: DataFrame
    ) -> DataFrame:
        schema = "row long, length long"
        return apply_per_block(
            blocks,
            lambda block, block_replies: find_rows_with_repeats(
                level, block, block_replies
            ),
            schema,
            replies,
        )

    level_results = _run_levels(
        blocks,
        (
            RepeatedWindowFinder(length, num_buckets)
            for length in _doubling_lengths(initial_window_words)
        ),
    )
    max_lengths = (
        reduce(DataFrame.union, itertools.starmap(find_repeats_at_level, level_results))
        .groupBy("row")
        .agg(F.max("length").alias("n"))
    )
    with_lengths = blocks.select("row", "doc_id").join(max_lengths, "row", "left")
    return with_lengths.select("doc_id", coalesce("n", lit(0)).alias("repeat_words"))


def _stage_documents(docs: DataFrame, shortest: int) -> tuple[DataFrame, int]:
    if shortest < 1:
        raise InvalidInputError("a window needs at least one word")
    blocks = stage_blocks(
        docs.select(doc_id(), "text", octet_length("text").alias("text_bytes")), "text"
    )
    return blocks.drop("text_bytes"), estimate_bucket_count(blocks)


def _doubling_lengths(initial_length: int) -> Iterator[int]:
    return (initial_length << step for step in itertools.count())


def _run_levels(
    blocks: DataFrame, levels: Iterable[RepeatedWindowFinder]
) -> Iterator[tuple[RepeatedWindowFinder, DataFrame]]:
    """Yield each level with its staged replies, stopping after the first level with no matches."""
    previous_level = replies = None
    for level in levels:
        replies = stage(
            answer(_build_requests(blocks, level, previous_level, replies), level.tally)
        )
        yield level, replies
        if not replies.agg(F.sum("hits")).first()[0]:
            return
        previous_level = level


def _build_requests(
    blocks: DataFrame,
    level: RepeatedWindowFinder,
    previous_level: RepeatedWindowFinder | None,
    replies: DataFrame | None,
) -> DataFrame:
    if previous_level is None:
        return apply_per_block(
            blocks, lambda block: level.first_request(block), REQUEST_SCHEMA
        )
    return apply_per_block(
        blocks,
        lambda block, block_replies: level.next_request(
            previous_level, block, block_replies
        ),
        REQUEST_SCHEMA,
        replies,
    )
