"""Order-independent document fingerprints that can be updated incrementally, without rereading the document.

Each paragraph is hashed to a vector of 256 lanes, and a fingerprint is the sum of these vectors modulo 2**32 (a
lattice hash, after Bellare and Micciancio, 1997). Texts with the same multiset of paragraphs have the same
fingerprint. Inserting a paragraph adds its vector and deleting one subtracts it.

32 lanes hold the SHAKE128 digest of the whole paragraph, so any change is detected. The rest are hashed from its
word trigrams, so an edited paragraph stays close to the original. The width protects against accidental
collisions, not against a deliberate collision attack.

A paragraph is a non-empty line, compared byte for byte. A null or empty text has the zero fingerprint, and a null
fingerprint is treated as zero. All functions here are row-wise column expressions: they need no shuffle and do not
affect other columns.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ebbline.llm.kernels import multiset
from ebbline.llm.kernels.arrays import make_chunked


def fingerprint(text: Column | str) -> Column:
    """Compute the 1,024-byte fingerprint of a text."""
    return _apply_arrow_udf(make_chunked(multiset.fingerprints), "binary", text)


def merge_fingerprints(left: Column | str, right: Column | str) -> Column:
    """Return the fingerprint of the combined paragraphs of two fingerprinted texts."""
    return _apply_arrow_udf(multiset.added, "binary", left, right)


def add_paragraphs(current: Column | str, paragraphs: Column | str) -> Column:
    """Update a fingerprint for the insertion of the text ``paragraphs`` at any paragraph boundary."""
    return merge_fingerprints(current, fingerprint(paragraphs))


def remove_paragraphs(current: Column | str, paragraphs: Column | str) -> Column:
    """Update a fingerprint for the deletion of the text ``paragraphs``. Insertions and deletions commute."""
    return _apply_arrow_udf(
        multiset.subtracted, "binary", current, fingerprint(paragraphs)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the word trigram overlap of two texts, from 0 to 1, using only their fingerprints.

    Equal fingerprints score exactly 1, as do texts whose paragraphs differ only in whitespace. Otherwise the
    estimate has a standard error below 0.04 and weights each trigram by the square of its frequency.
    """
    return _apply_arrow_udf(multiset.likenesses, "double", left, right)


def _apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    return arrow_udf(func, return_type)(*inputs)
