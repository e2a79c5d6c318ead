"""Helpers for building small synthetic test corpora."""

import re

from pyspark.sql.functions import lit

from ebbline.session import create_local_dataframe

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "block",
    "digest",
    "size",
    "lot",
    "host",
    "template",
    "bytes",
    "count",
    "_row",
    "_salt",
    "a.b",
)

# Texts with no words, unusual whitespace, and multibyte (two- to four-byte) UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no break here\x00\x1f",
    "Ünï 茶碗 🙂 ß İ",
    "x" * 70_000,
]


def make_documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (id, text) tuples, adding columns whose names collide with operator internals."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return with_conflicting_columns(df)


def pages(spark, rows):
    """Build a DataFrame from (id, url, html) tuples, adding the conflicting columns."""
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).coalesce(3)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, num_words, alphabet="abcdefghijklmnop"):
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def prose(rng, num_words, alphabet="abcdefghijklmnop"):
    return " ".join(random_words(rng, num_words, alphabet))


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words
