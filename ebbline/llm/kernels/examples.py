"""Generate labelled PII training examples from unlabelled text. All inserted values are randomly generated."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa

from ebbline.llm.kernels.personal_data import Span, luhn_remainder, find_pattern_spans
from ebbline.llm.kernels.tagging import TRAINING_CHARACTERS

EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)

# Formats for each kind of PII and, under None, for hard negatives that only resemble PII. The placeholders are # for
# a digit, N for a number up to 255, W for a word, T for a top-level domain, X for a hexadecimal group, H for a long
# hexadecimal string, U for uppercase letters and digits, and P for punctuation.
_VALUE_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W##@W-W.T",
        "W+W@W.W.T",
        "W [at] W [dot] T",
        "W(at)W(dot)T",
        "W.W[at]W.T",
        "W (at) W.T",
        "W @ W.T",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "X:X:X:X:X:X:X:X",
        "2001:X:X::X",
        "fe80::X:X:X:X",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "####.####.####.####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    None: (
        "#",
        "##",
        "###.",
        "####",
        "#####",
        "######",
        "#.#.",
        "#.##.#",
        "v#.#",
        "19##-0#-1#",
        "20##-1#-2#",
        "1#/0#/20##",
        "2#.0#.19##",
        "19##-20##",
        "1#:##",
        "0#:##:##",
        "20##-0#-1# 1#:##",
        "$#,###.##",
        "#,###,###",
        "##%",
        "#.#######",
        "N N N",
        "N, N, N",
        "(19##)",
        "[##]",
        "W=H",
        'W = "H"',
        "H",
        "U",
        "@W",
        "W.T",
        "W.W",
        "https://W.T/W/####",
        "W at W",
        "WP WP",
        "P",
        "W | W",
        "W::W",
        "W_W#",
    ),
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
_LONG_NUMBER = re.compile(r"(?:[0-9][ ().:/-]{0,2}){7}")
_NUMBER_OR_AT = re.compile("[0-9@]")


def generate_examples(
    batches: Iterable[pa.RecordBatch], samples_per_text: int
) -> Iterator[pa.RecordBatch]:
    """Yield short excerpts of each text, labelled by pattern matching, most with a synthetic value inserted."""
    for batch in batches:
        examples = []
        for text, seed in zip(batch["text"].to_pylist(), batch["lot"].to_pylist()):
            rng, spans, match = (
                random.Random(seed),
                find_pattern_spans(text),
                _NUMBER_OR_AT.search(text),
            )
            match_offsets = [span.start for span in spans[:samples_per_text]] + (
                [match.start()] if match else []
            )
            examples += [
                _extract_excerpt(text, spans, offset - rng.randrange(40))
                for offset in match_offsets
            ]
            for _ in range(samples_per_text):
                excerpt = _extract_excerpt(
                    text, spans, rng.randrange(-20, max(1, len(text) - 40))
                )
                examples.append(
                    excerpt
                    if excerpt[1] or rng.random() < 0.1
                    else _insert_synthetic_values(excerpt[0], rng)
                )
        yield pa.record_batch(
            [[text for text, _ in examples], [spans for _, spans in examples]],
            EXAMPLE_SCHEMA,
        )


def _extract_excerpt(
    text: str, spans: list[Span], start: int
) -> tuple[str, list[Span]]:
    """Return the excerpt at ``start`` with its spans, or an empty one if it contains an unlabelled long number."""
    start = max(start, 0)
    excerpt = text[start : start + TRAINING_CHARACTERS]
    overlapping = [
        span for span in spans if span.end > start and span.start < start + len(excerpt)
    ]
    clipped_spans = [
        Span(kind, max(span_start - start, 0), min(span_end - start, len(excerpt)))
        for kind, span_start, span_end in overlapping
    ]
    unlabelled = excerpt
    for _, span_start, span_end in clipped_spans:
        unlabelled = (
            unlabelled[:span_start]
            + "_" * (span_end - span_start)
            + unlabelled[span_end:]
        )
    return ("", []) if _LONG_NUMBER.search(unlabelled) else (excerpt, clipped_spans)


def _insert_synthetic_values(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert one or two synthetic values at a word boundary near the start, and return the text and its PII spans."""
    insert_at = text.rfind(" ", 0, rng.randrange(50)) + 1
    head, spans = text[:insert_at], []
    for kind in rng.choices(
        list(_VALUE_FORMATS), (3, 2, 2, 3, 5), k=rng.choice((1, 1, 2))
    ):
        prefix, suffix = rng.choice(
            [("", " ")] * 8
            + [("", ". "), ("", ", "), ("", "\n"), ("(", ") "), ("<", "> ")]
        )
        value = _generate_value(kind, rng)
        if kind:
            spans.append(Span(kind, len(head + prefix), len(head + prefix + value)))
        head += prefix + value + suffix
    augmented = head.rstrip() if rng.random() < 0.1 else head + text[insert_at:]
    return augmented[:TRAINING_CHARACTERS], spans


def _generate_value(kind: str | None, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "W": lambda: rng.choice((str, str, str, str.title))(
            random_string(string.ascii_lowercase, 2, 9)
        ),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "X": lambda: random_string("0123456789abcdef", 2, 4),
        "H": lambda: random_string("0123456789abcdef", 16, 40),
        "U": lambda: random_string(string.ascii_uppercase + string.digits, 6, 20),
        "P": lambda: rng.choice(string.punctuation) * rng.randint(1, 3),
    }
    value = "".join(
        generators[char]() if char in generators else char
        for char in rng.choice(_VALUE_FORMATS[kind])
    )
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder(re.sub("[^0-9]", "", value[:-1]) + "0") % 10
        )
    return value
