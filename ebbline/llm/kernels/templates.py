"""Validate a layout's equivalence classes against its pages, and compute text statistics for the slots between tokens."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa

from ebbline.llm.kernels.arrays import split_batches
from ebbline.llm.kernels.markup import OPEN, TEXT, Page

_INT_LIST_TYPE = pa.list_(pa.int32())
OUTLINE_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "counts": _INT_LIST_TYPE,
        "prose": _INT_LIST_TYPE,
        "linked": _INT_LIST_TYPE,
    }
)
EVIDENCE_SCHEMA = pa.schema(
    {
        "layout": pa.int64(),
        "ordered": pa.struct(
            {"tokens": pa.list_(pa.int64()), "support": pa.int64(), "total": pa.int64()}
        ),
        "slot": pa.int64(),
        "n": pa.int64(),
        "prose": pa.int64(),
        "linked": pa.int64(),
    }
)


def outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's tokens, token counts (set only at the first occurrence), and text block sizes."""
    for batch in split_batches(batches, "html"):
        rows = []
        for layout, markup in zip(
            batch["layout"].to_pylist(), batch["html"].to_pylist()
        ):
            page = Page(markup)
            counts = Counter(page.tokens)
            sizes = [block.prose for block in page.blocks], [
                block.linked for block in page.blocks
            ]
            rows.append(
                (
                    layout,
                    page.tokens,
                    [counts.pop(token, 0) for token in page.tokens],
                    *sizes,
                )
            )
        yield pa.record_batch(list(map(list, zip(*rows))), OUTLINE_SCHEMA)


def element_tokens(markups: pa.Array) -> pa.Array:
    """Return the distinct start tag tokens of each page."""
    tags = [
        sorted({element.path | OPEN for element in Page(markup).elements})
        for markup in markups.to_pylist()
    ]
    return pa.array(tags, pa.list_(pa.int64()))


def evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch into page counts per valid class token order and text statistics per slot."""
    for batch in batches:
        layout_cache, order_counts, slot_stats = (
            {},
            Counter(),
            defaultdict(lambda: [0, 0, 0]),
        )
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tokens", "prose", "linked")
        ]
        for layout, classes_json, tokens, prose, linked in zip(
            batch["layout"].to_pylist(), batch["classes"], *columns
        ):
            if layout not in layout_cache:
                classes = json.loads(classes_json.as_py())
                layout_cache[layout] = classes, {
                    token: idx
                    for idx, eq_class in enumerate(classes)
                    for token in eq_class["tokens"]
                }
            (classes, class_by_token), tokens = layout_cache[layout], tokens.tolist()
            for class_idx, order in find_valid_token_orders(
                tokens, classes, class_by_token
            ).items():
                order_counts[
                    layout,
                    order,
                    classes[class_idx]["support"],
                    classes[class_idx]["total"],
                ] += 1
            text_slots = [
                (slot, token)
                for slot, token in zip(tokens, tokens[1:])
                if token & 3 == TEXT
            ]
            for (slot, token), prose_size, link_size in zip(
                text_slots, prose.tolist(), linked.tolist()
            ):
                if slot in class_by_token and token not in class_by_token:
                    sums = slot_stats[layout, slot]
                    sums[:] = sums[0] + 1, sums[1] + prose_size, sums[2] + link_size
        rows = [
            (layout, tuple(ordered), None, num_pages, 0, 0)
            for (layout, *ordered), num_pages in order_counts.items()
        ]
        rows += [
            (layout, None, slot, *sums) for (layout, slot), sums in slot_stats.items()
        ]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), EVIDENCE_SCHEMA)


def find_valid_token_orders(
    tokens: list[int], classes: list[dict], class_by_token: dict[int, int]
) -> dict[int, tuple[int, ...]]:
    """Return the token order of each equivalence class that is valid on a page.

    A valid class is ordered: its tokens always repeat in the same order. It is also nested: each occurrence lies
    between two consecutive tokens of any enclosing class. If two classes interleave, the one with lower support
    (fewer pages) is dropped.
    """
    tokens_by_class = defaultdict(list)
    members = [
        (class_by_token[token], token) for token in tokens if token in class_by_token
    ]
    for class_idx, token in members:
        tokens_by_class[class_idx].append(token)
    orders = {}
    for class_idx, sequence in tokens_by_class.items():
        size = len(classes[class_idx]["tokens"])
        if sequence == sequence[:size] * (len(sequence) // size):
            orders[class_idx] = tuple(sequence[:size])

    open_classes: list[int] = []
    for class_idx, token in members:
        if class_idx in orders and token == orders[class_idx][0]:
            open_classes.append(class_idx)
        while class_idx in orders and open_classes[-1] != class_idx:
            dropped_idx = min(
                open_classes[-1], class_idx, key=lambda idx: classes[idx]["support"]
            )
            open_classes.remove(dropped_idx)
            del orders[dropped_idx]
        if class_idx in orders and token == orders[class_idx][-1]:
            open_classes.pop()
    return orders
