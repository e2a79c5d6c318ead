"""Tag PII in texts using overlapping sliding windows, and resolve overlaps between the predicted spans."""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.kernels.arrays import run_offsets, run_ids, ranges
from ebbline.llm.kernels.lstm_crf import Network
from ebbline.llm.kernels.personal_data import (
    DIGIT_OR_AT_SIGN,
    PII_KINDS,
    Span,
    find_candidate_positions,
    sort_spans,
    is_plausible,
    find_pattern_spans,
)
from ebbline.llm.kernels.words import char_start_mask, utf8_buffer

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)
WINDOW_SCHEMA = "symbols binary, tags binary, positive boolean"
TRAINING_CHARACTERS = 80

# Each ASCII character has its own symbol, all non-ASCII characters share one, and the last symbol is padding.
_OTHER, _PADDING = 128, 129
# BIO encoding: tag 0 is O. For PII kind k, tag 2k + 1 is B and tag 2k + 2 is I.
_NUM_TAGS = 1 + 2 * len(PII_KINDS)
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Tagger:
    """Runs a network over sliding windows of ``window`` characters, including ``margin`` of context at each end."""

    network: Network
    window: int = 512
    margin: int = 32

    @classmethod
    def fit(
        cls, windows: pa.Table, hidden: int, steps: int, rate: float, seed: int
    ) -> Tagger:
        """Train on the output of :func:`training_windows`. If it is empty, the network predicts no spans."""
        tags = np.arange(_NUM_TAGS)
        allowed_transitions = (
            (tags % 2 == 1)
            | (tags == 0)
            | (tags[:, None] == tags)
            | (tags[:, None] == tags - 1)
        )
        char_classes = np.arange(_PADDING + 1)
        for first, last in ("09", "AZ", "az"):
            char_classes[ord(first) : ord(last) + 1] = ord(first)
        char_classes[_OTHER], char_classes[: ord(" ")] = ord("a"), ord("\n")
        network = Network.untrained(char_classes, allowed_transitions, 8, hidden, seed)
        if len(windows) == 0:
            return cls(network)
        symbols, labels = (
            np.frombuffer(utf8_buffer(windows[name])[0], np.uint8)
            .reshape(len(windows), -1)
            .T
            for name in ("symbols", "tags")
        )
        return cls(network.trained(symbols, labels, steps, rate, seed))

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted spans, with ``learned`` set on those not found by a pattern."""
        return pa.array([spans for _, spans in self._found(texts)], SPANS_TYPE)

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Replace spans with placeholders, redacting overlapping spans together. Return null for texts with no spans."""
        return pa.array(
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in self._found(texts)
            ],
            pa.string(),
        )

    def _found(self, texts: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
        predictions = self._votes(texts)
        for text_idx, text in enumerate(texts.to_pylist()):
            pattern_spans = find_pattern_spans(text)
            learned = (
                set(
                    _filter_new_spans(
                        pattern_spans,
                        resolve_overlapping_spans(text, predictions[text_idx]),
                        len(text),
                    )
                )
                if text_idx in predictions
                else set()
            )
            yield text, [
                (*span, span in learned)
                for span in sort_spans([*pattern_spans, *learned])
            ]

    def _votes(self, texts: pa.Array) -> dict[int, list[tuple[Span, float]]]:
        """Return the spans predicted in each text's windows, scored relative to tagging the same characters as O.

        A prediction counts only if it covers a candidate PII position, alone or merged with overlapping predictions.
        Inference therefore runs on windows with a candidate position, then on windows their predictions extend into,
        and, if predictions extend further still, on the rest of that text. Predictions from the skipped windows
        could not change the result of :func:`resolve_overlapping_spans`.
        """
        symbols, bounds = _encode_symbols(texts)
        stride = self.window - 2 * self.margin
        sizes = np.diff(bounds)
        window_counts = np.where(
            sizes > 0, 1 + -(-np.maximum(sizes - self.window, 0) // stride), 0
        )
        text_indices = run_ids(window_counts)
        starts = stride * ranges(0, window_counts)
        lengths = np.minimum(sizes[text_indices] - starts, self.window)
        abs_starts = bounds[text_indices] + starts
        abs_ends = abs_starts + lengths
        required = _have_clues(texts, bounds, abs_starts, abs_ends)
        pending = np.ones(len(text_indices), bool)
        predictions = defaultdict(list)
        for whole_texts in (False, False, True):
            selected = pending & (
                np.isin(text_indices, text_indices[pending & required])
                if whole_texts
                else required
            )
            pending &= ~selected
            for window_idx, scores, tags in self._tagged_windows(
                symbols, abs_starts, lengths, selected
            ):
                text_idx = int(text_indices[window_idx])
                offset = int(starts[window_idx])
                # A window lacks context near a split, so spans entirely in that margin are left to the adjacent window.
                core_start = self.margin if offset else 0
                core_end = (
                    self.window - self.margin
                    if offset + self.window < sizes[text_idx]
                    else self.window
                )
                for kind, start, end in _decode_spans(tags):
                    if end > core_start and start < core_end:
                        span_scores = scores[start:end]
                        score = (
                            span_scores[np.arange(end - start), tags[start:end]].sum()
                            - span_scores[:, 0].sum()
                        )
                        predictions[text_idx].append(
                            (Span(kind, offset + start, offset + end), float(score))
                        )
                        first_overlap = abs_ends.searchsorted(
                            abs_starts[window_idx] + start, "right"
                        )
                        required[
                            first_overlap : abs_starts.searchsorted(
                                abs_starts[window_idx] + end
                            )
                        ] = True
        return predictions

    def _tagged_windows(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        selected: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (window index, emission scores, tags) for each selected window with at least one predicted span."""
        for batch, width in _batch_by_length(lengths, selected):
            positions = np.arange(width)[:, None]
            inputs = symbols.take(starts[batch] + positions, mode="clip")
            scores = self.network.emissions(
                np.where(positions < lengths[batch], inputs, _PADDING)
            )
            tags = self.network.decode(scores)
            for column in np.flatnonzero(tags.any(axis=0)):
                # Yield copies, since views would keep this batch in memory while the next one is decoded.
                yield batch[column], scores[:, :, column].copy(), tags[:, column].copy()


def resolve_overlapping_spans(
    text: str, predictions: list[tuple[Span, float]]
) -> list[Span]:
    """Select the plausible, non-overlapping spans of a text that maximise the total score.

    The union of overlapping predictions of the same kind is also a candidate, recovering spans split across windows.
    """
    candidates = list(predictions)
    for kind in PII_KINDS:
        merged, total_score = Span(kind, 0, 0), 0.0
        for span, score in sorted(
            prediction for prediction in predictions if prediction[0].kind == kind
        ):
            if span.start >= merged.end:
                merged, total_score = span, score
            elif span.end > merged.end:
                total_score += score * (span.end - merged.end) / (span.end - span.start)
                merged = merged._replace(end=span.end)
                candidates.append((merged, total_score))
    candidates = [
        (span, score)
        for span, score in candidates
        if is_plausible(span.kind, text[span.start : span.end])
    ]
    candidates.sort(key=lambda candidate: (candidate[0].end, candidate[0]))

    # Weighted interval scheduling: best[n] is the optimum for the first n candidates, as (total score, linked list).
    ends = [span.end for span, _ in candidates]
    best = [(0.0, None)]
    for span, score in candidates:
        total_score, prev_node = best[bisect.bisect_right(ends, span.start)]
        best.append(
            max(
                best[-1],
                (total_score + max(score, 1e-3), (span, prev_node)),
                key=lambda entry: entry[0],
            )
        )
    selected, node = [], best[-1][1]
    while node:
        span, node = node
        selected.append(span)
    return selected[::-1]


def training_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts with labelled ``spans`` into windows of symbols and tags. If spans overlap, keep the first."""
    for batch in batches:
        (symbols, bounds), windows = _encode_symbols(batch["text"]), []
        for text_idx, spans in enumerate(batch["spans"].to_pylist()):
            text_symbols = symbols[bounds[text_idx] : bounds[text_idx + 1]]
            tags = np.zeros(len(text_symbols), np.uint8)
            for span in spans:
                segment = tags[span["start"] : span["end"]]
                if len(segment) and not segment.any():
                    segment[:] = 2 * PII_KINDS.index(span["kind"]) + 2
                    segment[0] -= 1
            for start in range(0, len(text_symbols), TRAINING_CHARACTERS):
                segment = slice(start, start + TRAINING_CHARACTERS)
                padded = (
                    text_symbols[segment]
                    .tobytes()
                    .ljust(TRAINING_CHARACTERS, bytes([_PADDING]))
                )
                labels = tags[segment].tobytes().ljust(TRAINING_CHARACTERS, b"\0")
                windows.append(
                    {"symbols": padded, "tags": labels, "positive": any(labels)}
                )
        if windows:
            yield pa.RecordBatch.from_pylist(windows)


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one symbol per code point, and the text offsets including the final end offset."""
    data = np.frombuffer(utf8_buffer(texts)[0], np.uint8)
    return np.minimum(data[char_start_mask(data)], _OTHER), run_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _have_clues(
    texts: pa.Array, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag windows that contain a candidate PII position. ``starts`` and ``ends`` index the flat symbol array."""
    text_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, DIGIT_OR_AT_SIGN)
    ).to_pylist()
    positions = (
        bounds[idx] + pos
        for idx in text_indices
        for pos in find_candidate_positions(texts[idx].as_py())
    )
    candidates = np.fromiter(positions, np.int64)
    candidates.sort()
    return candidates.searchsorted(starts) < candidates.searchsorted(ends)


def _batch_by_length(
    lengths: np.ndarray, selected: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Group the selected windows into batches of similar length, and yield each batch with its padded width.

    Padding can change a window's last tags, so widths are computed over all windows, regardless of the selection.
    """
    by_length = np.argsort(-lengths, kind="stable")
    widths = lengths[by_length[::_WINDOW_BATCH_SIZE]].repeat(_WINDOW_BATCH_SIZE)[
        : len(lengths)
    ]
    windows = by_length[selected[by_length]]
    widths = widths[selected[by_length]]
    for width in np.unique(widths):
        bucket = windows[widths == width]
        for start in range(0, len(bucket), _WINDOW_BATCH_SIZE):
            yield bucket[start : start + _WINDOW_BATCH_SIZE], width


def _decode_spans(tags: np.ndarray) -> Iterator[Span]:
    bounds = [
        0,
        *(np.flatnonzero((tags[1:] == 0) | (tags[1:] % 2 == 1)) + 1).tolist(),
        len(tags),
    ]
    return (
        Span(PII_KINDS[(tags[start] - 1) // 2], start, end)
        for start, end in zip(bounds, bounds[1:])
        if tags[start]
    )


def _filter_new_spans(
    pattern_spans: list[Span], learned: list[Span], size: int
) -> Iterator[Span]:
    """Drop learned spans that are fully covered by pattern spans or overlap a pattern span of the same kind."""
    kind_masks = np.zeros(size, np.uint8)
    for kind, start, end in pattern_spans:
        kind_masks[start:end] |= 1 << PII_KINDS.index(kind)
    for span in learned:
        coverage = kind_masks[span.start : span.end]
        if (
            not coverage.all()
            and not (coverage & 1 << PII_KINDS.index(span.kind)).any()
        ):
            yield span


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if end > cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = end
    return "".join([*parts, text[cursor:]])
