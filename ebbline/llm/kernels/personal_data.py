"""Regex patterns for common PII formats, and validation rules for each kind of PII."""

from __future__ import annotations

import ipaddress
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# The email pattern also consumes local parts without a domain, and the IP pattern only matches from the start of a
# digit run. This keeps both linear-time on any input while finding the same matches as the naive patterns.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
_AT_SIGN = re.compile(
    r"\w ?(?:@|[\[({]at[\])}]) ?\w.*(?:\.|dot)\W{0,2}\w\w", re.IGNORECASE
)
_PHONE_CHARACTERS = re.compile(r"[+(]{0,2}[0-9][0-9 ()./-]*[0-9]")

# Necessary conditions for is_plausible. Every value contains a digit or an at sign, and all except cards match a
# prefilter pattern: a literal or obfuscated at sign, three IPv4 dots, two IPv6 colons, or seven phone digits.
DIGIT_OR_AT_SIGN = r"[0-9@]|[\[({][Aa][Tt][\])}]"
_PREFILTER_PATTERNS = (
    re.compile("@"),
    re.compile(r"[\[({][Aa][Tt][\])}]"),
    re.compile(r"\.(?:\]?[0-9]+\[?\.){2}"),
    re.compile(r":[0-9A-Fa-f]*:"),
    re.compile(r"[0-9](?:[ ()./-]*[0-9]){6}"),
)


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping regex matches for each PII kind, dropping those that fail validation."""
    if not any(char in text for char in "@0123456789"):
        return []
    kinds = [kind for kind in PII_KINDS if kind != "email" or "@" in text]
    matches = (
        (kind, match) for kind in kinds for match in _PATTERNS[kind].finditer(text)
    )
    return sort_spans(
        [
            Span(kind, *match.span())
            for kind, match in matches
            if _is_valid_match(kind, match[0])
        ]
    )


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by ``PII_KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def is_plausible(kind: str, value: str) -> bool:
    """Check a possibly obfuscated value against length, format and checksum rules a small network cannot learn."""
    digits = _DIGIT.findall(value)
    if kind == "email":
        return len(value) <= 320 and bool(_AT_SIGN.search(value))
    if kind == "phone":
        return 7 <= len(digits) <= 15 and bool(_PHONE_CHARACTERS.fullmatch(value))
    if kind == "card":
        return _is_valid_match(kind, value)
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return len(digits) > 0


def find_candidate_positions(text: str) -> Iterator[int]:
    """Return text offsets such that every span accepted by :func:`is_plausible` contains at least one.

    A card number has at least twelve digits with arbitrary separators, so every twelfth digit is a candidate.
    """
    twelfth_digits = itertools.islice(_DIGIT.finditer(text), 11, None, 12)
    return (
        match.end() - 1
        for match in itertools.chain(
            twelfth_digits, *(pattern.finditer(text) for pattern in _PREFILTER_PATTERNS)
        )
    )


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _DIGIT.findall(value)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    )


def luhn_remainder(digits: str | list[str]) -> int:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )
