"""Tokenize an HTML page into block-level tags and the text between them."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b

# The low 2 bits of a token encode its type. The high 32 bits come from its element's path hash.
OPEN, CLOSE, TEXT = 0, 1, 2

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        |[!?][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

# Tags that do not end a text block, and tags that end one without opening an element.
_INLINE = frozenset(
    "a abbr area b base bdi bdo big br cite code col data del dfn em embed font i img input ins kbd link mark meta "
    "nobr param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split()
)
_BREAKS = frozenset("body head hr html".split())
# Block-level HTML tags. Inside a paragraph or heading, any other tag is treated as inline.
_BLOCKS = _BREAKS | frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_RUNNING_TEXT = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
# Controls and media that can appear mid-sentence, and void elements, which never have content.
_EMBEDDED = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Class names that identify an ad, even on inline elements.
_ADVERT = re.compile(
    r"(?<![a-z0-9])(?:ads?|advert(?:isement)?|sponsored)(?![a-z0-9])", re.IGNORECASE
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}


@dataclass(slots=True)
class Element:
    """A block-level element.

    ``path`` is a hash of the tags and first class names from the root to this element. ``parent`` is the index of
    the parent element.
    """

    tag: str
    path: int
    parent: int
    names: str = ""
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block-level tags.

    ``linked`` is the number of characters inside links. ``slot`` is the preceding token.
    """

    text: str
    linked: int
    element: int
    slot: int
    token: int

    @property
    def prose(self) -> int:
        return len(self.text) - self.linked


class Page:
    """A page's elements, blocks and tokens in document order. Accepts any text and infers missing end tags.

    Inline controls, media, ads and hidden elements are skipped without splitting the surrounding text block.
    """

    def __init__(self, markup: str) -> None:
        self.elements = [Element("", 0, 0)]
        self.blocks = []
        self.tokens = [OPEN]
        self._open = [0]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        offset, in_link, skipped_element = 0, False, None
        for match in _MARKUP.finditer(markup):
            if match.start() > offset and not skipped_element:
                self._add_text(markup[offset : match.start()], in_link)
            offset, (_, closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if (
                not tag
                or skipped_element
                and skipped_element.takes(tag, bool(closing), attributes)
            ):
                continue
            skipped_element = None
            if not self._is_inline(tag, bool(closing)):
                self._end_block()
                if closing:
                    in_link = False
                    self._close(tag)
                elif tag not in _BREAKS and not attributes.endswith("/"):
                    self._start(tag, attributes)
            elif not closing and _should_skip_element(tag, attributes):
                skipped_element = _SkippedElement(tag)
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._add_text(" ", False)
        if not skipped_element:
            self._add_text(markup[offset:], in_link)
        self._end_block()
        while self._open:
            self._pop()

    def _is_inline(self, tag: str, closing: bool) -> bool:
        if tag in _BLOCKS or tag in _INLINE:
            return tag in _INLINE
        if closing:
            return not self._open_tags[tag]
        return (
            self.elements[self._open[-1]].tag in _RUNNING_TEXT
            or tag in _EMBEDDED
            and bool(self._parts)
        )

    def _add_text(self, text: str, in_link: bool) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
        if self._parts or not text.isspace():
            self._parts.append(text)
            self._linked += len(text) * in_link

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element_idx = self._open[-1]
            token = (
                self.elements[element_idx].path >> 32 << 32
                | zlib.crc32(text.encode()) & ~3
                | TEXT
            )
            self.blocks.append(
                Block(
                    text,
                    min(self._linked, len(text)),
                    element_idx,
                    self.tokens[-1],
                    token,
                )
            )
            self.tokens.append(token)
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while self.elements[self._open[-1]].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        path_key = f"{self.elements[self._open[-1]].path} {tag} {names.partition(' ')[0].rstrip('0123456789')}"
        path_hash = (
            int.from_bytes(
                blake2b(path_key.encode(), digest_size=8).digest(), "big", signed=True
            )
            & ~3
        )
        self.elements.append(Element(tag, path_hash, self._open[-1], names, hidden))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1
        self.tokens.append(path_hash | OPEN)

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._pop()

    def _pop(self) -> None:
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self.tokens.append(element.path | CLOSE)


class _SkippedElement:
    """An element whose content is excluded from the surrounding text. Truthy while the element is open."""

    def __init__(self, tag: str) -> None:
        self._tag, self._open_tags = tag, Counter([tag])

    def __bool__(self) -> bool:
        return self._open_tags[self._tag] > 0

    def takes(self, tag: str, closing: bool, attributes: str) -> bool:
        """Consume the next tag if it belongs to this element, and return whether it was consumed.

        An element with a missing end tag is closed along with its enclosing block.
        """
        if closing and self._open_tags[tag]:
            self._open_tags[tag] -= 1
        elif tag in _BLOCKS and (closing or self._tag not in _EMBEDDED):
            return False
        elif not closing and not attributes.endswith("/"):
            self._open_tags[tag] += 1
        return True


def _should_skip_element(tag: str, attributes: str) -> bool:
    if tag in _VOID or attributes.endswith("/"):
        return False
    if tag in _EMBEDDED or not attributes:
        return tag in _EMBEDDED
    names, hidden = _parse_attributes(attributes)
    return hidden or bool(_ADVERT.search(names))


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class names, role and id as one string, and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        " ".join(values.get(name, "") for name in ("class", "role", "id")).split()
    )
    hidden = values.get("aria-hidden") == "true" or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")
    return names, hidden or "hidden" in values
