"""Extract a page's article text from the slots of its host's template."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa

from ebbline.llm.kernels.arrays import split_batches
from ebbline.llm.kernels.markup import OPEN, Block, Element, Page

# Tags that mark boilerplate, and keywords that mark it in class names, roles, ids and custom tags.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Elements that can be part of an article but are never its container.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTENT_TAGS = _HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre table tbody tr ul".split()
)

_MENU_LINK_DENSITY = 0.7
_RECORD_WEIGHT = 0.1
_MIN_REGION_WEIGHT_RATIO = 0.2


class Template:
    """A layout's valid equivalence classes and slot sizes. A missing description gives an empty template."""

    def __init__(self, description: str | None) -> None:
        spec = json.loads(description) if description else {"classes": [], "slots": []}
        self.tokens = {
            token for token_class in spec["classes"] for token in token_class["tokens"]
        }
        self.slots = {
            slot["slot"]: slot for slot in spec["slots"] if slot["slot"] in self.tokens
        }
        self.pages = max(
            [token_class["support"] for token_class in spec["classes"]], default=1
        )
        self.prose_per_page = sum(slot["prose"] for slot in spec["slots"]) / self.pages
        # A multi-element class that repeats within a page is a list of records, such as comments or teasers.
        self.records = set()
        for token_class in spec["classes"]:
            open_tokens = [
                token for token in token_class["tokens"] if token & 3 == OPEN
            ]
            if token_class["total"] > token_class["support"] and len(open_tokens) > 2:
                self.records.add(open_tokens[0])

    def link_share(self, block: Block) -> float:
        """Return the link density of a block's slot, falling back to the block's own if the slot is unknown."""
        slot = self.slots.get(block.slot)
        return (
            slot["linked"] / (slot["prose"] + slot["linked"])
            if slot
            else block.linked / len(block.text)
        )

    def weights(self, blocks: list[Block]) -> list[float]:
        """Return each block's prose length, scaled so the blocks in a slot sum to that slot's per-page average."""
        prose_by_slot = Counter()
        for block in blocks:
            prose_by_slot[block.slot] += block.prose
        scale = {
            slot: self.slots[slot]["prose"] / self.pages / n
            for slot, n in (+prose_by_slot).items()
            if slot in self.slots
        }
        return [block.prose * scale.get(block.slot, 1) for block in blocks]


def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` and ``template`` columns with the page's main ``text``."""
    for batch in split_batches(batches, "html"):
        descriptions = batch["template"].fill_null("").to_pylist()
        templates = {
            description: list(map(Template, description.split("\n")))
            for description in set(descriptions)
        }
        pages = zip(batch["html"].to_pylist(), descriptions)
        texts = [
            main_text(Page(markup), *templates[description])
            for markup, description in pages
        ]
        yield batch.drop_columns(["html", "template"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def main_text(page: Page, *templates: Template) -> str:
    """Return the article text, excluding static template text, menus and boilerplate.

    ``templates`` describe the page's layouts, ordered from host-wide to innermost. Blocks are scored using the
    innermost template's slots.
    """
    is_boilerplate = _boilerplate_mask(page)
    innermost = templates[-1]
    blocks = [
        block
        for block in page.blocks
        if not is_boilerplate[block.element] and not _is_menu(page, block, innermost)
    ]
    for template in templates:
        dynamic_blocks = [
            block for block in blocks if block.token not in template.tokens
        ]
        # If a layout's pages are duplicates of one article, that article looks like template text.
        static_prose = sum(block.prose for block in blocks) - sum(
            block.prose for block in dynamic_blocks
        )
        if (
            static_prose <= template.prose_per_page
            and dynamic_blocks
            or _find_headline(page, dynamic_blocks)
        ):
            blocks = dynamic_blocks
    return "\n\n".join(
        block.text for block in _select_article_blocks(page, blocks, innermost)
    )


def _select_article_blocks(
    page: Page, blocks: list[Block], template: Template
) -> list[Block]:
    """Return the headline and the main region's blocks, dropping any list of records after the last paragraph."""
    in_record = _record_mask(page, template)
    headline = _find_headline(page, blocks)
    weights = zip([block.element for block in blocks], template.weights(blocks))
    discounted = [
        (index, weight * (_RECORD_WEIGHT if in_record[index] else 1))
        for index, weight in weights
    ]
    region = _find_main_region(page, discounted, headline)
    in_region = _propagate_flags(
        page, [index == region for index in range(len(page.elements))]
    )
    selected = [
        block for block in blocks if in_region[block.element] or block is headline
    ]
    is_body = [
        not in_record[block.element]
        and page.elements[block.element].tag not in _HEADINGS
        for block in selected
    ]
    if any(is_body) and in_record[selected[-1].element]:
        return selected[: len(selected) - is_body[::-1].index(True)]
    return selected


def _find_main_region(
    page: Page, weights: list[tuple[int, float]], headline: Block | None
) -> int:
    """Return the headline's container if it has enough weight, else the innermost container with most of the weight.

    The result expands to an enclosing ``article`` element, or from one of several sections to their parent.
    """
    elements = page.elements
    totals = _subtree_totals(page, weights)
    container = _nearest_flagged_ancestors(
        page, [element.tag not in _CONTENT_TAGS for element in elements]
    )
    article = _nearest_flagged_ancestors(
        page, [element.tag == "article" for element in elements]
    )
    if headline:
        headline_region = article[headline.element] or container[headline.element]
        region_weight = (
            totals[headline_region]
            if headline_region
            else sum(weight for index, weight in weights if container[index] == 0)
        )
        if region_weight - totals[headline.element] > (
            0 if article[headline_region] else _MIN_REGION_WEIGHT_RATIO * totals[0]
        ):
            return headline_region
    candidate = container[
        max(
            index
            for index, total in enumerate(totals)
            if 2 * total > totals[0] or index == 0
        )
    ]
    has_repeated_path = (
        sum(element.path == elements[candidate].path for element in elements) > 1
    )
    is_section = has_repeated_path and (
        elements[candidate].tag == "section" or elements[candidate].names
    )
    return article[candidate] or (
        elements[candidate].parent if is_section else candidate
    )


def _record_mask(page: Page, template: Template) -> list[bool]:
    """Flag the elements inside a record, such as a comment: a repeated element that has fields and is not a section."""
    path_counts = Counter(element.path for element in page.elements)
    child_paths = defaultdict(set)
    titled_paths = set()
    for element in page.elements[1:]:
        child_paths[page.elements[element.parent].path].add(element.path)
        if element.tag in ("h1", "h2", "h3"):
            titled_paths.add(page.elements[element.parent].path)

    def is_record(element: Element) -> bool:
        repeats_on_page = (
            bool(element.names)
            and path_counts[element.path] > 1
            and len(child_paths[element.path]) > 1
        )
        is_candidate = (
            element.tag in ("article", "div", "li") and element.path not in titled_paths
        )
        return is_candidate and (repeats_on_page or element.path in template.records)

    return _propagate_flags(page, list(map(is_record, page.elements)))


def _boilerplate_mask(page: Page) -> list[bool]:
    """Flag the elements inside boilerplate. A form or misleadingly named element wrapping the article is exempt."""
    prose = _subtree_totals(
        page, ((block.element, block.prose) for block in page.blocks)
    )
    headlines = _subtree_totals(
        page,
        ((i, element.tag in ("h1", "main")) for i, element in enumerate(page.elements)),
    )
    in_article = _propagate_flags(
        page, [element.tag in ("article", "main") for element in page.elements]
    )
    flags = []
    for index, element in enumerate(page.elements):
        names = (
            f"{element.names} {element.tag}" if "-" in element.tag else element.names
        )
        has_keyword = any(
            word.lower() in _BOILERPLATE_WORDS for word in _NAME_WORD.findall(names)
        )
        contains_article = headlines[index] and (
            in_article[index] or 2 * prose[index] > prose[0]
        )
        is_exempt = (
            contains_article or prose[index] == prose[0] > 0
        ) and element.tag not in _BOILERPLATE_TAGS - {"form"}
        is_exempt |= (
            element.tag == "header" and bool(headlines[index]) and in_article[index]
        )
        flags.append(
            element.hidden
            or (has_keyword or element.tag in _BOILERPLATE_TAGS)
            and not is_exempt
        )
    return _propagate_flags(page, flags)


def _is_menu(page: Page, block: Block, template: Template) -> bool:
    is_heading = page.elements[block.element].tag in _HEADINGS
    return (
        block.linked > block.prose
        and template.link_share(block) > _MENU_LINK_DENSITY
        and not is_heading
    )


def _find_headline(page: Page, blocks: list[Block]) -> Block | None:
    """Return the first ``h1`` block, preferring one inside an article."""
    headlines = [block for block in blocks if page.elements[block.element].tag == "h1"]
    if len(headlines) > 1:
        in_article = _propagate_flags(
            page, [element.tag in ("article", "main") for element in page.elements]
        )
        headlines.sort(key=lambda block: not in_article[block.element])
    return headlines[0] if headlines else None


def _subtree_totals(page: Page, values: Iterable[tuple[int, float]]) -> list[float]:
    """Sum the given values over each element and its descendants."""
    totals = [0.0] * len(page.elements)
    for index, value in values:
        totals[index] += value
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _nearest_flagged_ancestors(page: Page, flags: list[bool]) -> list[int]:
    """Return each element's nearest flagged ancestor, including itself, or the root if there is none."""
    nearest = [0]
    for index, element in enumerate(page.elements[1:], start=1):
        nearest.append(index if flags[index] else nearest[element.parent])
    return nearest


def _propagate_flags(page: Page, flags: list[bool]) -> list[bool]:
    """Propagate each element's flag to its descendants, updating ``flags`` in place."""
    for index, element in enumerate(page.elements):
        flags[index] = flags[index] or flags[element.parent]
    return flags
