"""Test template inference and article extraction on synthetic sites."""

import html
import json
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm import joins, queries
from ebbline.llm.extraction import infer_templates, extract_main_text
from ebbline.llm.kernels.articles import Template, main_text
from ebbline.llm.kernels.markup import CLOSE, OPEN, Page
from ebbline.llm.kernels.templates import find_valid_token_orders
from tests.llm.support import pages, prose
from tests.support import assert_same_rows, read_table_rows

TAGS = (
    "a href=x",
    "article",
    "div class=k",
    "div",
    "form",
    "h1",
    "header",
    "li",
    "main",
    "p",
    "section",
    "td",
    "tr",
)
HTML_FRAGMENTS = [
    *[f"<{tag}>" for tag in TAGS],
    *[f"</{tag}>" for tag in TAGS],
    *"<>&'\"",
    "<!--",
    "word",
    "some more words",
]


def make_obfuscated_page(rng, paragraphs):
    """Return HTML whose tags and class names do not identify the article, plus the expected article text."""
    title = prose(rng, 5)
    menu = "".join(
        f'<div class="m"><a href="/{word}">{word}</a></div>'
        for word in prose(rng, 6).split()
    )
    comments = "".join(
        f'<div class="k"><div class="u">{prose(rng, 2)}</div><div class="v">{prose(rng, 60)}</div></div>'
        for _ in range(rng.randrange(7))
    )
    markup = (
        f'<div class="t"><h1>The Daily Example</h1>{menu}</div><div class="w"><div class="s">{prose(rng, 12)}</div>'
        f'<div class="x"><h1>{title}</h1><div class="y">Listen to this story</div>'
        f'<div class="z">{"".join(f"<p>{text}" for text in paragraphs)}<p>Thank you for reading</div></div>'
        f'<div class="q">{comments}</div></div><div class="f">All rights reserved by the publisher</div>'
    )
    return markup, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def site():
    """Return 30 (markup, article) pairs, a third of which share a paragraph."""
    rng = random.Random(1)
    bodies = [
        [prose(rng, rng.randint(5, 70)) for _ in range(rng.randint(1, 5))]
        for _ in range(30)
    ]
    return [
        make_obfuscated_page(rng, ["A common line."] * (i % 3 == 0) + body)
        for i, body in enumerate(bodies)
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_template_extracts_articles_missed_by_markup_heuristics(
    spark, monkeypatch, tiny_blocks, site, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert not any(
        main_text(Page(markup), Template(None)) == article for markup, article in site
    )
    urls = "https://user@News.example:80/", "//news.example?"
    cases = [(f"{urls[i % 2]}{i}", *page) for i, page in enumerate(site)]
    cases += [cases[0]] * 40
    mirror_markup = "<div>Seen {} times</div><div class=a><h1>Title</h1><p>The one article of this site</div>"
    cases += [
        (
            "//mirror.example/",
            mirror_markup.format(n),
            "Title\n\nThe one article of this site",
        )
        for n in range(12)
    ]
    cases += [
        (None, "<p>No host", "No host"),
        ("not a url", "", ""),
        ("https://news.example/gone", None, ""),
    ]
    rows = [
        (page_id or None, url, markup) for page_id, (url, markup, _) in enumerate(cases)
    ]
    expected = [
        (page_id or None, url, article)
        for page_id, (url, _, article) in enumerate(cases)
    ]
    assert_same_rows(extract_main_text(pages(spark, rows)), expected)


def restyle_pages(site, layout_name, class_pattern="[a-z]"):
    """Return a layout variant of the pages with different class names and a different closing paragraph."""
    renamed = [
        (
            re.sub(f'class="({class_pattern})"', rf'class="{layout_name}\1"', markup),
            article,
        )
        for markup, article in site
    ]
    return [
        (markup.replace("for reading", f"for reading {layout_name}"), article)
        for markup, article in renamed
    ]


def test_infers_template_for_each_layout_of_hot_host(spark, tiny_blocks, site):
    rng = random.Random(2)
    plain_pages = [
        (f"<main><p>{text}</main>", text)
        for text in (prose(rng, 30) for _ in range(121))
    ]
    figure_pages = [
        (markup.replace("<p>Thank", "<figure></figure><p>Thank"), article)
        for markup, article in site[:4]
    ]
    pages_by_host = {
        "six": [page for name in "abcdef" for page in restyle_pages(site, name)],
        "framed": [
            page for name in "abcdef" for page in restyle_pages(site, name, "[yf]")
        ],
        "two": [*site, *restyle_pages(site, "a")],
        "two-framed": [*site, *restyle_pages(site, "a", "y")],
        "minor": [*plain_pages, *figure_pages, *site[4:]],
    }
    cases = list(
        enumerate(
            (f"//{host}.example/", *page)
            for host, host_pages in pages_by_host.items()
            for page in host_pages
        )
    )
    pages_df = pages(
        spark, [(page_id, url, markup) for page_id, (url, markup, _) in cases]
    )
    templates_df = infer_templates(pages_df.filter("page_id > 0"))
    assert_same_rows(
        extract_main_text(pages_df, templates_df),
        [(page_id, url, text) for page_id, (url, _, text) in cases],
    )
    lines = [
        line for row in templates_df.collect() for line in row.template.split("\n")
    ]
    assert max(len(Template(line).tokens) for line in lines) < 80


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark, site):
    parsed_pages = [Page(markup) for markup, _ in site[:20]]
    templates_df = infer_templates(
        pages(spark, [(0, "http://a.example", markup) for markup, _ in site[:20]])
    )
    classes = [
        token_class["tokens"]
        for token_class in json.loads(templates_df.first().template)["classes"]
    ]
    vectors = [
        {tuple(page.tokens.count(token) for page in parsed_pages) for token in tokens}
        for tokens in classes
    ]
    assert {len(vector) for vector in vectors} == {1}
    assert sorted(map(len, classes)) == [
        1,
        2,
        2,
        6,
        25,
    ], "a fixed paragraph, menu, paragraphs, remarks and the frame"
    assert [
        token for token in parsed_pages[0].tokens if token in max(classes, key=len)
    ] == max(classes, key=len)

    holdout_df = pages(
        spark,
        [
            (page_id, "http://a.example", markup)
            for page_id, (markup, _) in enumerate(site[20:])
        ],
    )
    actual = sorted(extract_main_text(holdout_df, templates_df).collect())
    assert [row.text for row in actual] == [text for _, text in site[20:]]


def test_equivalence_classes_must_be_ordered_and_nested():
    classes = [{"tokens": [1, 2, 3], "support": 9}, {"tokens": [4, 5], "support": 5}]
    class_by_token = {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}
    assert find_valid_token_orders(
        [1, 5, 9, 4, 5, 4, 2, 3], classes, class_by_token
    ) == {0: (1, 2, 3), 1: (5, 4)}
    assert find_valid_token_orders([1, 4, 5, 5, 4, 2, 3], classes, class_by_token) == {
        0: (1, 2, 3)
    }
    assert find_valid_token_orders([1, 4, 2, 5, 3], classes, class_by_token) == {
        0: (1, 2, 3)
    }
    assert find_valid_token_orders([4, 1, 2, 5, 3], classes, class_by_token) == {
        0: (1, 2, 3)
    }


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "plain  text &amp;amp; 1 < 2 &#x1F642;&nbsp;&eacute;",
            "plain text &amp; 1 < 2 🙂 é",
        ),
        (
            "<P>a<B>b</b>\n c<br>d<!-- <p>x -->e<p title='>'>f</div><hr>g",
            "ab c de\n\nf\n\ng",
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT><p>a<style>p{}</style><p hidden>b<p>c<script>never closed',
            "a\n\nc",
        ),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><div id=cookieNotice>Accept</div><main><article>"
            "<header><h1>Title</h1></header><p>Short, see <a href=x>this</a>.<div class='ad-slot'>Buy</div>"
            "<ul><li>one<li>two</ul><form><p>Sign up</form><footer>Tags</footer></article>"
            "<section class=comments><article><p>A reader writes far more than the author did</article></section>"
            "</main><aside>Side</aside>",
            "Title\n\nShort, see this.\n\none\n\ntwo",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>Body</div><div class=sidebar>Side</div>",
            "Title\n\nBody",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"),
        (
            "<div><h2>Title</h2><p>The longest part</div><div><a href=x>Home</a></div>",
            "Title\n\nThe longest part",
        ),
        (
            "<div class=a><div class=b><h1>Title</h1></div><div class=c>Aside</div><div class=d><p>The story, told at "
            "some length</div><div class=e>Small print</div></div>",
            "Title\n\nThe story, told at some length",
        ),
        (
            "<div><h1>Title</h1><p>The story<h4>Two remarks</h4>"
            + "<div class=k><div>A reader</div><p>A remark that is far longer than the story itself</div>"
            * 2,
            "Title\n\nThe story",
        ),
        (
            "<div><p>Lead<section><h2>One</h2><p>The longest part by far</section><section><h2>Two</h2><p>End</div>",
            "Lead\n\nOne\n\nThe longest part by far\n\nTwo\n\nEnd",
        ),
        (
            "<table><tr><td>Left<td><h1>Title</h1><p>The story<td>A column on the right</table>",
            "Title\n\nThe story",
        ),
        (
            "<nav>Only a menu</nav><div class=ad>And an advert</div><article></article>",
            "",
        ),
        (
            "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";<a href='" + "<" * 50_000,
            "deep �",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_falls_back_to_markup_heuristics_without_template(markup, expected):
    assert main_text(Page(markup), Template(None)) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
@settings(max_examples=500, deadline=None, database=None)
def test_malformed_html_yields_balanced_tokens_and_preserves_block_order(fragments):
    page = Page("".join(fragments))
    kind_counts = Counter(token & 3 for token in page.tokens)
    assert kind_counts[OPEN] == kind_counts[CLOSE] == len(page.elements)
    remaining = (block.text for block in page.blocks)
    assert all(
        text in remaining
        for text in filter(None, main_text(page, Template(None)).split("\n\n"))
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_extracts_article_from_every_page(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, data_dir), expected)


def test_controls_ads_and_hidden_text_do_not_split_sentences(spark):
    cases = {
        '<p>One <svg><g><path d="m"/><text>icon</text></g></svg> two</p>': "One two",
        "<p>One <button><span>Share</span></button> two <select><option>a<option>b</select>.</p>": "One two .",
        "<ul><li>One <noscript><div>Enable scripts</div></noscript>two</li></ul>": "One two",
        '<p>One <span class="inline-ad">Buy <span>it</span> now</span> two</p>': "One two",
        '<p>One<span hidden>no<br>no</span> <a href="#x" aria-hidden="true">#</a>two</p>': "One two",
        '<p>One <span class="lead loaded">and</span> <img class="ad" hidden> two</p>': "One and two",
        "<p>One <glossary-term>and</glossary-term> <math><mi>x</mi></math> two</p>": "One and x two",
        "<p>One <span hidden>never closed<p>Two</p>": "One\n\nTwo",
        "<p>One <button>never closed</p><p>Two <svg/> three</p>": "One\n\nTwo three",
        "<p>One</p><cookie-banner><p>We use cookies</p></cookie-banner><p>Two</p>": "One\n\nTwo",
    }
    rows = [
        (page_id, None, f"<article><h1>Title</h1>{body}</article>")
        for page_id, body in enumerate(cases)
    ]
    actual = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in actual] == [
        f"Title\n\n{text}" for text in cases.values()
    ]
