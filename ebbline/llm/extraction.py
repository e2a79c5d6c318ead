"""Extract the main text of web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

1. Each page is tokenized into block tags and text nodes, identified by their path from the root.
2. Frequent tokens that occur equally often on each page of a host, and so share an occurrence vector, form an
   equivalence class. Vectors are compared by a hash that is partially aggregated before the shuffle, so no task
   has to hold all of a host's pages.
3. Classes that are ordered and properly nested on nearly all their pages make up the template.
4. The gaps in the template are slots. The article is the element whose slots contain most of the host's prose.
5. Pages with a recurring element that is too rare for this template are grouped into layouts by the most common
   such element, and inference is repeated within each layout until no such element is left.

Tags and class names that indicate boilerplate help when a host has too few pages to infer a template.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    max_by,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ebbline.errors import InvalidInputError
from ebbline.llm.columns import apply_text_udf, sanitize_text
from ebbline.llm.joins import join_text, skew_join
from ebbline.llm.kernels.articles import extract
from ebbline.llm.kernels.markup import OPEN, TEXT
from ebbline.llm.kernels.templates import (
    EVIDENCE_SCHEMA,
    OUTLINE_SCHEMA,
    element_tokens,
    evidence,
    outlines,
)
from ebbline.storage import materialize, stage

# Fraction of cases in which a rule must hold, so that a few outlier pages do not break a large host's template.
_HIGH_SUPPORT_RATIO = 0.9
# Minimum page count for treating text within variable content, such as a closing paragraph, as template text.
_MIN_CONFIDENT_PAGES = 10


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Infer the ``template`` for each ``layout`` of each ``host`` (a hash of the hostname).

    At ``depth`` 0, a layout covers the whole host. A deeper layout is identified by a marker element found on
    ``support`` pages of its parent layout. A template has one JSON line per depth down to its own, each holding the
    valid classes and slot sizes.

    Each token in a line occurs on at least ``min_pages`` and ``min_share`` of that layout's distinct pages. A line
    therefore has at most ``1 / min_share`` times the tokens of an average page, regardless of host size. A layout
    has less than ``min_share`` of its parent's pages, so depth is logarithmic in host size.
    """
    if min_pages < 2 or not 0 < min_share <= 1:
        raise InvalidInputError(
            "a template needs at least two pages, and a share above 0 and at most 1"
        )
    host_pages = pages.select(
        _host_hash().alias("layout"), sanitize_text("html")
    ).where(col("layout").isNotNull())
    distinct_outlines = host_pages.mapInArrow(
        outlines, from_arrow_schema(OUTLINE_SCHEMA)
    ).distinct()
    layout_pages = stage(
        distinct_outlines.withColumn(
            "page", xxhash64("layout", "tokens", "prose", "linked")
        )
    )
    is_frequent = col("support") >= min_share * col("pages")
    levels, markers = [], None
    while True:
        tokens = _find_frequent_tokens(layout_pages, min_pages)
        templates = _build_templates(
            layout_pages,
            materialize(_build_equivalence_classes(tokens.where(is_frequent))),
        )
        if levels:
            templates = _merge_parent_templates(
                templates.join(markers, "layout"), levels[-1]
            )
        else:
            templates = templates.select(
                col("layout").alias("host"),
                "*",
                lit(None).cast("long").alias("support"),
            )
        levels.append(materialize(templates.withColumn("depth", lit(len(levels)))))

        rare_tags = tokens.where(~is_frequent & (col("token").bitwiseAND(3) == OPEN))
        if rare_tags.isEmpty():
            return _union_levels(levels)
        markers = rare_tags.select(
            col("layout").alias("outer"), _sublayout_id(), "support"
        )
        layout_pages = stage(_assign_sublayouts(layout_pages, markers))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per row, with article blocks in page order, separated by blank lines.

    Character references are decoded, and whitespace inside a block is collapsed to one space. Null or empty HTML
    yields empty text. Pages without a host are extracted from their own markup alone. Duplicate pages count once
    towards a template, but each gets an output row. Other columns are ignored, and empty input gives an empty result.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        templates: Output of :func:`infer_templates`, e.g. from an earlier crawl. Inferred from ``pages`` by default.
    """
    templates = infer_templates(pages) if templates is None else templates
    layout_pages = _with_layout(
        pages.select("page_id", "url", _host_hash(), sanitize_text("html")), templates
    )
    with_templates = join_text(
        layout_pages, templates.select("layout", "template"), "layout", "template"
    )
    schema = pages.select("page_id", "url", lit("").alias("text")).schema.toNullable()
    return with_templates.select("page_id", "url", "html", "template").mapInArrow(
        extract, schema
    )


def _find_frequent_tokens(pages: DataFrame, min_pages: int) -> DataFrame:
    """Return tokens found on at least ``min_pages`` of a layout's ``pages``, with their occurrence vector hashes."""
    occurrences = pages.select(
        "layout", "page", inline(arrays_zip("tokens", "counts"))
    ).where("counts > 0")
    tokens = occurrences.groupBy("layout", col("tokens").alias("token")).agg(
        bit_xor(xxhash64("page", "counts")).alias("vector"),
        count("*").alias("support"),
        F.sum("counts").alias("total"),
    )
    page_counts = pages.groupBy("layout").agg(count("*").alias("pages"))
    return materialize(
        skew_join(
            materialize(tokens.where(col("support") >= min_pages)),
            page_counts,
            "layout",
        )
    )


def _build_equivalence_classes(tokens: DataFrame) -> DataFrame:
    """Group each layout's frequent tokens by occurrence vector and serialize the classes as JSON."""
    # A line that many articles happen to share is still content. Template text appears in nearly every
    # occurrence of its element.
    token_type = col("token").bitwiseAND(3)
    element_window = Window.partitionBy("layout", shiftright("token", 32))
    tokens = tokens.withColumn(
        "tag",
        F.max(when(token_type == OPEN, struct("total", "support"))).over(
            element_window
        ),
    )
    tokens = tokens.withColumn(
        "in_place",
        (token_type != TEXT) | (col("total") >= _HIGH_SUPPORT_RATIO * col("tag.total")),
    )

    # Other text also qualifies if it is on nearly all pages that have its element, or if its occurrence vector
    # is shared by at least as many opening tags as such text tokens.
    vector_window = Window.partitionBy("layout", "vector")
    cooccurs_with_tags = count_if(token_type == OPEN).over(vector_window) >= count_if(
        ~col("in_place")
    ).over(vector_window)
    is_boilerplate = (
        col("support") >= _HIGH_SUPPORT_RATIO * col("tag.support")
    ) | cooccurs_with_tags
    tokens = tokens.withColumn(
        "everywhere", is_boilerplate & (col("support") >= _MIN_CONFIDENT_PAGES)
    )
    class_key = (
        when(col("in_place"), col("vector")).otherwise(col("token")).alias("identity")
    )
    classes = tokens.where("in_place OR everywhere").groupBy(
        "layout", class_key, "support", "total"
    )
    classes = classes.agg(sort_array(collect_list("token")).alias("tokens"))
    sorted_classes = sort_array(collect_list(struct("tokens", "support", "total")))
    return classes.groupBy("layout").agg(to_json(sorted_classes).alias("classes"))


def _build_templates(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Build each layout's JSON template from its valid classes and slot sizes."""
    with_classes = join_text(pages.drop("counts"), classes, "layout", "classes").where(
        col("classes").isNotNull()
    )
    sums = [F.sum(name).alias(name) for name in ("n", "prose", "linked")]
    stats = (
        with_classes.mapInArrow(evidence, from_arrow_schema(EVIDENCE_SCHEMA))
        .groupBy("layout", "ordered", "slot")
        .agg(*sums)
    )
    valid_classes = collect_list(
        when(col("n") >= _HIGH_SUPPORT_RATIO * col("ordered.support"), col("ordered"))
    )
    slots = collect_list(
        when(col("slot").isNotNull(), struct("slot", "prose", "linked"))
    )
    template = to_json(
        struct(
            sort_array(valid_classes).alias("classes"), sort_array(slots).alias("slots")
        )
    )
    return stats.groupBy("layout").agg(template.alias("template"))


def _merge_parent_templates(templates: DataFrame, parents: DataFrame) -> DataFrame:
    """Add the parent layout's host to each template and prepend the parent's template lines."""
    parents = parents.select(
        col("layout").alias("outer"), "host", col("template").alias("before")
    )
    merged_template = concat_ws("\n", "before", "template").alias("template")
    return skew_join(materialize(templates), parents, "outer").select(
        "host", "layout", merged_template, "support"
    )


def _assign_sublayouts(pages: DataFrame, markers: DataFrame) -> DataFrame:
    """Assign each page to the sublayout of its highest-support marker element, dropping pages with no marker."""
    page_tokens = pages.select(
        "layout", "page", explode(array_distinct("tokens")).alias("token")
    )
    candidates = page_tokens.where(col("token").bitwiseAND(3) == OPEN).select(
        "page", _sublayout_id()
    )
    candidates = join_text(
        candidates, markers.select("layout", "support"), "layout", "support"
    ).dropna(subset="support")
    assignments = candidates.groupBy("page").agg(
        F.max(struct("support", "layout"))["layout"].alias("layout")
    )
    return pages.drop("layout").join(assignments, "page")


def _with_layout(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each page's innermost ``layout``. Only pages from hosts with multiple layouts are parsed."""
    max_depth = templates.agg(F.max("depth")).first()[0]
    if not max_depth:
        return pages.withColumn("layout", col("host"))
    pages = pages.withColumn("page", xxhash64("host", "html"))
    multi_layout_hosts = templates.where("depth = 1").select("host", "depth").distinct()
    joined = join_text(
        pages.select("page", "host", col("html").alias("text")),
        multi_layout_hosts,
        "host",
        "depth",
    )
    tokens = apply_text_udf(element_tokens, pa.list_(pa.int64())).alias("tokens")
    levels = [
        stage(
            joined.where("depth = 1")
            .select("page", col("host").alias("layout"), tokens)
            .distinct()
        )
    ]
    for depth in range(1, max_depth + 1):
        reassigned = _assign_sublayouts(
            levels[-1], templates.where(col("depth") == depth)
        )
        levels.append(stage(reassigned.withColumn("depth", lit(depth))))
    innermost = (
        _union_levels(levels[1:])
        .groupBy("page")
        .agg(max_by("layout", "depth").alias("own"))
    )
    return join_text(pages, materialize(innermost), "page", "own").withColumn(
        "layout", coalesce("own", "host")
    )


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), levels)


def _sublayout_id() -> Column:
    return xxhash64("layout", "token").alias("layout")


def _host_hash() -> Column:
    hostname = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    return when(hostname != "", xxhash64(hostname)).alias("host")
