"""Extract articles from web pages by inferring each host's templates (Arasu and Garcia-Molina, 2003).

A *token* is an element path, or a text together with its path; its *occurrence vector* holds its count on each page
of a layout. Tokens generated by the same template fragment share a vector, so they form an *equivalence class*. A
recurring class is *valid* if its texts keep their order and nest within its own elements. Valid classes make up the
template. The remaining content fills its *slots*, and the article is the part whose slots hold the most prose.
A class with several slots that repeats within a page is a list of *records*, such as comments or teasers.

A page's *layout* is its outer element paths, and its *shape* is all of its element paths. Each page is joined only to
the classes for its shape, so the joined data scales with page size, not with the host's number of layouts and classes.

Each page is parsed once and its blocks are materialised, so the HTML is never shuffled.
Each occurrence vector is represented by a sum of hashes, so hosts of any size are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from plumecast.llm.frames import LARGE_ROW_CONF, broadcast_if_small, stored
from plumecast.llm.page_blocks import BoilerplateSignal, Element, Page, read_page
from plumecast.llm.page_slots import CONTAINER_TAGS, TokenStats, extract_article_text
from plumecast.llm.url_rules import url_host
from plumecast.llm.words import map_slices, text_slices

MIN_PAGES = 4

_LAYOUT_TAGS = CONTAINER_TAGS | {"table", "tbody", "tr"}
_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "n": pa.int64(),
        "is_element": pa.bool_(),
        "place": pa.int64(),
        "prose": pa.int64(),
    }
)
_OUTLINE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "shape": pa.int64(),
        "tokens": pa.list_(_TOKEN_TYPE),
        "blocks": pa.string(),
    }
)
# Sentinel layout covering all pages of a host. Real layout hashes are never negative.
_ANY_LAYOUT = -1
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def infer_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return the equivalence classes found on at least ``min_pages`` pages of a ``host`` and ``layout``.

    Each row lists the class's ``tokens`` and ``elements``. Classes without an element are dropped, because text that
    merely recurs, such as a copied article, is content. A layout with fewer than ``min_pages`` distinct pages has no
    classes of its own and falls back to the host-wide classes, which have layout -1.
    """
    return _build_equivalence_classes(_build_outlines(pages), min_pages)


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the article's blocks in document order, one per line. It excludes scripts, styles, template text,
    trailing records, and anything that a tag or a full class, id or role marks as a menu, footer, sidebar, notice,
    advert, form or comment. Headings and the lead in the article's header are kept, as are subheadings and labels
    shared by all articles. Link lists are kept only inside an ``<article>``. ``templated`` indicates whether any part
    of the page matched a template; if not, extraction uses only the page's own slots. By default, ``templates`` are
    inferred from ``pages``.

    Null or empty HTML yields empty text, and malformed or very long HTML is parsed in full. URLs that are null or have
    no host are grouped as one host. Duplicate rows and null ids are preserved; if all pages of a host are duplicates,
    nothing is treated as template. If ``<article>`` elements with different paths tie on prose length, the first is
    used. Empty input yields an empty result. Other columns are ignored.
    """

    @arrow_udf("string")
    def extract_text_udf(
        blocks: pa.Array,
        hosts: pa.Array,
        shapes: pa.Array,
        template_tokens: pa.Array,
        layout_prose: pa.Array,
    ) -> pa.Array:
        texts = []
        for rows in text_slices(blocks):
            stats_cache: dict[tuple[str, int], dict[int, TokenStats]] = {}
            for row, key in enumerate(
                zip(hosts[rows].to_pylist(), shapes[rows].to_pylist(), strict=True),
                rows.start,
            ):
                if key not in stats_cache:
                    stats_cache[key] = {
                        entry.pop("token"): TokenStats(**entry)
                        for entry in template_tokens[row].as_py() or ()
                    }
                texts.append(
                    extract_article_text(
                        Page.unpacked(blocks[row].as_py()),
                        stats_cache[key],
                        layout_prose[row].as_py() or 0,
                    )
                )
        return pa.array(texts, pa.string())

    outlines = _build_outlines(pages)
    templates = (
        stored(_build_equivalence_classes(outlines, MIN_PAGES))
        if templates is None
        else templates
    )
    shape_templates = stored(_build_shape_templates(outlines, templates))
    return outlines.join(
        broadcast_if_small(shape_templates, size("template")), ["host", "shape"], "left"
    ).select(
        "page_id",
        "url",
        extract_text_udf("blocks", "host", "shape", "template", "layout_prose").alias(
            "text"
        ),
        col("template").isNotNull().alias("templated"),
    )


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into ``host``, ``layout``, ``shape``, ``tokens`` and ``blocks``. ``page`` is a hash of the HTML."""

    @arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def outline_udf(htmls: pa.Array) -> pa.Array:
        def outline_batch(batch: pa.Array) -> pa.Array:
            parsed_pages = map(read_page, batch.to_pylist())
            return pa.array(
                [
                    (
                        _hash_layout(p),
                        _hash_element_paths(p.elements),
                        _extract_tokens(p),
                        p.packed(),
                    )
                    for p in parsed_pages
                ],
                _OUTLINE_TYPE,
            )

        return map_slices(outline_batch, htmls)

    page_hash = when(col("html") != "", xxhash64("html")).alias("page")
    outlines = pages.select(
        "page_id",
        "url",
        url_host(col("url")).alias("host"),
        page_hash,
        outline_udf("html").alias("own"),
    )
    return stored(
        outlines.select("page_id", "url", "host", "page", "own.*"),
        LARGE_ROW_CONF | _ZSTD_COMPRESSION_CONF,
    )


def _build_equivalence_classes(outlines: DataFrame, min_pages: int) -> DataFrame:
    outlines = outlines.where("page IS NOT NULL")
    page_counts = outlines.groupBy("host", "layout").agg(
        count_distinct(xxhash64("tokens.token")).alias("different")
    )
    frequent_layouts = stored(
        page_counts.where(col("different") >= min_pages).drop("different")
    )
    token_stats = (
        outlines.withColumn("layout", explode(array("layout", lit(_ANY_LAYOUT))))
        .select("host", "layout", "page", inline_outer("tokens"))
        .groupBy("host", "layout", "token")
        .agg(
            F.count("*").alias("support"),
            xxhash64(F.count("*"), F.sum(F.hash("page", "n"))).alias("class_id"),
            F.max("is_element").alias("is_element"),
            avg("n").alias("repeats"),
            avg("place").alias("place"),
            avg("prose").alias("prose"),
        )
    )
    frequent_tokens = token_stats.where(col("support") >= min_pages)
    candidate_classes = frequent_tokens.groupBy("host", "layout", "class_id").agg(
        collect_list(when(col("is_element"), col("token"))).alias("elements"),
        F.sum("prose").alias("prose"),
        collect_list(struct("token", "class_id", "repeats", "place", "prose")).alias(
            "tokens"
        ),
    )
    classes = stored(candidate_classes.where("size(elements) > 0"))
    layout_classes = classes.join(frequent_layouts, ["host", "layout"], "left_semi")
    return layout_classes.unionByName(classes.where(col("layout") == _ANY_LAYOUT))


def _build_shape_templates(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Per ``host`` and ``shape``, return the matching classes' tokens as ``template`` and the layout's total prose."""
    layouts = stored(
        classes.groupBy("host", "layout").agg(F.sum("prose").alias("layout_prose"))
    )
    tokens = outlines.select("host", "layout", "shape", inline("tokens"))
    elements = stored(
        tokens.where("is_element")
        .selectExpr("host", "layout", "shape", "token AS element")
        .distinct()
    )
    resolved_layout = (
        when(col("layout_prose").isNotNull(), col("layout"))
        .otherwise(_ANY_LAYOUT)
        .alias("layout")
    )
    shape_elements = elements.join(layouts, ["host", "layout"], "left").select(
        "host", resolved_layout, "shape", "element"
    )
    # Token 0 is the root element, present on every page, so it must not match a class that has other elements.
    # The root alone does not count as a template.
    class_elements = classes.withColumn(
        "element", explode(expr("filter(elements, e -> e != 0 OR size(elements) = 1)"))
    )
    matched_class_ids = (
        shape_elements.join(class_elements, ["host", "layout", "element"])
        .select("host", "layout", "shape", "class_id")
        .distinct()
    )
    classes_by_shape = matched_class_ids.join(
        classes, ["host", "layout", "class_id"]
    ).groupBy("host", "layout", "shape")
    templates = classes_by_shape.agg(
        flatten(collect_list("tokens")).alias("template")
    ).where("size(template) > 1")
    return templates.join(layouts, ["host", "layout"]).drop("layout")


def _hash_element_paths(elements: list[Element]) -> int:
    return xxh64_intdigest(str(sorted(e.token for e in elements)).encode()) >> 1


def _hash_layout(page: Page) -> int:
    """Hash the page's top-level containers, descending through any wrappers that enclose the whole page."""
    children_by_parent = defaultdict(list)
    for element in page.elements:
        if (
            element.cue not in (BoilerplateSignal.HEADER, BoilerplateSignal.SURE)
            or element.tag == "form"
        ):
            children_by_parent[element.parent].append(element)
    wrapper = page.elements[0]
    while (
        len(children := children_by_parent[wrapper]) == 1
        and children[0].tag in _LAYOUT_TAGS
        and children[0].tag != "article"
    ):
        wrapper = children[0]
    return _hash_element_paths(
        [wrapper, *(e for e in children if e.tag in _LAYOUT_TAGS)]
    )


def _extract_tokens(page: Page) -> list[tuple[int, int, bool, int, int]]:
    prose = page.own_prose()
    text_counts = Counter(block.token for block in page.blocks)
    element_tokens = [(e.token, e.count, True, 0, prose[e]) for e in page.elements]
    return element_tokens + [
        (token, count, False, position, 0)
        for position, (token, count) in enumerate(text_counts.items())
    ]
