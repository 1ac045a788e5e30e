"""Tests for article extraction. The sites, articles and comments are synthetic."""

import re
import time
from collections import Counter, defaultdict
from html import unescape

import pyarrow.parquet as pq
import pytest

from plumecast.llm import frames
from plumecast.llm.page_blocks import Page, read_page
from plumecast.llm.page_slots import extract_article_text
from plumecast.llm.page_templates import infer_templates, extract_articles
from plumecast.llm.queries import page_articles
from plumecast.session import create_local_df
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_article_texts(spark, htmls, host="news.example"):
    pages = create_local_df(
        spark,
        [
            (page_id, f"https://{host}/{page_id}", html)
            for page_id, html in enumerate(htmls)
        ],
        PAGES_SCHEMA,
    )
    return [
        row.text
        for row in extract_articles(pages.repartition(3)).orderBy("page_id").collect()
    ]


def make_paragraphs(lines):
    return "".join(f"<p>{line}</p>" for line in lines)


def make_unmarked_page(page_id, body):
    """Build a page whose boilerplate cannot be identified by tag or class name."""
    return (
        '<div class="k"><a href="/">Home</a> | <a href="/world">World news</a></div>'
        f'<div class="l">{prose(60, -1)}</div>'
        f'<div class="m"><div class="n">Print this story</div>{body}<p>Thank you for reading.</p>'
        f'<ul><li><a href="/{page_id}">{prose(5, 500 + page_id)}</a></ul></div>'
        f'<div class="o">{prose(12, 900 + page_id)}</div>'
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp; &amp;lt; &#233;&#x41; </p>", ["a bc &lt; éA"]),
        ("<p><b>one<br><p>two<div>three</div>four", ["one", "two", "three", "four"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            '<script>"</p><p>x"</SCRIPT ><style>p{}</style><!-- <p>x --><title>x</title>y',
            ["y"],
        ),
        ("<p title=\"a>b\" class='c>'>1 < 2 <3</p></div></span>", ["1 < 2 <3"]),
        (
            '<p>a<span class="ad">x<span>x</span>x</span> b<button>x</button><svg/>c',
            ["a bc"],
        ),
        (
            '<div hidden>x</div><div style="display: none">x</div><div id="cookieBar">x</div><p class="shadow">y',
            ["y"],
        ),
        ("<p>kept<script>never closed <p>x", ["kept"]),
        ('<p>kept<a href="cut', ["kept"]),
        (
            "<form><nav>x</nav><h1>Title</h1><p>all of the page",
            ["Title", "all of the page"],
        ),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    page = Page.unpacked(read_page(html).packed())
    assert extract_article_text(page, {}, 0).split("\n") == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</i>", "<a ", '<a b="', "<!--", "<", "&", "<script "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert read_page("<p>first</p>" + piece * 50_000).blocks[0].text == "first"
    assert time.process_time() - start_time < 3


@pytest.mark.parametrize("broadcast", [True, False])
def test_infers_unmarked_template_from_host_pages(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    articles = [
        [prose(30, 10 * page + line) for line in range(1 + page % 4)]
        for page in range(9)
    ] + [["Brief."], []]
    actual = extract_article_texts(
        spark,
        [
            make_unmarked_page(page_id, make_paragraphs(lines))
            for page_id, lines in enumerate(articles)
        ],
    )
    assert actual == ["\n".join(lines) for lines in articles]
    assert extract_article_texts(
        spark, [make_unmarked_page(9, make_paragraphs(["Brief."]))]
    ) != ["Brief."]


def test_duplicate_articles_and_shared_passages_are_not_boilerplate(spark):
    shared = prose(60, 1)
    duplicated = [prose(40, 2), prose(20, 3)]
    bodies = [f"<p>{duplicated[0]}</p><blockquote>{duplicated[1]}</blockquote>"] * 6
    bodies += [make_paragraphs([shared, prose(50, 10 + page)]) for page in range(8)]
    actual = extract_article_texts(
        spark,
        [make_unmarked_page(page_id, body) for page_id, body in enumerate(bodies)],
    )
    assert actual == ["\n".join(duplicated)] * 6 + [
        f"{shared}\n{prose(50, 10 + page)}" for page in range(8)
    ]


def make_unmarked_records(count, seed):
    return "".join(
        f'<div class="r"><b>{prose(1, seed + i)}</b><p>{prose(45, seed + i)}</p></div>'
        for i in range(count)
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{body}</div><div class="c">{records}</div>',
        '<div class="b">{menu}<h1>{title}</h1><div class="c">{body}</div><div class="d">{records}</div></div>',
        '<div class="a"><h1>{title}</h1></div><table><tr><td class="b">{menu}<td class="c">{body}{records}</table>',
        '<div id="post"><div class="post-header"><h1>{title}</h1>{menu}</div>{body}</div><div>{records}</div>',
    ],
)
def test_removes_unmarked_comments_even_when_longer_than_article(spark, layout):
    htmls, expected = [], []
    for page in range(12):
        title, heading, quote, *lines = (
            prose(12, 100 * page + line) for line in range(6 + page % 3)
        )
        body = f"{make_paragraphs(lines[2:])}<h2>{heading}</h2><ul><li>{lines[0]}<li>{lines[1]}</ul>"
        body += f'<blockquote>{quote}</blockquote><p><a href="/">Source {page}</a></p>'
        menu = '<div><a href="/">Home</a> Daily Example</div>'
        records = make_unmarked_records(page % 6, 5000 + 10 * page)
        htmls.append(layout.format(menu=menu, title=title, body=body, records=records))
        expected.append(
            "\n".join([title, *lines[2:], heading, *lines[:2], quote, f"Source {page}"])
        )
    assert extract_article_texts(spark, htmls) == expected


@pytest.mark.parametrize(
    "frame",
    [
        "{}",
        "<div>{}</div>",
        '<div class="x">Daily Example</div><div class="y">{}</div>',
    ],
)
def test_infers_template_for_rare_layout_on_large_host(spark, frame):
    articles = [prose(30, 7000 + page) for page in range(105)]
    htmls = [
        make_unmarked_page(page, make_paragraphs([articles[page]]))
        for page in range(100)
    ]
    for page in range(100, 105):
        comments = make_unmarked_records(2 + page % 3, 10 * page)
        htmls.append(
            f'<div class="b"><p>{articles[page]}</p><p>Tell a friend.</p></div><div class="c">{comments}</div>'
        )
    assert extract_article_texts(spark, map(frame.format, htmls)) == articles


def test_same_dom_path_is_classified_per_layout(spark):
    articles = [prose(30, 7000 + page) for page in range(54)]
    htmls = [
        make_unmarked_page(page, make_paragraphs([articles[page]]))
        for page in range(50)
    ]
    htmls += [
        f'<div class="l">{article}</div><div class="m"><p>{prose(80, -2)}</p></div>'
        for article in articles[50:]
    ]
    assert extract_article_texts(spark, htmls) == articles


@pytest.mark.parametrize("deduced_before", [False, True])
def test_page_with_unique_layout_falls_back_to_host_template(spark, deduced_before):
    articles = [prose(30, 7000 + page) for page in range(10)]
    htmls = [
        make_unmarked_page(page, make_paragraphs([articles[page]])) for page in range(9)
    ] + [f"<main>{articles[9]}</main>"]
    htmls[8] += '<div class="z">Updated</div>'
    pages = create_local_df(
        spark,
        [
            (page_id, "https://news.example/", html)
            for page_id, html in enumerate(htmls)
        ],
        PAGES_SCHEMA,
    )
    actual = extract_articles(
        pages, infer_templates(pages.filter("page_id < 7")) if deduced_before else None
    )
    assert actual.orderBy("page_id")["text", "templated"].collect() == [
        (text, text != articles[9]) for text in articles
    ]


# Boilerplate-like markup mapped to its expected article text. Numbered placeholders hold text that varies by page.
ARTICLE_TEMPLATE = "<h1>{0}</h1><p>{1}</p>"
BOILERPLATE_LOOKALIKES = {
    '<div class="layout sidebar-right"><article><h2>{0}</h2><p>{1}</p></article><aside>{2}</aside></div>': "{0}|{1}",
    '<div class="sidebar-left"><div><h2>{0}</h2><p>{1}<p>{2}</div><p class="widget">{3}</div><p>Imprint': "{0}|{1}|{2}",
    f'<div class="b">{ARTICLE_TEMPLATE}</div><div class="c">{{comments}}</div>': "{0}|{1}",
    f"<article>{ARTICLE_TEMPLATE}<h2>Readers say</h2>{{comments}}</article>": "{0}|{1}",
    f'<div>{ARTICLE_TEMPLATE}</div><div class="c"><ol><li><h4>{{2}}</h4><p>{{3}} {{4}}<li><h4>{{5}}</h4><p>{{6}}</ol>': "{0}|{1}",
    f'<div>{ARTICLE_TEMPLATE}</div><div id="comments"><article><h2>{{2}}</h2><p>{{3}} {{4}} {{5}}</article></div>': "{0}|{1}",
    f'<div>{ARTICLE_TEMPLATE}</div><div class="sidebar"><h2>{{2}}</h2><p>{{3}} {{4}} {{5}}</div>': "{0}|{1}",
    f"<article>{ARTICLE_TEMPLATE}<ol><li><b>Step</b><p>{{2}}</p><li><b>Step</b><p>{{3}}</p></ol>": "{0}|{1}|Step|{2}|Step|{3}",
    f"<div>{ARTICLE_TEMPLATE}<div><b>{{2}}</b><p>{{3}}</div><div><b>{{4}}</b><p>{{5}}</div><p>{{6}}": (
        "{0}|{1}|{2}|{3}|{4}|{5}|{6}"
    ),
    "<h1>{0}</h1><div><div><b>{1}</b><p>{2}</div><div><b>{3}</b><p>{4}</div></div>": "{0}|{1}|{2}|{3}|{4}",
    f'<article>{ARTICLE_TEMPLATE}<section id="related-work"><h2>Related work</h2><p>{{2}}</section>': "{0}|{1}|Related work|{2}",
    f'<article>{ARTICLE_TEMPLATE}<div class="related-posts">{{2}}</div><p class="ad-slot top">{{3}}<p>{{4}}': "{0}|{1}|{4}",
    '<article><h1>{0}</h1><p>{1} <span class="share-price">{2}</span> {3}</article>': "{0}|{1} {2} {3}",
    f'<main>{ARTICLE_TEMPLATE}<pre><span class="hljs-comment">{{2}}</span> <span class="token comment">{{3}}': "{0}|{1}|{2} {3}",
    "<article><header><h1>{0}</h1><p>By A. Writer {page}</p><p>{1}</p></header><p>{2}</article>": "{0}|{1}|{2}",
    f"<article>{ARTICLE_TEMPLATE}<h2>Ingredients</h2><p>{{2}}<div>Advertisement</div><p>{{3}}": "{0}|{1}|Ingredients|{2}|{3}",
    f'<article>{ARTICLE_TEMPLATE}<ul><li><a href="/a">{{2}}</a><li><a href="/b">{{3}}</a></ul></article>': "{0}|{1}|{2}|{3}",
    '<article class="one"><p>{0}</article><article class="two"><p>{0}</article>': "{0}",
}


@pytest.fixture(scope="module")
def lookalikes(spark):
    """Return the extracted and expected article texts for twelve pages of each markup pattern."""
    rows, expected = [], defaultdict(list)
    for host, (markup, article) in enumerate(BOILERPLATE_LOOKALIKES.items()):
        for page in range(12):
            texts = [prose(15, 10 * page + i) for i in range(7)]
            comments = make_unmarked_records(15 + page, 100 * page)
            html = f"<nav>Home</nav>{markup.format(*texts, comments=comments, page=page)}<footer>Contact</footer>"
            rows.append((page, f"https://{host}/", html))
            expected[markup].append(article.format(*texts).replace("|", "\n"))
    actual = (
        extract_articles(create_local_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    texts = [
        [row.text for row in actual if row.url == f"https://{host}/"]
        for host in range(len(BOILERPLATE_LOOKALIKES))
    ]
    return dict(zip(BOILERPLATE_LOOKALIKES, texts, strict=True)), expected


@pytest.mark.parametrize("markup", BOILERPLATE_LOOKALIKES)
def test_removes_boilerplate_and_keeps_lookalike_content(lookalikes, markup):
    actual, expected = lookalikes
    assert actual[markup] == expected[markup]


def test_equivalence_classes_match_explicit_occurrence_vectors(spark):
    bodies = [
        make_paragraphs(["Shared.", prose(9, i)][i % 2 :])
        + make_unmarked_records(i % 4, i)
        for i in range(20)
    ]
    htmls = [
        make_unmarked_page(page, body + "<h3>Note</h3>" * (page % 3 == 0))
        for page, body in enumerate(bodies)
    ]
    vectors = defaultdict(Counter)
    element_tokens = set()
    classes = defaultdict(set)
    for page_id, page in enumerate(map(read_page, htmls)):
        element_tokens.update(element.token for element in page.elements)
        for token, count in [
            *((e.token, e.count) for e in page.elements),
            *((b.token, 1) for b in page.blocks),
        ]:
            vectors[token][page_id] += count
    for token, vector in vectors.items():
        classes[frozenset(vector.items())].add(token)
    expected = [
        sorted(tokens)
        for vector, tokens in classes.items()
        if len(vector) >= 4 and tokens & element_tokens
    ]
    pages = create_local_df(
        spark, [(0, "https://a/", html) for html in htmls], PAGES_SCHEMA
    )
    actual = infer_templates(pages).filter("layout = -1")
    assert sorted(
        sorted(tokens) for (tokens,) in actual.select("tokens.token").collect()
    ) == sorted(expected)
    assert len(expected) >= 4


def test_keeps_repeated_sections_with_headings(spark):
    articles = [
        [prose(20, 10 * page + line) for line in range(3 + 2 * (page % 3))]
        for page in range(9)
    ]
    format_section = "<div><h2>{}</h2><p>{}</p></div>".format
    htmls = [
        f"<div><p>{lead}</p>{''.join(map(format_section, rest[::2], rest[1::2]))}</div>"
        for lead, *rest in articles
    ]
    assert extract_article_texts(spark, htmls) == [
        "\n".join(lines) for lines in articles
    ]


def test_single_page_falls_back_to_markup_heuristics(spark):
    semantic_html = (
        "<header><h1>Site</h1></header><nav>menu</nav><main><article><header><h1>Title</h1></header><p>One.</p>"
        '<div class="advert">buy</div><h2 id="related-work">Related work</h2><ul><li>Two <a href="/">words</a></ul>'
        f'<form>mail</form><footer>tags</footer></article><section id="comments"><article>{prose(90, 1)}</article>'
        "</section></main><aside>side</aside><footer>end</footer>"
    )
    plain_html = f'<div class="post"><h1>Title</h1><div><p>{prose(40, 2)}</p></div></div><div>Imprint</div>'
    assert extract_article_texts(spark, [semantic_html, plain_html]) == [
        "Title\nOne.\nRelated work\nTwo words",
        f"Title\n{prose(40, 2)}",
    ]


def test_keeps_short_sections_and_link_heavy_paragraphs(spark):
    sections = f'<section id="a"><p>Intro.</p></section><section id="b"><p>{prose(40, 1)}</p></section><p>End.</p>'
    link_heavy_html = '<div><a href="/">Home</a></div><article><p>See <a href="/">the whole report on it</a></p></article>'
    actual = extract_article_texts(
        spark, [f"<div>Site</div><main>{sections}</main>", link_heavy_html]
    )
    assert actual == [f"Intro.\n{prose(40, 1)}\nEnd.", "See the whole report on it"]


def test_handles_edge_case_rows(spark):
    long_article = [prose(10, line) for line in range(20_000)]
    rows = [
        (1, None, "<p>a"),
        (2, "http://b/", None),
        (None, "c", ""),
        (4, "http://d/", make_paragraphs(long_article)),
    ]
    rows += [(5, "http://copies/", "<div><p>same</p></div>")] * 5 + [
        (6, "http://e/", "<div>" * 20_000 + "deep")
    ]
    pages = with_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA))
    actual = (
        extract_articles(pages).orderBy("page_id").select("page_id", "text").collect()
    )
    assert actual == [
        (None, ""),
        (1, "a"),
        (2, ""),
        (4, "\n".join(long_article)),
        *[(5, "same")] * 5,
        (6, "deep"),
    ]
    assert extract_articles(pages.limit(0)).isEmpty()


def test_sample_matches_article_element_text(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        page_articles(spark, sample_dir).drop("templated").collect()
    ) == sorted(expected)
