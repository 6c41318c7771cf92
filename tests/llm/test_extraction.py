"""Tests for main-text extraction. All pages and comments are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linewise.llm.extraction.consensus import with_main_text
from linewise.llm.extraction.containers import Outline
from linewise.llm.joins import MAX_BROADCAST_ROWS
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_prose,
    table,
    with_clashing_columns,
)
from tests.support.inputs import override_limits

PAGE_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Title</title><style>p{margin:0}</style></head>
<body class="has-sidebar">
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home<li><a href="/a">About</ul></nav>
<div class="cookie-notice"><div>We use cookies to improve this site.</div></div>
<div class="page with-sidebar"><article>%s</article><aside><p>More from us, at great length and in detail.</aside></div>
<section id="comments"><article><p>A reader writes far more than the author did.</p></article></section>
<form><label>Email</label><input name="a>b"><button>Send</button></form><footer>&copy; The Site</footer>"""

ARTICLE_CASES = {
    "blocks": (
        "<h1>Head</h1><p>One\n  two</p><ul><li>a<li>b</ul>tail",
        "Head\nOne two\na\nb\ntail",
    ),
    "inline markup": (
        '<p>un<b>broken</b> <a href="/x?a>b">link</a>, and<i> more</i></p>',
        "unbroken link, and more",
    ),
    "unclosed tags": (
        "<p><b>first<br><p>second</span></div2><p>third",
        "first\nsecond\nthird",
    ),
    "references": (
        "<p>&lt;p&gt; &amp;amp; caf&eacute;&nbsp;&#8364;&#x1F600; a < b</p>",
        "<p> &amp; café €😀 a < b",
    ),
    "scripts": (
        '<p>a<script>var s = "</p><p>no";</script>b<!-- <p>no</p> --></p><noscript>no</noscript>',
        "ab",
    ),
    "adverts": (
        '<p>a</p><div class="ad-slot-3">Buy</div><p>b<span class="sponsored">Buy</span></p>',
        "a\nb",
    ),
    "hidden": (
        '<p hidden>no</p><p style="display: none">no</p><p>yes<svg><text>no</text></svg></p>',
        "yes",
    ),
    "menus": (
        '<p>Some text.</p><ul><li><a href="/1">one</a><li><a href="/2">two</a></ul>',
        "Some text.",
    ),
    "a paragraph that is a link": (
        '<p>See:</p><p><a href="/1">the source</a></p>',
        "See:\nthe source",
    ),
    "anchors": (
        '<h2 id="side-effects">Side effects</h2><p>None.<h2 class="promo">Buy</h2>',
        "Side effects\nNone.",
    ),
    "listings": (
        '<pre>x = 1 <span class="comment"># one</span><button>Copy</button></pre>',
        "x = 1 # one",
    ),
    "column heads": (
        '<p>Figures:</p><table><tr><th class="header">Year<tr><td>1</table>',
        "Figures:\nYear\n1",
    ),
    "sections": (
        "<section><p>one</p></section><section><p>two</p></section>",
        "one\ntwo",
    ),
    "tables": (
        "<p>Figures:</p><table><tr><td>1<td>2<tr><td>3</table>",
        "Figures:\n1\n2\n3",
    ),
}


def extract_single_page_text(markup):
    outline = Outline(markup)
    return outline.text_of(outline.own_choice())


@pytest.mark.parametrize("case", ARTICLE_CASES)
def test_extracts_article_blocks(case):
    markup, expected = ARTICLE_CASES[case]
    assert (
        extract_single_page_text(
            f"<nav>Menu</nav><article>{markup}</article><footer>End</footer>"
        )
        == expected
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        PAGE_WITH_BOILERPLATE,
        "<form><div>%s</div></form>",
        "<table><tr><td>Menu<td>%s",
        "%s",
    ],
)
def test_extracts_article_without_boilerplate(wrapper):
    article = generate_prose(1)
    assert (
        extract_single_page_text(
            wrapper % "".join(f"<p>{line}</p>" for line in article.split("\n"))
        )
        == article
    )


@pytest.mark.parametrize(
    "filler",
    ["<div>", "</div>", "<b>", '<a x="', "<!", "<", "&#" + "0" * 5000],
    ids=range(7),
)
def test_parses_pathological_markup_in_linear_time(filler):
    assert "text" in extract_single_page_text(
        "<p>text</p>" + filler * (300_000 // len(filler))
    )


@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div class=ad>|</div>|<td>|<tr>|<li>|<a href>|<svg>|x| ".split(
                "|"
            )
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = extract_single_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def make_page_without_class_hints(seed, article_words, comment_words):
    """Return ``(markup, expected_text)`` for a page whose CSS classes do not identify the article."""
    article = generate_prose(seed, article_words)
    comment = generate_prose(100 + seed, comment_words)
    layout = f'<div class="q{seed} z"><p>{article}</div><div class="k"><div class="m"><p>{comment}</div></div>'
    return f'<div id="w">{layout}</div>', article.replace("\n", " ")


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_host_consensus_selects_article_over_longer_comments(spark, broadcast_rows):
    typical_pages = [
        make_page_without_class_hints(seed, 80, 20) for seed in range(1, 7)
    ]
    comment_heavy_page = make_page_without_class_hints(7, 10, 300)
    other_template = [
        (PAGE_WITH_BOILERPLATE % f"<p>{text}</p>", text)
        for text in (
            generate_prose(8, 25),
            generate_prose(9, 25),
            generate_prose(10, 25),
            "",
        )
    ]
    pages = [
        *[
            ("http://www.Site.example:80/a", *page)
            for page in [*typical_pages, *other_template]
        ],
        ("https://site.example/b?c", *comment_heavy_page),
        *[("https://other.example/", *page) for page in other_template[:2]],
    ]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(pages)]
    with override_limits(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        extracted = sorted(with_main_text(table(spark, "pages", rows)).collect())
    assert extract_single_page_text(comment_heavy_page[0]) != comment_heavy_page[1]
    assert [row.text for row in extracted] == [text for _, _, text in pages]
    assert all(row.by_consensus for row in extracted)
    assert extracted[0].content_path == "body>div.w>div.q#.z"


def test_consensus_path_is_not_applied_to_other_templates(spark):
    menu = '<div><a href="/">Home</a> <a href="/a">About</a></div>'
    layouts = ["<div><p>%s</div>"] * 3 + [
        f"{menu}<main><p>%s</main>",
        "<div>Intro<article><p>%s</article></div>",
    ]
    texts = [generate_prose(seed, 20) for seed in range(20)]
    rows = [
        (page_id, "http://site.example/", layouts[page_id % 5] % text)
        for page_id, text in enumerate(texts)
    ]
    extracted = sorted(with_main_text(table(spark, "pages", rows)).collect())
    assert [(row.text, row.by_consensus) for row in extracted] == [
        (text, True) for text in texts
    ]


def make_template_pages(name):
    """Build one template's pages, including two-part articles, a comment-heavy page and an empty ``<article>``."""
    first = generate_prose(1, 25)
    second = generate_prose(2, 6)
    comment = generate_prose(3, 300)
    wrapper = f'<div class="category-{name}">%s</div>'
    section = '<div class="text"><p>%s</div>'
    comment_markup = f'<div class="k{name}"><p>{comment}</div>'
    return [
        *[(wrapper % (section % first + section % second), f"{first}\n{second}")] * 3,
        (wrapper % (section % second) + comment_markup, second),
        *[(wrapper % f"<article><p>{first}</article>", first)] * 2,
        (
            wrapper % "<article></article>" + f'<div class="m{name}"><p>{second}</div>',
            "",
        ),
    ]


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_uses_consensus_for_every_template_of_a_host(spark, broadcast_rows):
    templates = {
        "http://many.example/": "abcdefghijkl",
        "http://more.example/": "klmno",
        "http://few.example/": "a",
    }
    pages = [
        (url, *page)
        for url, names in templates.items()
        for name in names
        for page in make_template_pages(name)
    ]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(pages)]
    no_consensus_rows = [
        (1000, "http://many.example/", None),
        (1001, "http://many.example/", "<p>a"),
        (1002, None, "<p>b"),
    ]
    with override_limits(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        extracted_df = with_main_text(
            with_clashing_columns(table(spark, "pages", [*rows, *no_consensus_rows]))
        )
    assert_extra_columns_preserved(extracted_df)
    actual = [
        row[1:]
        for row in sorted(
            extracted_df.select("page_id", "text", "by_consensus").collect()
        )
    ]
    assert actual == [
        *[(text, True) for _, _, text in pages],
        ("", False),
        ("a", False),
        ("b", False),
    ]


def test_handles_edge_case_pages(spark):
    long_text = "word " * 400_000 + "end"
    rows = [
        *[(1, None, "<p>a</p>")] * 2,
        (2, "http://h/", None),
        (3, "http://h/", ""),
        (4, "?", "<nav>x</nav>"),
    ]
    extracted_df = with_main_text(
        with_clashing_columns(
            table(spark, "pages", [*rows, (None, "http://h/", long_text)])
        )
    )
    assert_extra_columns_preserved(extracted_df)
    assert sorted(row.text for row in extracted_df.collect()) == [
        "",
        "",
        "",
        "a",
        "a",
        long_text,
    ]
