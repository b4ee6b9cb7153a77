"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.html_text import extract_main_text, main_text
from tests.llm.support import get_physical_plan, table

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning, to nobody's surprise, the road was shut. "
    * 3
)
SECOND_PARAGRAPH = (
    "Ferries ran all day; the last one, late as ever, left at ten. Nobody was hurt. "
    * 3
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Boats</h2><p>{SECOND_PARAGRAPH}<p>Ok<ul><li>oars<li>ropes</ul>"
ARTICLE_TEXT = "\n".join(
    [
        "Flood",
        FIRST_PARAGRAPH.strip(),
        "Boats",
        SECOND_PARAGRAPH.strip(),
        "Ok",
        "oars",
        "ropes",
    ]
)
NAV_LINKS_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/n">All the news, every day.</a></ul>'
)
COMMENTS_HTML = (
    f"<p>{'Well, I for one, having read this twice, cannot agree. ' * 30}</p>"
)
COOKIE_NOTICE = "We use cookies, as everybody does. Carry on to accept them."
HTML_FRAGMENTS = [*"<>/=\"' &#;x\n", "<p>", "</p>", "<td>", "<nav>", "<!--", "<a "]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<footer>{COOKIE_NOTICE}</footer></article><aside>{COMMENTS_HTML}</aside></main><footer>{COOKIE_NOTICE}</footer>",
    "classes": f'<div id="header">Site</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}'
    f'<div class="ad-slot">{COOKIE_NOTICE}</div></div><div id="comments"><article>{COMMENTS_HTML}</article></div>',
    "no hints": f'<div class="a">{NAV_LINKS_HTML}</div><div class="b">{COOKIE_NOTICE}</div>'
    f'<div class="c">{ARTICLE_HTML}</div><div class="d"><h3>More</h3><p>{COOKIE_NOTICE}</p></div>',
    "bare wrappers": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{COOKIE_NOTICE}</p></div>",
    "unmarked comments": f'<div class="x">{ARTICLE_HTML}</div><div class="y">{COMMENTS_HTML * 2}</div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><p>{COOKIE_NOTICE}</table>",
    "flat": f"<head><title>Site</title>{NAV_LINKS_HTML}{ARTICLE_HTML}<div>{COOKIE_NOTICE}</div><form><p>{COOKIE_NOTICE}</form>",
    "in a form": f"<form><p>{COOKIE_NOTICE}</p><article>{ARTICLE_HTML}<button>Send</button></article></form>",
    "heading apart": f'<div class="x">{ARTICLE_HTML.replace("</h1>", "</h1><div class=y>")}</div></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text", "just text"),
        (
            "<p>a &amp;lt; b&#33;&#x1F642; &eacute;&nbsp;\n\t&bogus;",
            "a &lt; b!🙂 é &bogus;",
        ),
        (
            "<P>un<b>believ</B>able <i>and</i> <a href=x>so</a> on",
            "unbelievable and so on",
        ),
        ("<p><b>one<br><p>two<br/>three</p></div></b>", "one\ntwo\nthree"),
        ('<p title="a > b">1 < 2 <3</p>', "1 < 2 <3"),
        ('<p>a<script>x = "</p><p>"</script><!-- <p>no --><style>p{}</style>b', "ab"),
        (
            "<p>a<span hidden><span>x</span>y</span><svg/>b<i style='display: none'>z</i>",
            "ab",
        ),
        (
            "<article><header><h1>T</h1></header><div>a</div><pre>b\n c</pre></article>",
            "T\na\nb c",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>a<script>never closed", "a"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=range(12),
)
def test_parsing_matches_browser_behaviour(html, text):
    assert main_text(html) == text


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalises_whitespace_in_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.parametrize(
    "noise", ["<div>", "<", "<a x='", "</b>", "<!--", "<span hidden>"]
)
def test_parses_pathological_html_in_linear_time(noise):
    assert main_text(f"<article>text</article>{noise * 100_000}").startswith(
        ("text", "<<")
    )


def test_handles_null_empty_and_very_long_pages(spark):
    pages_df = table(
        spark,
        [(1, None), (2, ""), (3, f"<p>{FIRST_PARAGRAPH}" * 20_000)],
        "id long, html string",
    )
    texts = [row.text for row in extract_main_text(pages_df).orderBy("id").collect()]
    assert texts == ["", "", "\n".join([FIRST_PARAGRAPH.strip()] * 20_000)]


def test_query_extracts_full_articles_without_shuffle(spark, data_dir):
    expected = []
    for page in queries.read_table(spark, data_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    articles_df = queries.query_main_text(spark, data_dir)
    assert get_physical_plan(articles_df).count(
        "apply("
    ) == 1 and "Exchange" not in get_physical_plan(articles_df)
    assert sorted(articles_df.collect()) == sorted(expected)
