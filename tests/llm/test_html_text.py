"""Main text of small made-up pages."""

from __future__ import annotations

from time import process_time

import pytest

from clickflow.llm.html_text import extract_text, main_text

LONG = "This sentence is part of the article and runs on for a while, as prose does. " * 3
STORY = " ".join(LONG.split())
MENU = "<nav><ul>" + "".join(f'<li><a href="/{i}">Item {i}</a></li>' for i in range(8)) + "</ul></nav>"


@pytest.mark.parametrize("html,text", [
    (f"<html><head><title>T</title><script>var p='</p>';</script></head><body>{MENU}<div class='ad'>Buy this now, please.</div>"
     f"<article><h1>A &amp; B&#33;</h1><p><b>{LONG}<br><p>Short.</article><footer>&copy; shop</footer></body></html>",
     f"A & B! {STORY} Short."),
    (f"<body><div id=menu><a href=/>Home</a> <a href=/x>More</a></div><div><p>{LONG}</p><p>Sec<i>ond</i>\n part</p></div>"
     f"<div class='reader comments'><p>{LONG}</p></div><form><p>{LONG}</p></form></body>", f"{STORY} Second part"),
    (f"<body><header><h1>Shop</h1></header><main><div class=story><p>{LONG}</p></div><aside><p>{LONG}</p></aside>"
     f"<div class='cookie-notice'>We store things.</div><ul><li>one<li>two</ul></main></body>", f"{STORY} one two"),
    # The article's own header stays; comments may be articles within it.
    (f"<body><article class=newsletter><header><h1>Title</h1></header><p>{LONG}</p>"
     f"<article class=comment><p>{LONG}</p></article></article></body>", f"Title {STORY}"),
    # Menus and headers without an article element, and hidden text.
    (f"<body><header><p>{LONG}</p></header><h1>Title</h1><p>{LONG}</p><p style='display: none'>{LONG}</p>"
     "<ul><li><a href=/a>A</a> <li><a href=/b>B</a> <li><a href=/c>C</a></ul></body>", f"Title {STORY}"),
    # Notices, teasers and comments without a mark, on a page without an article element.
    (f"<html><head><title>T</title></head><body><div>We store things. <a href=/ok>Fine</a></div><h1>Title</h1>"
     f"<div><p>{LONG}</p><p>{LONG}</p></div><div><a href=/1>Ten tricks</a> read on</div><div><b>Ann</b> <i>today</i> Nice!</div>"
     "</body></html>", f"Title {STORY} {STORY}"),
    # The end tag of the head may be left out, and the body's start tag too.
    (f"<html><head><title>T</title><body><p>{LONG}</p></body></html>", STORY),
    (f"<html><head><meta charset=utf-8><title>T</title><p>{LONG}</p></html>", STORY),
    ("<head><title>T</title>plain text", "plain text"),
    (f"<head><noscript><img src=a><p>Turn scripts on</p></noscript><title>T</title><body><p>{LONG}</p></body>", STORY),
    # Frames around the page that are named for the layout, and headings and sections named for what they say.
    (f"<body><div class='content has-sidebar'><article><p>{LONG}</p></article></div></body>", STORY),
    (f"<body><div class='page-with-sidebar no-sidebar'><article><p>{LONG}</p></article></div></body>", STORY),
    (f"<body><div id=menu-left class=sidebar-layout><p>{LONG}</p></div></body>", STORY),
    (f"<body><form action=/><div id=menu><a href=/>Home</a></div><article><p>{LONG}</p></article></form></body>", STORY),
    (f"<article><h2 id='share-prices'>Prices</h2><p>{LONG}</p><h2 id='navigation-at-sea'>Sea</h2><section id='related-work'><p>Work"
     f"</p></section><div class='related'>More</div></article>", f"Prices {STORY} Sea Work"),
    # Density tells the article from teasers that come first, with and without a main element.
    (f"<body><article><a href=/1>Ten tricks</a> read on</article><article><p>{LONG}</p></article></body>", STORY),
    (f"<body><main><article><a href=/1>Ten tricks</a> read on</article><article><p>{LONG}</p></article></main></body>", STORY),
    # One wrapper around the whole page changes nothing.
    (f"<html><body><div><div><div>We store things. <a href=/ok>Fine</a></div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p></div>"
     "<div><b>Ann</b> <i>today</i> Nice!</div></div></div></body></html>", f"Title {STORY} {STORY}"),
    ("", ""), (None, ""), ("<html><body></body></html>", ""), ("no markup  at all", "no markup at all"),
    ("<p>unclosed <b>tags", "unclosed tags"), ("<!-- only a comment -->", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["<span>", "<div>", "<p><b>", "<li><i>", "<x></y>"])
def test_unclosed_tags_take_linear_time(tag):
    """Eight times the tags take about eight times as long, where a walk through all open elements would take 64."""
    took = []
    for tags in (12_500, 100_000):
        start = process_time()
        assert main_text(tag * tags + "text") == "text"
        took.append(process_time() - start)
    assert took[1] < 24 * took[0]


def test_pages_keep_their_rows(spark):
    deep = "<div>" * 5_000 + LONG + "</div>" * 5_000
    pages = spark.createDataFrame([(1, "u", deep), (1, "u", deep), (2, None, None), (None, "v", "<p>ünï</p>")],
                                  "page_id long, url string, html string")
    found = extract_text(pages.selectExpr("*", "1 AS text")).collect()
    assert sorted((str(r.page_id), r.text, r.n_chars) for r in found) == sorted(
        [("1", STORY, len(STORY))] * 2 + [("2", "", 0), ("None", "ünï", 3)])
    assert extract_text(pages.limit(0)).count() == 0
