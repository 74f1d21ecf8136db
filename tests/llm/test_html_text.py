"""Main text of made-up pages: layouts that weren't learned from, broken markup, and
odd rows."""

from __future__ import annotations

import pytest

from stayflow.llm.html_text import block_statistics, extract_text, main_text, page_blocks, train
from stayflow.llm.chain_field import decode
from stayflow.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def field():
    return train(labelled_pages())


NEWS = """<!doctype html><html><head><title>Ferry back</title><style>p{}</style></head><body class="page">
<header class="site-header"><a href="/">Harbour News</a><nav><a href="/a">Home</a> <a href="/b">Sport</a></nav></header>
<div class="cookie-consent">We use cookies to remember what you read. <button>Fine</button></div>
<main><article id="post-7"><h1>Ferry back in service</h1><p>The ferry   sails again &amp; runs
hourly.</p><div class="ad-slot"><p>Buy two anchors and get a third for nothing.</p></div><p>Tickets cost &lt;b&gt; four
<b>pounds</b>.<br>Dogs travel free.</p><ul><li>First boat: 6&nbsp;am</li><li>Last boat: 9 pm</li></ul><script>var x = "<p>no</p>";</script>
</article><section id="comments"><h2>Comments</h2><p>I missed that boat so much, thank you for the good news.</p></section></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/c">Storm ahead</a></li></ul></aside>
<form action="/s"><p>Write to us about this page.</p><textarea>text</textarea></form>
<footer><p>&copy; Harbour News. All rights reserved.</p></footer></body></html>"""
NEWS_TEXT = ("Ferry back in service\nThe ferry sails again & runs hourly.\nTickets cost <b> four pounds. Dogs travel free.\n"
             "First boat: 6 am\nLast boat: 9 pm")


def test_layouts_that_were_not_learned_from(field):
    plain = ("<body><div class='navigation'><a href=1>One</a> | <a href=2>Two</a></div><div class='blog-post'><h2>Bread</h2>"
             "<p>Mix flour, water and salt. Wait for a day.<p>Bake it until it is brown, and let it cool.</div>"
             "<div class='footer'>Made by hand.</div>")
    assert main_text([NEWS, plain], field) == [
        NEWS_TEXT, "Bread\nMix flour, water and salt. Wait for a day.\nBake it until it is brown, and let it cool."]


def test_held_out_layouts(field):
    wrong = total = 0
    for page in labelled_pages(200, seed=77):
        blocks = page_blocks(page)
        found = decode(field.evidence(block_statistics(blocks)).tolist(), field.pairs) if blocks else []
        wrong += sum(b.main != main for b, main in zip(blocks, found))
        total += len(blocks)
    assert total > 2000 and wrong / total < 0.01


def test_broken_markup(field):
    pages = ["<article><p>An open <b>tag<p>and another.</article></div></div>", "<article>Text only, no end.",
             "<article><p>a < b &unknown; &#x41;&#0;</p>", "<!-- <article><p>never</p> -->", "<script>if (a < b) {}", "<p", "", None]
    assert main_text(pages, field) == [
        "An open tag\nand another.", "Text only, no end.", "a < b &unknown; A�", "", "", "", "", ""]


def test_rows(spark, field):
    long = "<article>" + "<p>word word word word.</p>" * 20_000 + "</article>"
    rows = [(1, "u", NEWS, "x"), (1, "u", NEWS, "x"), (2, None, None, "x"), (None, "v", "", None), (3, "w", long, "x")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), field)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    by_id = sorted(found.collect(), key=lambda r: (r.page_id is None, r.page_id))
    assert [(r.page_id, r.url, r.n_chars) for r in by_id] == [
        (1, "u", len(NEWS_TEXT)), (1, "u", len(NEWS_TEXT)), (2, None, 0), (3, "w", 20_000 * 21 - 1), (None, "v", 0)]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string"), field).count() == 0
