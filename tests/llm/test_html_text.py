"""Main text of small pages; all pages are made up."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings, strategies as st

from millrace.llm.html_text import best_region, learn_weights, main_text, with_main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p {x: y}</style></head><body>
<nav><a href=/>Home</a> <a href=/b>About us</a></nav><header>The Morning Post</header>
<article><h1>Two &amp; three</h1><p>First   <b>bo</b>ld
line.</p><div class="ad-box"><p>Buy this lamp today</p></div><!-- hidden --><p>Second&nbsp;line<br>goes on &lt;here&gt;.</p>
<script>var p = "<p>no</p>";</script></article>
<section id="comments"><p>I liked reading this very much</p></section><footer>All rights reserved</footer></body></html>"""


def test_the_article_is_left():
    assert main_text(PAGE, learn_weights()) == "Two & three\n\nFirst bold line.\n\nSecond line goes on <here>."


def test_a_page_without_an_article_element():
    page = PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    assert main_text(page, learn_weights()) == main_text(PAGE, learn_weights())


@pytest.mark.parametrize("start, end", [
    ('<div class="wrapper has-sidebar">', "</div>"), ('<div class="no-sidebar">', "</div>"), ('<div id="sidebar">', "</div>"),
    ('<form action="/">', "</form>"), ('<form><div class="widget">', "</div></form>"),
])
def test_what_wraps_the_page_does_not_hide_its_text(start, end):
    for page in (PAGE, PAGE.replace("article>", "div>")):
        wrapped = page.replace("<body>", f"<body>{start}").replace("</body>", f"{end}</body>")
        assert main_text(wrapped, learn_weights()) == main_text(PAGE, learn_weights())


def test_an_article_in_a_small_wrapper_is_found_and_a_comment_is_not():
    story = "<article><p>Rain fell all day</p></article>"
    links = f"<nav>{'<a>Other page</a> ' * 20}</nav>"
    assert main_text(f"<body>{links}<div class='widget'>{story}</div></body>", learn_weights()) == "Rain fell all day"
    talk = f"<div id='comments'>{'<article><p>I saw it too</p></article>' * 3}</div>"
    advert = "<article class='promo'><p>Buy a coat</p></article>"
    assert main_text(f"<body>{story}{advert}{talk}</body>", learn_weights()) == "Rain fell all day"


def test_names_that_only_hold_a_listed_word_are_kept():
    page = "<article><p>First part.</p><div class='related-work'><p>Earlier studies.</p></div><div id='share-price'><p>It rose.</p></div></article>"
    assert main_text(page, learn_weights()) == "First part.\n\nEarlier studies.\n\nIt rose."


def test_quotation_marks_in_tags():
    for tag in ("<p title=it's>", "<p class=a data-x='1 > 2' title=\"it's > that\">", "<p title=\"never closed>", "<p '>"):
        assert main_text(f"<article>{tag}One &gt; two</p><p>It's three</p></article>", learn_weights()) == "One > two\n\nIt's three"


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_the_best_region_has_the_highest_sum(scores):
    start, end = best_region(scores)
    assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2))])


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<"), (4, "<p"), (5, "plain words only"), (6, "<nav>Home</nav>"), (7, "<p>" + "word " * 60_000), (8, PAGE), (8, PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url")
    found = {row.page_id: row.text for row in with_main_text(pages).collect()}
    assert (found[1], found[2], found[5], found[6]) == ("", "", "plain words only", "")
    assert found[7] == ("word " * 60_000).strip()
    assert with_main_text(pages).count() == len(rows)
