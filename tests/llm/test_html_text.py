from __future__ import annotations

import time

import pytest

from cohortkit.llm.html_text import extract_main_text, main_text
from tests.llm.helpers import documents

#: Made-up sentences with and without function words.
LONG = "The house on the hill was built in the year when the river had left its old bed and it is still there."
WORDS = "Thorn brask velm oddrin quast belm torvik anstel."


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain", "plain"),
        (f"<article><h1>Title</h1><p>{LONG}</p><p>{WORDS}</p><p>End.</article>", f"Title\n{LONG}\n{WORDS}\nEnd."),
        (f"<article><p>{LONG}<p>Un<b>closed &amp; bold<br>line &copy; &#65;&nbsp;x</article><footer>Foot", f"{LONG}\nUnclosed & bold line © A x"),
        (f"<nav><ul><li><a href='/'>Home</a></ul></nav><div class='ad'>{LONG}</div><main><p>{LONG}</main>", LONG),
        (f"<article><p>{LONG}</p><section id=comments><p>{LONG}</p></section><aside>{LONG}</aside><form>{LONG}</form></article>", LONG),
        (f"<script>var a = '<p>{LONG}</p>';</script><!-- <p>{LONG}</p> --><style>p > a {{}}</style><article><p title='a > b'>{LONG}</p></article>", LONG),
        # Without an article element the text itself decides, and short blocks follow their neighbours.
        (f"<body class='has-sidebar'><h2>Heading</h2><p>{LONG}</p><p>So be it.</p><p>{LONG}</p><div><a href=x>{LONG}</a></div><p>Legal</p>", f"Heading\n{LONG}\nSo be it.\n{LONG}"),
        (f"<header><h1>Site</h1></header><article class='post comment-open'><header><h1>Title</h1></header><p>{LONG}</p></article>", f"Title\n{LONG}"),
        # Only what is hidden itself goes, and layout words inside class names don't matter.
        (f"<article style='overflow:hidden' title=hidden><div class='overflow hidden-xs' data-x='display:none'><p>{LONG}</p></div><p hidden>{LONG}</p><p style='color:red; display: none'>{LONG}</p><p aria-hidden=true>{LONG}</p></article>", LONG),
        (f"<article><div class='elementor-widget elementor-widget-text-editor'><p>{LONG}</p></div><div class='text-widget'><p>{LONG}</p></div><div class='widget'>{LONG}</div><div class='related-posts'>{LONG}</div></article>", f"{LONG}\n{LONG}"),
        (f"<body><div class='elementor-widget-text-editor'><p>{LONG}</p></div><div class='widget'>{LONG}</div><div class='top-banner'>{LONG}</div><div class='site-footer'>{LONG}</div>", LONG),
        # Names of an article's own parts, and formulas, are no reason to lose text.
        (f"<article><section id='related-work'><p>{LONG}</p></section><p class='market-share'>{LONG}</p><h2 id='navigation'>Nav</h2><div id='ad-hoc-networks'>{LONG}</div></article>", f"{LONG}\n{LONG}\nNav\n{LONG}"),
        (f"<body><div id='copyright-law'><p>{LONG}</p></div><div id='main-nav'>{LONG}</div>", LONG),
        ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be.</p></article>", "Let x=1 be."),
        ("<nav><a href=/>Home</a></nav><p>One.</p><p>Two.</p><p>Three.</p><footer>Foot</footer>", "One.\nTwo.\nThree."),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_every_page_gives_a_row(spark):
    pages = documents(spark, [(1, "u", f"<article><p>{LONG}😀"), (2, None, None), (None, "u", "")], "page_id long, url string, html string")
    assert {(r.page_id, r.url, r.text, r.n_chars) for r in extract_main_text(pages).collect()} == {
        (1, "u", LONG + "😀", len(LONG) + 1), (2, None, "", 0), (None, "u", "", 0)
    }
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize(
    "part", ["<a ", "<script ", "<!", "<a '", '<a "', "<b>", "<b><p>x", "</i>", "<div>", "<ul><li><b>", "<td><i>", "<!--", "<a b='>' ", "< ", "&#", "<p"]
)
def test_broken_markup_takes_one_pass(part):
    times = []
    for size in (20_000, 1_000_000):
        page = part * (size // len(part))
        start = time.process_time()
        main_text(f"<table><tr><td><p>{LONG}</p>{page}<p>{LONG}")
        times.append(time.process_time() - start)
    # Fifty times the length, with room for other work on the machine.
    assert times[1] < 0.5 + 200 * times[0] and times[1] < 20
