"""What belongs to an article is told by what it holds, not by names alone.  The pages are made up for the test."""

from __future__ import annotations

import pytest

from dispatchlens.llm.html_text import extract_text, parse_page

LONG = " ".join(["This sentence belongs to the article."] * 20)

STAYS = {
    "form around the page": (f"<form><nav>menu</nav><h1>Title</h1><p>{LONG}</p></form>", f"Title {LONG}"),
    "heading named after related work": (f'<article><p>{LONG}</p><h2 id="related-work">Related work</h2></article>', f"{LONG} Related work"),
    "section on search": (f'<article><p>{LONG}</p><section id="search-algorithms"><p>On search</p></section></article>', f"{LONG} On search"),
    "paragraph on social history": (f'<article><p>{LONG}</p><p class="social-history">Then</p></article>', f"{LONG} Then"),
    "header of the article": (f"<header>Site</header><article><header><h1>Title</h1></header><p>{LONG}</p></article>", f"Title {LONG}"),
    "named header of the article": (f'<div><div class="post-header"><h1>Title</h1></div><div class="text"><p>{LONG}</p></div></div>', f"Title {LONG}"),
}

GOES = [
    "<nav><ul><li>Home</li></ul></nav>", "<footer>Imprint</footer>", "<header><b>Site name</b></header>", "<aside>See also</aside>",
    '<div class="cookie-notice">We use cookies</div>', '<div id="related-posts"><a href="/1">Another story</a></div>',
    '<form class="search">Find <button>Go</button></form>', f'<section class="comments"><p>I disagree. {LONG} {LONG}</p></section>',
    '<div class="ad">Buy now</div>', '<div class="footer-copyright-2024"><a href="/c">Rights</a></div>',
]


@pytest.mark.parametrize("name", STAYS)
def test_parts_of_the_article_stay(name):
    html, expected = STAYS[name]
    page = parse_page(f"<html><body>{html}</body></html>")
    assert page.text(page.best_path()[0]) == expected


@pytest.mark.parametrize("part", GOES)
@pytest.mark.parametrize("inside", [True, False])
def test_parts_around_the_article_go(part, inside):
    page = parse_page(f"<body><article><p>{LONG}</p>{part}</article></body>" if inside else f"<body>{part}<div><p>{LONG}</p></div></body>")
    assert page.text(page.best_path()[0]) == LONG


def test_no_pages_and_columns_with_other_meanings(spark):
    pages = spark.createDataFrame(
        [(1, None, None, "x", "y"), (2, "http://a.b/c", f"<p>{LONG}</p>", "x", "y"), (2, "http://a.b/c", f"<p>{LONG}</p>", "x", "y")],
        "page_id long, url string, html string, host string, path string",
    )
    assert sorted((r.page_id, r.text) for r in extract_text(pages).collect()) == [(1, ""), (2, LONG), (2, LONG)]
    assert extract_text(pages.limit(0)).count() == 0
