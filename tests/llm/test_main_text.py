"""Tests for main-text extraction. All HTML pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import math

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.samples import documents, random_text
from ticketlake.llm.main_text import (
    DensityStats,
    composite_density,
    extract_main_text,
    extract_article_text,
)

FIRST = random_text(1, 60)
SECOND = random_text(2, 45)
THIRD = random_text(3, 50)
OTHER = random_text(4, 300)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
STORY_TEXT = f"Title {FIRST} {SECOND} End."
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in random_text(5, 12).split()
)

PAGES = {
    "without hints": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div>See <ul>{LINKS}</ul></div></div>(c) us",
    "with unmarked notices and comments": (
        f"<div>We store cookies. {random_text(7, 15)}</div><ul>{LINKS}</ul><div><h1>Title</h1><div>{STORY[14:]}</div></div>"
        f"<div>{f'<div><a href=/reader>A reader</a><p>{random_text(8, 20)}</div>' * 4}</div><p>{random_text(9, 12)}</p>"
    ),
    "in a wrapper that is named for its sidebar": f'<div class="with-sidebar"><div>{STORY}</div><nav>Up</nav></div>',
    "laid out by a table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td><a href=/>Home</a> | 2026</table>",
    "with longer comments": f'<article>{STORY}</article><section id="comments"><article><p>{OTHER}</article></section>',
    "with furniture inside": (
        f'<article>{STORY}<aside>{OTHER}</aside><div class="adSlot">Buy</div><form>Mail <input></form>'
        "<p hidden>x</p><footer>Tags</footer>"
        '<script>let p = "</p>";</script><style>p {}</style><!-- note --></article>'
    ),
    "in a form": f'<form><div class="has-sidebar"><main>{STORY}</main><div role="dialog">{OTHER}</div></div></form>',
    "with its headline in a header": (
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><div>{STORY[14:]}</div></article>"
    ),
    "without end tags": f"<title>Tab</title><nav>{LINKS}</nav><div><h1>Title<p><b>{FIRST}<br>{SECOND}<p>End.",
    "with stray tags": f"</div></span><![if x]><![odd]><div>{STORY}</b></div></html></body>",
    "with awkward attributes": f"""<svg/><DIV title="a > b" data-x='<p>'>{STORY}</DIV><P CLASS=ad>{OTHER}""",
    "cut off inside a tag": STORY + "<a " * 100_000,
    "cut off inside a comment": STORY + "<!-- " * 100_000,
    "with an endless reference": STORY.replace("End.", "End&#" + "0" * 5000 + "46;"),
    "deeply nested": "<div>" * 5000 + STORY,
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_without_boilerplate(name):
    assert extract_article_text(PAGES[name]) == STORY_TEXT


def test_includes_text_dense_siblings_of_densest_node():
    page = f"<div>{STORY}</div><div><ul>{LINKS}</ul></div><div><p>{THIRD}</p></div>"
    assert extract_article_text(page) == f"{STORY_TEXT} {THIRD}"


def test_decodes_entities_and_splits_words_only_at_block_and_br_tags():
    page = "<p> Fish &amp;\n\tch<i>ip</i>s&#33; &lt;b&gt; <a href=/x>a li</a>nk</p><ul><li>one<li>two<br>three</ul>"
    assert (
        extract_article_text(f"<article>{page}</article>")
        == "Fish & chips! <b> a link one two three"
    )


@pytest.mark.parametrize(
    "page",
    [
        " ",
        "<html></html>",
        f"<nav>{LINKS}</nav><footer>(c)</footer>",
        f"<ul>{LINKS}</ul>",
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_article_text(page) == ""


def test_composite_density_matches_formula():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2, math.log(100 / 80 * 20 + 0.1 * 100 + math.e))
    )
    assert composite_density(
        DensityStats(100, 20, 4, 2), page_link_share=0.1
    ) == pytest.approx(expected)


def test_extracts_full_text_for_every_row(spark):
    long_text = random_text(6, 50_000)
    rows = [
        (None, None),
        (1, ""),
        *[(2, "<p>😀 é</p>")] * 2,
        (3, "bare text"),
        (4, "<p>" + long_text.replace(" ", "<p>")),
    ]
    pages_df = documents(spark, rows).selectExpr("*", "text AS html", "-1 AS n_chars")
    expected = [
        (None, "", 0),
        (1, "", 0),
        *[(2, "😀 é", 3)] * 2,
        (3, "bare text", 9),
        (4, long_text, len(long_text)),
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "doc_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
