"""Tests for main text extraction. The HTML pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import generate_text, read_table_rows, add_conflicting_columns
from vouchline.llm.main_text import (
    LineBlockConfig,
    extract_main_text,
    main_text,
    find_text_regions,
)
from vouchline.llm.queries import page_texts

BLOCKS = ["A title", generate_text(1, 60), "Short.", generate_text(2, 45), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a>' for n in range(12))
BOILERPLATE_TEXT = generate_text("chatter", 200)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article><p>{BOILERPLATE_TEXT}</article></section></main><aside>{BOILERPLATE_TEXT}</aside>',
    "named": f'<div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="page has-sidebar"><div class=post>{ARTICLE_HTML}</div>'
    f'<div class="right_sidebar">{BOILERPLATE_TEXT}</div></div><form><label>{BOILERPLATE_TEXT}</label></form>',
    "unmarked": f"<div><ul>{LINKS}</ul></div><div><div>Buy now</div></div><div><div>{ARTICLE_HTML}</div></div>"
    f"<div><div>{generate_text('reader', 18)}</div></div><div><div>© Someone</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}</table><div><div>Imprint</div></div>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Short",
        f'<div class="ad"><p>{BOILERPLATE_TEXT}</div><div><div><div><div><p>Short',
    )
    + "<footer>Share this</footer></article>",
    "article header": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2>Next</h2><p>{generate_text(5, 15)}</article>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div></form>",
    "unclosed menu": f"<nav><ul>{LINKS}<article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}",
    "boxed paragraphs": f"<div><div><h1>{BLOCKS[0]}</h1></div></div>"
    + "".join(
        f"<div class=box><div><p>{block}</div></div><div><img></div>"
        for block in BLOCKS[1:]
    )
    + "<div class=end><div><p>Imprint</div></div>",
    "unmarked comments": f"<div><div class=a>{ARTICLE_HTML}</div></div>"
    + f"<div><div class=b><p>{BOILERPLATE_TEXT}</div></div>" * 3,
    "main in a wrapper": f'Skip<div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main><div>{BOILERPLATE_TEXT}</div></div>',
    "hidden": f'<div hidden>{BOILERPLATE_TEXT}</div>{ARTICLE_HTML}<p style="display: none">{BOILERPLATE_TEXT}</p><svg/>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = f"<!DOCTYPE html><head><title>{BOILERPLATE_TEXT}</title><style>p{{}}</style><script>a='</p><p>'</SCRIPT>"
    assert main_text(
        f"{head}<body class='sidebar'>{LAYOUTS[layout]}</body>"
    ) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "title, lengths",
    [
        ("none", [300, 2000]),
        ("with the lead", [400, 700]),
        ("with the lead", [300, 200, 2000]),
        ("apart", [300, 2000]),
        ("apart", [2000, 200, 1500]),
    ],
)
def test_keeps_sections_with_different_css_classes(title, lengths):
    blocks = [
        generate_text(n, 400)[:length].strip() for n, length in enumerate(lengths)
    ]
    parts = [f"<p>{block}" for block in blocks]
    if title != "none":
        blocks.insert(0, "A title")
        parts[:1] = (
            ["<h1>A title</h1>", parts[0]]
            if title == "apart"
            else [f"<h1>A title</h1>{parts[0]}"]
        )
    sections = ["Buy now", *parts, "Imprint"]
    page = "".join(
        f"<div class=part{n}><div>{section}</div></div>"
        for n, section in enumerate(sections)
    )
    assert main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;amp;&nbsp;c",
            "a&b <p> é😀 &amp; c",
        ),
        ("<p> un<b>bro</b>ken\n\t line<br>on<br> <br>next", "unbroken line on\n\nnext"),
        ('<p title="a > b">1 < 2 <!-- <p>no</p> --> ok</p></div></b>', "1 < 2 ok"),
        (
            "<article><p>see</p><p><a href=x>this link</a></p></article>",
            "see\n\nthis link",
        ),
        ("<p>cut <a href='", "cut"),
        ("just text", "just text"),
        (f"<nav>{LINKS}</nav><script>never closed <p>x", ""),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="huge reference"),
    ],
)
def test_converts_markup_to_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<", "<div>", "</i>", "<b><p>", '<a b="', "<!--", "<a ", "&#1"]
)
def test_pathological_markup_takes_linear_time(unit):
    assert main_text("<article>kept</article>" + unit * 30_000) == "kept"


def test_finds_text_regions_by_density():
    weights = np.array([5, 0, 0, 0, 9, 200, 0, 0, 7, 0, 0, 0, 125, 0, 0, 0, 60, 0])
    assert find_text_regions(weights, LineBlockConfig()) == [
        (slice(0, 1), False),
        (slice(4, 9), True),
        (slice(12, 13), True),
        (slice(16, 17), False),
    ]


def test_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (3, None, f"<p>{long_text}", long_text),
    ]
    cases += [(2, "u", "<p>twice", "twice")] * 2
    pages = add_conflicting_columns(
        spark.createDataFrame(
            cases, "page_id long, url string, html string, text string"
        )
    )
    assert_same_rows(extract_main_text(pages), pages.select("page_id", "url", "text"))
    assert extract_main_text(pages.limit(0)).collect() == []
