"""Tests for main-text extraction. All pages, including the malformed markup, are synthetic."""

import html
import re

import pytest

from martwright.llm import queries
from martwright.llm.corpus import TABLES, read_corpus_table
from martwright.llm.main_text import extract_main_text, fit_extractor, label_by_markup
from martwright.llm.page_blocks import parse_blocks
from martwright.llm.page_layouts import generate_synthetic_pages
from tests.comparison import scale_folder
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    generate_text,
    table,
    with_colliding_columns,
)

FIRST, SECOND, CHATTER = (
    f"{generate_text(seed, count)}." for seed, count in [(1, 70), (2, 40), (3, 20)]
)
ARTICLE_HTML = f"<h1>Tides</h1><p>{FIRST}</p><h2>Later</h2><ul><li>one<li>two</ul><p>{SECOND}</p><p>Yes.</p>"
EXPECTED_TEXT = f"Tides\n{FIRST}\nLater\none\ntwo\n{SECOND}\nYes."
MENU_HTML = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article><p>{CHATTER * 9}</p></article></section></main>"
    f"<aside><p>{CHATTER}</p></aside><form><label>Email</label><button>Go</button></form><footer>{CHATTER}</footer>",
    "insets": f"<article>{ARTICLE_HTML}<div class='adBanner'>{CHATTER}</div><div class='share'>{MENU_HTML}</div>"
    f"<div class='comment-list'><div class='content'>{CHATTER}</div></div></article><div>{CHATTER}</div>",
    "named": f"<div id='cookie-bar'>{CHATTER}</div><div class='topnav menu'>{MENU_HTML}</div>"
    f"<div class='post-body'>{ARTICLE_HTML}</div><div class='sidebar'>{CHATTER}</div><div id='footer'>{CHATTER}</div>",
    "named for its comments": f"<article class='has-comments'>{ARTICLE_HTML} <span class='ad'>{CHATTER}</span></article>",
    "wrapped": f"<form><div class='has-sidebar'><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></div></form>",
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>© 2026 Example. All rights reserved.</p></div>",
    "unmarked notice": f"<div>{MENU_HTML}</div><main>{ARTICLE_HTML}</main><div class='x'>{CHATTER}</div>",
    "sections": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>').replace('<h2>', '</div><div><h2>')}",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>© 2026 Example</table>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(
        label_by_markup(read_corpus_table(spark, scale_folder("sf0.001"), "pages"))
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;&#x44;<br>e<p>f</div>", ["a bc &D e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->a",
            ["a"],
        ),
        ("<div>a<p>b</p>c</div>", ["a", "b", "c"]),
        (
            "<p>a<span hidden>b</span><i style='display: none'>c</i> &lt;d&gt; 1 < 2",
            ["a <d> 1 < 2"],
        ),
        ("<![bogus[x]]><p>a</p><p class='cut", ["a"]),
        ("<b>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unread", "nested", "hidden", "broken", "deep"],
)
def test_parse_blocks(markup, blocks):
    assert [block.text for block in parse_blocks(markup)[0]] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extractor, layout):
    assert extractor([f"<html><body>{LAYOUTS[layout]}</body></html>"])["text"] == [
        EXPECTED_TEXT
    ]


def test_extracts_bare_table_cell_text_without_adjacent_menu(extractor):
    assert extractor(
        [f"<table><tr><td>{MENU_HTML}<td>{FIRST}<br><br>{SECOND}</table>"]
    )["text"] == [f"{FIRST} {SECOND}"]


def test_extraction_accuracy_on_held_out_pages(extractor):
    pages, expected_texts = zip(*generate_synthetic_pages(150, seed=99))
    pairs = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in zip(extractor(list(pages))["text"], expected_texts)
    ]
    assert (
        sum(len(actual & expected) for actual, expected in pairs)
        / sum(len(actual | expected) for actual, expected in pairs)
        > 0.97
    )


def test_training_labels_determine_extracted_blocks(spark):
    page = f"<article><p>{FIRST}</p><blockquote>{SECOND}</blockquote></article>"
    labelled_df = table(
        spark,
        {"html": "string", "main_text": "string"},
        [(page, FIRST)] * 20 + [(None, None)],
    )
    assert fit_extractor(labelled_df, layouts=0)([page])["text"] == [FIRST]


def test_extracts_article_from_every_sample_page(spark):
    def extract_article_text(page):
        blocks = re.split(
            "</?p>|</?h1>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    folder = scale_folder("sf0.1")
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_corpus_table(spark, folder, "pages").collect()
    }
    rows = queries.page_main_text(spark, folder).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )


def test_edge_case_rows_and_empty_input(spark):
    long_page = f"<article>{f'<p>{SECOND}</p>' * 5000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<article>{ARTICLE_HTML}"),
        (3, "u", long_page),
        (3, "u", long_page),
    ]
    pages_df = with_colliding_columns(table(spark, TABLES["pages"], rows)).selectExpr(
        "*", "'old' AS text"
    )
    extractor = fit_extractor(label_by_markup(pages_df.limit(0)))
    extracted_rows = extract_main_text(pages_df, extractor).collect()
    assert [row.text for row in extracted_rows] == [
        "",
        "",
        EXPECTED_TEXT,
        *["\n".join([SECOND] * 5000)] * 2,
    ]
    assert_colliding_columns_preserved(extracted_rows)
    assert extract_main_text(pages_df.limit(0), extractor).collect() == []
