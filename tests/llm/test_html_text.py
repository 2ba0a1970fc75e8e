"""Test main-text extraction across HTML layouts. The pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthline.io.tables import create_local_dataframe
from hearthline.llm import queries
from hearthline.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpora import prose, read_table_rows
from tests.support import collect_sorted_rows

BLOCKS = ["A headline", prose(1, 20), "Yes.", prose(2, 20), prose(3, 20), "End."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
REMARK, ESSAY = prose(4, 12), prose(5, 200)
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{BODY}"
    f"<footer>Tags</footer><article>{ESSAY}</article></article><aside>{ESSAY}</aside></main>",
    "named": f'<div id="cookieNotice">{REMARK}</div><div class="post has-sidebar">{BODY}'
    f'<div class="user-comments"><p>{ESSAY}</div></div><form>{REMARK}</form>',
    "nameless": f"<div>{MENU}</div><div>{REMARK}</div><div>{BODY}</div>"
    f"<div><div><p>Ann<p>{REMARK}</div><div><p>Bo<p>{REMARK}</div></div><div>© Site</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{REMARK}<tr><td>© Site</table>",
    "boxes for paragraphs": f"<div>{REMARK}</div><div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS)
    + "</div><div><a href=a>Legal</a> | <a href=b>Contact</a></div>",
    "sections": f"<div>{REMARK}</div><div>"
    + "".join(f"<section><p>{block}</p></section>" for block in BLOCKS)
    + "</div>",
    "interrupted": "<div>"
    + BODY.replace(
        "<p>Yes.", f'<div class="ad"><p>{REMARK}</div><p hidden>x</p><p>Yes.'
    )
    + f"</div><div>{REMARK}</div>",
    "headline apart": f"<div><div>{BODY.replace('</h1>', '</h1></div><div>')}</div></div>{REMARK}",
    "wrapped": f'<form><nav>{MENU}</nav><div class="sidebar-left">{BODY}<aside>x</aside></div>',
    "bare": f"{MENU}{BODY}{MENU}<p>© Site</p>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>T</title><style>p{}</style><script>x = "</p><p>no"</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b><i>c</i> &amp;lt; &#233;&eacute; 1 < 2 </p>",
            "a bc &lt; éé 1 < 2",
        ),
        (
            '<P title="a>b">one<BR>two<p>more in <a href=x>it</a>',
            "one\ntwo\nmore in it",
        ),
        (
            "<article><header><h1><a href=x>Title</a></h1></header>x</article>",
            "Title\nx",
        ),
        (
            "<article><p>a<p><a href=x>only a link</a><p>b</article>",
            "a\nonly a link\nb",
        ),
        (f"<nav>{MENU}</nav><footer>{REMARK}</footer>", ""),
        ("no markup", "no markup"),
        ("<p>kept<![odd]><script>never closed", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


def test_long_deeply_nested_page_is_not_truncated():
    page = "<div>" * 5000 + "<p><b>some words" * 30_000
    assert extract_page_text(page) == "\n".join(["some words"] * 30_000)


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;=\"' x!-[", "p", "div", "a", "td", "script", "article"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extracts_delivered_articles_with_and_without_semantic_markup(
    spark, delivered_dir
):
    rows_by_id = {
        row.page_id: row for row in queries.page_texts(spark, delivered_dir).collect()
    }
    pages = read_table_rows(delivered_dir, "pages")
    matches_without_hints = 0
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert rows_by_id[page["page_id"]][1:] == (page["url"], expected, len(expected))
        html_without_hints = re.sub(
            r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page["html"]
        )
        matches_without_hints += extract_page_text(html_without_hints) == expected
    assert matches_without_hints >= 0.95 * len(pages)


def test_handles_nulls_duplicates_empty_input_and_conflicting_column(spark):
    rows = [(None, None, 1), (1, "", 2), (2, "<p>a", 3), (2, "<p>a", 3)]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, html string, text int"
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
