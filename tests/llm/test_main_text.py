"""Tests for main text extraction across page layouts. All page content is synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stallbook.llm.main_text import extract_main_text, with_main_text
from stallbook.session import create_local_df
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    column_by_id,
    with_colliding_columns,
)

FIRST_PARAGRAPH = (
    "The harbour, the mill, and the old road were all rebuilt in one year, " * 3
    + "it says."
)
SECOND_PARAGRAPH = (
    "Nobody, not even the mayor, had expected the work to be done so soon, " * 3
    + "we hear."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
LINKS = (
    "<ul>"
    + '<li><a href="/x">Another story, about something else entirely</a>' * 9
    + "</ul>"
)
USER_COMMENT = (
    "<p>" + "I disagree, strongly, with all of this, and more, " * 30 + "</p>"
)
POSTS = f'<div class="x7"><div>reader9, 3 May 2021</div>{USER_COMMENT}</div>' * 4

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"</main><aside>{USER_COMMENT}</aside><footer>{USER_COMMENT}</footer>",
    "labelled": f'<div id="cookieBanner">{USER_COMMENT}</div><div class="page has-sidebar"><div>{BODY}'
    f'</div><div class="col sidebar">{USER_COMMENT}</div></div><div id="comments">{USER_COMMENT * 9}</div>',
    "unlabelled": f"<div>{LINKS}</div><div>Buy now!</div><div>{BODY}</div><div>Imprint</div>",
    "unlabelled comments": f"<div>{BODY}</div><div><h2>4 voices</h2>{POSTS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
    "split": f'<div><div class="part"><p>{FIRST_PARAGRAPH}</div><div class="ad">{USER_COMMENT}</div>'
    f'<div class="part"><p>Short.</div><div>{LINKS}</div><div><p>{SECOND_PARAGRAPH}</div></div>',
    "sections": f"<article><section><div><p>{FIRST_PARAGRAPH}</div></section><section><p>Short.</section>"
    f'<section><p>{SECOND_PARAGRAPH}</section><section class="comments">{USER_COMMENT}</section></article>',
    "furniture inside": f'<div><p>{FIRST_PARAGRAPH}<script>var p = "</p>";</script><div class="ad-slot">x'
    f"</div><p>Short.<button>Like</button><form><p>Sign up</form><div>{LINKS}</div>"
    f'<p hidden>x<p style="display: none">x<p>{SECOND_PARAGRAPH}<!-- note --></div>',
    "wrapped in a form": f"<form><nav>{LINKS}</nav><main>{BODY}</main></form>",
    "wrapper named after a sidebar": f'<div class="content-sidebar-wrap"><div>{BODY}</div>'
    f'<div class="sidebar">{USER_COMMENT}</div></div>',
    "line breaks": f"<div>{LINKS}</div><div>{FIRST_PARAGRAPH}<br><br>Short.<br> <br/>{SECOND_PARAGRAPH}</div>",
    "unclosed": f"<head><title>Site</title><body><article><p><b>{FIRST_PARAGRAPH}<br><p>Short.<p>{SECOND_PARAGRAPH}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE


def test_splits_blocks_decodes_entities_and_collapses_whitespace():
    page = """
        <article><header><h1 id="social-share">Fish &amp; chips</h1></header>
        <p>  caf&eacute;\n\t&#8364;5 &lt;b&gt; un<i>believ</i>able <a href="/">link</a></p>
        <ul><li>one<li>two</ul>loose<blockquote>said<br>so</blockquote>
        <p><a href="/source">A paragraph that is one link</a></p></article>
    """
    assert extract_main_text(page).split("\n") == [
        "Fish & chips",
        "café €5 <b> unbelievable link",
        "one",
        "two",
        "loose",
        "said so",
        "A paragraph that is one link",
    ]


def test_form_wrapping_entire_page_is_not_boilerplate():
    page = f"<form><nav>{LINKS}</nav><div><h1>News</h1>{BODY}</div><button>Go</button></form>"
    assert extract_main_text(page) == f"News\n{ARTICLE}"
    assert (
        extract_main_text(
            f"<div><h1>News</h1><p>Hi.</div><form>{USER_COMMENT * 3}</form>"
        )
        == "News\nHi."
    )
    assert (
        extract_main_text(f"<form><h1>Sign up</h1>{USER_COMMENT}<input></form>") == ""
    )


def test_prefers_short_article_over_long_boilerplate():
    page = f'<div class="ad">{USER_COMMENT}</div><article><p>Hi.</article><footer>{USER_COMMENT}</footer>'
    assert extract_main_text(page) == "Hi."


def test_prefers_article_with_headline_over_longer_unlabelled_text():
    page = f"<article><h1>News</h1>{BODY}</article><div>{USER_COMMENT.replace(',', '', 60)}</div>"
    assert extract_main_text(page) == f"News\n{ARTICLE}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{POSTS}</div>",
        f"<article>{BODY}<div>{POSTS}</div></article>",
        f"<div>{BODY}<ol>{f'<li><p>Step 1{USER_COMMENT}' * 4}</ol></div>",
    ],
    ids=["forum", "live report", "instructions"],
)
def test_preserves_repeated_siblings_that_are_main_content(page):
    assert extract_main_text(page).count(extract_main_text(USER_COMMENT)) == 4


def test_breaks_container_ties_by_document_order():
    assert (
        extract_main_text("<article><p>one</article><article><p>two</article>") == "one"
    )


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_main_text("<div>" * 50_000 + BODY) == ARTICLE
    assert extract_main_text(f"<article>{BODY * 5_000}</article>") == "\n".join(
        [ARTICLE] * 5_000
    )


FRAGMENTS = "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <nav> <article> <![ <! < > & a ,".split()


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "<a href>", "</a>", " ", "<br>", "<main>"]))
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_rows_and_column_collisions(spark):
    pages = [None, "", f"<nav>{LINKS}</nav>", "plain  words", BODY, BODY]
    pages = with_colliding_columns(
        create_local_df(spark, list(enumerate(pages)), "id int, html string"), "text"
    )
    result_df = with_main_text(pages)

    assert column_by_id(result_df, "text") == [
        "",
        "",
        "",
        "plain words",
        ARTICLE,
        ARTICLE,
    ]
    assert_colliding_columns_preserved(result_df)
    assert with_main_text(pages.limit(0)).collect() == []
