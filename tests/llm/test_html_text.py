"""All HTML pages in these tests, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from tests.samples import make_df

FIRST = (
    "The mill stood by the river, and for years it ground the grain of every farm in the valley. "
    * 3
    + "End."
)
SECOND = (
    "When the water fell, the wheel stopped, and the miller went to town to look for other work. "
    * 2
    + "End."
)
USER_COMMENT = "I liked this story, although, to be honest, the ending was rather sad."
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"
ARTICLE_HTML = f"<h1>The mill</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
EXPECTED = f"The mill\n\n{FIRST}\n\nYes.\n\n{SECOND}"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>Site</title><style>p {{}}</style><script>a = "</p><p>x"</script></head>
        <header><h1>Site</h1></header><nav>{MENU}</nav><div>{USER_COMMENT}</div><!-- <p>old</p> -->
        <main><article>{ARTICLE_HTML}<footer>{USER_COMMENT}</footer></article><aside><p>{USER_COMMENT}</p></aside></main>
        <section id="comments">{f"<article><p>{USER_COMMENT * 9}</p></article>" * 9}</section><footer>{USER_COMMENT}""",
    "named": f"""<div class="page has-sidebar"><div class="cookieNotice">{USER_COMMENT}</div><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">{USER_COMMENT}</div><form>Your name: <input><button>Send</button></form></div>
        <div id="sidebar"><p>{USER_COMMENT}</p></div></div>""",
    "meaningless names": f"""<div class="x1">{MENU}</div><div class="q"><h1>The mill</h1>
        <div class="k"><p>{FIRST}<p>Yes.<p>{SECOND}{MENU}</div></div>
        <div class="z">{f"<div class='c'><b>Ann</b><p>{USER_COMMENT}</p></div>" * 20}</div>""",
    "lead": f"""<div class="with-ads"><h1>The mill</h1><div class="l"><p>{FIRST}</div><div class="b"><p>Yes.
        <p>{SECOND}</div></div>""",
    "own header": f"""<div><h2>Site</h2></div><div class="post tag-social"><div class="post-header">
        <h1 id="related-work">The mill</h1></div><p>{FIRST}<p>Yes.<p>{SECOND}</div>""",
    "nested comments": f"<article>{ARTICLE_HTML}<article><p>{USER_COMMENT}</article></article>",
    "following comments": f"<main><article>{ARTICLE_HTML}</article>{f'<article><p>{USER_COMMENT}</article>' * 3}</main>",
    "one teaser": f"<div class='a'>{ARTICLE_HTML}</div><div class='b'><article><h3>Next</h3><p>{USER_COMMENT * 2}</article></div>",
    "teasers": f"<div class='a'>{ARTICLE_HTML}</div><div class='b'>{f'<article><h3>Next</h3><p>{USER_COMMENT}</article>' * 5}</div>",
    "inline inserts": f"<article>{ARTICLE_HTML}<span class='small ad'>Buy now!</span><span class='share'>Share</span>",
    "named like a frame": f"""<div class="layout sidebar-right"><article class="comments-open">{ARTICLE_HTML}</article></div>
        <div id="comments"><h2>Comments</h2>{f"<p>{USER_COMMENT}</p>" * 30}</div>""",
    "long sidebar": f"<div class='a'>{ARTICLE_HTML}</div><div class='sidebar'><nav>{MENU}</nav><p>{USER_COMMENT * 30}</div>",
    "no names": f"<div>{MENU}<p>{USER_COMMENT}</p></div><div>{ARTICLE_HTML}</div><div><p>{USER_COMMENT}</p></div>",
    "table": f"<table><tr><td>{MENU}<td class='m'>{ARTICLE_HTML}<tr><td class='f'>{USER_COMMENT}</table>",
    "line breaks": f"<div>{MENU}</div><div><h1>The mill</h1>{FIRST}<br><br>Yes.<br> <br>{SECOND}</div><div>Bye</div>",
    "sections": f"""<article><header><h1><a href="/">The mill</a></h1></header>
        <section><p><b>{FIRST}<br><p>Yes.</section>
        <section><div><p>{SECOND}</div></section><p hidden>No<p style="display: none">No</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize("wrapper", ["form", "div class='content-sidebar-wrap'"])
def test_extracts_article_from_page_wrapper_without_h1(wrapper):
    page = f"<header><h1>Site</h1></header><{wrapper}><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><aside>{USER_COMMENT}</aside>"
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize("name", ["sidebar", "comments", "footer"])
def test_boilerplate_only_page_returns_empty_text(name):
    assert (
        main_text(
            f"<div class='header'><h1>Site</h1><p>A motto.</div><div class='{name}'><p>{USER_COMMENT * 9}"
        )
        == ""
    )


def test_keeps_short_blocks_adjacent_to_article_paragraphs():
    short_blocks = "<h2>More</h2><ul><li>one<li>two</ul><blockquote><p>Said</blockquote><table><tr><td>1<td>2</table>"
    text = main_text(
        f"<div class='a'>{ARTICLE_HTML}{short_blocks}</div><div class='b'><ul><li>one</ul></div>"
    )
    assert text == "\n\n".join([EXPECTED, "More", "one", "two", "Said", "1", "2"])


def test_decodes_entities_collapses_whitespace_and_strips_inline_tags():
    html = "<p> Fish &amp;amp; <i>chi</i>ps&nbsp;\n&lt;b&gt; &#233;&#xE9;<br>at <a href='/'>AT&T</a> 1 < 2 R&D"
    assert main_text(html) == "Fish &amp; chips <b> éé at AT&T 1 < 2 R&D"


@pytest.mark.parametrize(
    "tail",
    ["<a href='cut", "<!-- open", "<script>x = 1", "<![odd[ x ]]>", "<svg><text>x"],
)
def test_ignores_trailing_malformed_markup(tail):
    assert main_text(f"<p>Kept.{tail}") == "Kept."


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert main_text("<p>Line, one.</p>" * 30_000).count("Line") == 30_000
    assert main_text("<div><b>" * 20_000 + "Deep." + "</span>" * 20_000) == "Deep."


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <? &# & ; p li td a br svg h1 article x = ' -- [ hidden".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_extract_main_text_returns_non_null_text_for_every_row():
    pages = [
        (0, None),
        (1, ""),
        (2, f"<nav>{MENU}</nav><footer>{USER_COMMENT}</footer>"),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
    ]
    pages_df = with_conflicting_columns(
        make_df("page_id bigint, html string", pages)
    ).selectExpr("*", "1 AS text")
    result_rows = sorted(extract_main_text(pages_df).collect())
    assert [row.text for row in result_rows] == ["", "", "", EXPECTED, EXPECTED]
    assert_conflicting_columns_unchanged(result_rows)
    assert extract_main_text(pages_df.filter("false")).isEmpty()
