"""Tests for main text extraction from HTML. All pages, including the malformed ones, are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import (
    preserves_conflicting_columns,
    prose,
    read_stored_rows,
    thorough_settings,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

PARAGRAPHS = ["Short.", prose(1, 80), "Yes.", prose(2, 60), prose(3, 40), "End."]
ARTICLE_TEXT = " ".join(" ".join(["Title", *PARAGRAPHS]).split())
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
BODY_WITH_AD_HTML = BODY_HTML.replace(
    "<p>Yes", "</div><div>Buy</div><div class=part><p>Yes"
)
SECTIONED_BODY_HTML = "<div><p>{}<p>{}</div><div><p>{}<p>{}<p>{}</div><p>{}".format(
    *PARAGRAPHS
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{prose(i, 3)}</a></li>' for i in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {i}</b><p>{prose(i, 25)}</p></div>" for i in range(10, 14)
)
LONG_TEXT = prose(9, 400)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS_HTML}</header><main><article><h1>Title</h1>{BODY_HTML}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside>{LONG_TEXT}</aside><footer>{LONG_TEXT}</footer>",
    "named": f'<div id="topNav">{LINKS_HTML}</div><div class="cookie-notice">{LONG_TEXT}</div><div class="post has-sidebar">'
    f'<h1>Title</h1>{BODY_HTML}<div class="ad_slot">{LONG_TEXT}</div></div><div id="comments"><p>{LONG_TEXT}</p></div>',
    "unnamed": f"<div>{LINKS_HTML}</div><div>{prose(7, 12)}</div><div><h1>Title</h1>{BODY_HTML}</div><div>{COMMENTS_HTML}</div>"
    f"<div>{LINKS_HTML}<p>{prose(8, 15)}</p></div>",
    "flat": f"{LINKS_HTML}<div>Buy now</div><h1>Title</h1>{BODY_HTML}{LINKS_HTML}<div>{prose(8, 10)}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{'<br>'.join(PARAGRAPHS)}<td>Buy now<tr><td>Imprint</table>",
    "divisions": f"{LINKS_HTML}<div><h1>Title</h1>{BODY_HTML.replace('<p>', '<div>').replace('</p>', '</div>')}</div>{COMMENTS_HTML}",
    "parts": f'{LINKS_HTML}<h1>Title</h1><div class="part">{BODY_WITH_AD_HTML}</div>',
    "sections": f"{LINKS_HTML}<div><h1>Title</h1>{SECTIONED_BODY_HTML}<div>{COMMENTS_HTML}</div></div><div><p>About<p>{prose(8, 30)}</div>",
    "commented": f"{LINKS_HTML}<div><h1>Title</h1>{BODY_HTML}{COMMENTS_HTML}</div>",
    "bare": f"<div><p>Welcome<p>{prose(7, 20)}</div><h1>Title</h1>{BODY_HTML}<div><p>About<p>{prose(8, 30)}</div>",
    "columns": f'{LINKS_HTML}<div class="c0"><div class="c1"><h3>About</h3><p>{prose(7, 50)}</div><div class="c2">'
    f'<h1>Title</h1><div class="c3">{BODY_HTML}</div><div class="c4"><h3>Readers</h3><p>{prose(8, 90)}</div></div></div>',
    "wrapped": f'<form><div class="sidebar-left">{LINKS_HTML}<div><h1>Title</h1>{BODY_HTML}</div></div>'
    "<button>Send</button></form>",
    "furnished": f"<article><header><h1>Title</h1><p>by nobody</p></header><script>a = '</p>'</script>{BODY_HTML}{LINKS_HTML}"
    f'<p hidden>x</p><form><p>Sign up</p></form><footer>Tags</footer><div class="comment">{LONG_TEXT}</div></article>',
}
# These layouts have no title to help locate the article.
UNTITLED_LAYOUTS = {
    "form around all": f'<form><div class="menu">{LINKS_HTML}</div><div>{BODY_HTML}</div></form>',
    "wrapper named after its sidebar": f'<div class="content-sidebar"><div>{BODY_HTML}</div><aside>{LONG_TEXT}</aside></div>',
    "article in a named wrapper": f'<div class="sidebar-right"><article>{BODY_HTML}</article></div><p>Imprint',
    "named article": f'<article class="post comments-open">{BODY_HTML}</article><footer>{LONG_TEXT}</footer>',
    "role": f'<div role="main">{BODY_HTML}</div><div class="x"><p>About<p>{LONG_TEXT}</div>',
    "microdata": f'<div itemprop="articleBody">{BODY_HTML}</div><div class="x"><p>About<p>{LONG_TEXT}</div>',
    "inner marks": f'<article><div aria-hidden="true">Menu</div>{BODY_HTML}<my-box class="ad">Buy</my-box></article>',
    "advert label": f"<article><div><span>Advertisement</span><p>Buy now</p></div>{BODY_HTML}</article>",
    "comment heading": f"<div>{BODY_HTML}<h3>12 comments</h3><p>{LONG_TEXT}<h4>Reply</h4><p>{LONG_TEXT}</div>",
    "wrapped heading": f"<div>{BODY_HTML}</div><div><div><h3>Kommentare (2)</h3></div><p>{LONG_TEXT}<p>{LONG_TEXT}</div>",
    "nested articles": f"<article>{BODY_HTML}<article><p>{LONG_TEXT}</article><article><p>{LONG_TEXT}</article></article>",
    "listed comments": f"<div>{BODY_HTML}</div><ol><li><b>ann</b><p>{LONG_TEXT}</li><li><b>bob</b><p>{LONG_TEXT}</li></ol>",
    "paragraphs of links": f'<div><p><a href="/">Home</a> | <a href="/a">About</a></p>{BODY_HTML}<p><a>Next</a></div>',
    "prompt": f"<div><p>We use cookies. {LONG_TEXT}</p><button>OK</button></div><div>{BODY_HTML}</div>",
    "copyright line": f"{BODY_HTML}<p>&copy; 2020 Nobody",
}
TAGS = sorted(
    set(re.findall("<[^>]+>", "".join([*LAYOUTS.values(), *UNTITLED_LAYOUTS.values()])))
)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(
            f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize("layout", UNTITLED_LAYOUTS)
def test_extracts_article_without_title(layout):
    assert main_text(f"<body>{UNTITLED_LAYOUTS[layout]}") == ARTICLE_TEXT.removeprefix(
        "Title "
    )


@pytest.mark.parametrize(
    "part",
    [
        "<p>Advertisement</p><p>We use cookies.</p><p>&copy; 2020 Nobody</p>",
        "<ol><li><b>First</b><p>Stir.</p></li><li><b>Then</b><p>Bake.</p></li></ol>",
        "<h2>Comments on the draft</h2><p>None.</p><table><tr><th>Comments<td>Two</table>",
    ],
    ids=range(3),
)
def test_preserves_article_text_resembling_boilerplate(part):
    words = html.unescape(re.sub("<[^>]*>", " ", part)).split()
    for tag in ("article", "div"):
        assert main_text(
            f"{LINKS_HTML}<{tag}><h1>Title</h1>{BODY_HTML}{part}</{tag}>"
        ) == " ".join([ARTICLE_TEXT, *words])


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f'<nav>{LINKS_HTML}</nav><div class="sidebar"><p>{LONG_TEXT}</div><footer><nav>a</nav>b</footer>'
        )
        == ""
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  words", "plain words"),
        (
            "<p>a &amp;amp; b&nbsp;&#233; &lt;i&gt;\n\t<b>bo</b>ld<br>next<p>R&D",
            "a &amp; b é <i> bold next R&D",
        ),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><p>a <span class=ad>Buy</span> b",
            "x = 1 # one a b",
        ),
        (
            "<p>one <a href=x>link</a> <!-- no --><![odd]>here</p><p>cut <a href='",
            "one link here cut",
        ),
        ("<nav>only a menu</nav><script>never closed", ""),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        (f"<p title='&#{'9' * 5000};'>&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
    ],
    ids=range(7),
)
def test_handles_entities_whitespace_and_malformed_markup(page, text):
    assert main_text(page) == text


@thorough_settings
@given(
    st.lists(
        st.sampled_from(
            [*"<>&x ", *TAGS, "<![", "<!--", "&#x110000;", "comments", "cookies", "©"]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_page_texts_extracts_articles_without_shuffle(spark, medium_tables):
    extracted_df = queries.page_texts(spark, medium_tables)
    expected = []
    for page in read_stored_rows(medium_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(extracted_df.collect()) == sorted(
        expected
    ) and "Exchange" not in get_physical_plan(extracted_df)


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>word " * 30_000),
    ]
    actual = extract_main_text(
        with_conflicting_columns(
            make_df(spark, "page_id bigint, html string", rows), "text"
        )
    ).collect()
    assert Counter(row.text for row in actual) == Counter(
        ["", "", "a", "a", " ".join(["word"] * 30_000)]
    )
    assert (
        preserves_conflicting_columns(actual)
        and extract_main_text(make_df(spark, "html string", [])).collect() == []
    )
