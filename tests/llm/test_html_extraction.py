"""Tests for main text extraction across HTML layouts. All pages and user comments are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quarterbook.llm import queries
from quarterbook.llm.html_extraction import main_text, with_main_text
from tests import samples
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df


def generate_sentences(seed, count: int) -> str:
    clauses = [corpus.generate_text((seed, n), 6) for n in range(2 * count)]
    return " ".join(
        f"{first}, {second}." for first, second in zip(clauses[::2], clauses[1::2])
    )


ARTICLE = [
    "The headline",
    generate_sentences(1, 4),
    "Short.",
    "A heading",
    "one",
    "two",
    generate_sentences(2, 5),
]
PARTS = {
    "title": f"<h1>{ARTICLE[0]}</h1>",
    "body": "<p>{1}</p><p>{2}<h2>{3}</h2><ul><li>{4}<li>{5}</ul><p>{6}</p>".format(
        *ARTICLE
    ),
    "links": "<ul>"
    + "<li><a href='/x'>Another page, also good.</a></li>" * 12
    + "</ul>",
    "blurb": f"<p>{generate_sentences(3, 2)}</p>",
    "posts": "".join(
        f"<div><b>reader</b><p>{generate_sentences(n, 3)}</p></div>"
        for n in range(10, 18)
    ),
}
LAYOUTS = {
    "semantic tags": "<header><h1>Site</h1>{blurb}</header><nav>{links}</nav><main><article>"
    "<header>{title}<p>By someone</p></header><div>{body}</div><footer>{blurb}</footer></article>"
    "<section id=comments>{posts}</section></main><aside>{blurb}</aside><form>{blurb}</form>",
    "telling classes": "<body class=has-sidebar><div class=cookieNotice>{blurb}</div>"
    "<div class='wrap sidebar-right'><div>{title}{body}<div class=ad>{blurb}</div></div>"
    "<div class=comment-list>{posts}</div></div><div id=footer>{blurb}</div>",
    "meaningless classes": "<div class=c1>{links}</div><div class=c2><div class=c3>{title}{body}"
    "<div class=c7>Buy now!</div>{links}</div><div class=c4><h3>More</h3>{blurb}</div>"
    "<div class=c5>{posts}</div></div><div class=c6>{blurb}</div>",
    "title apart": "<div id=a>{title}</div><div id=b>{body}</div><div id=c>{posts}</div>",
    "no classes": "<div>{links}</div><div>{title}{body}</div><div><h3>More</h3>{blurb}</div>"
    "<div>{posts}</div><div>{blurb}</div>",
    "table": "<table><tr><td class=l>{links}<td class=m>{title}{body}<td class=r>{blurb}</table>",
    "all in a form": "<form id=page><nav>{links}</nav><div>{title}{body}</div></form>",
    "header beside": "<header><h1>Site</h1></header><div><header>{title}</header>{body}</div>",
    "named header": "<div class=post-header>{title}{blurb}</div><div class=text>{body}</div>",
    "two articles": "<article>{title}{body}</article><article><h4>reader</h4>{blurb}</article>",
    "sections": "<nav>{links}</nav><article>{title}<section id=s>{body}</section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert main_text(LAYOUTS[layout].format(**PARTS)).split("\n\n") == ARTICLE


def test_extracts_article_split_across_two_divs_under_h2():
    halves = [
        "".join(f"<p>{text}" for text in half) for half in (ARTICLE[1:5], ARTICLE[5:])
    ]
    page = "<div><h2>{}</h2><div>{}</div><div>{}</div></div>".format(
        ARTICLE[0], *halves
    )
    assert main_text(f"{page}<div>{PARTS['posts']}</div>").split("\n\n") == ARTICLE


@pytest.mark.parametrize(
    "opening", ["{title}<div class=lead>", "<div class=lead>{title}"]
)
@pytest.mark.parametrize("size", [1, 4])
def test_extracts_article_split_across_divs_with_different_classes(opening, size):
    texts = [
        generate_sentences(1, 4),
        generate_sentences(2, 4),
        "A heading",
        generate_sentences(4, size),
        generate_sentences(5, size),
    ]
    body = "<p>{}<p>{}</div><div class=rest><h2>{}</h2><p>{}<p>{}</div>".format(*texts)
    suffix = "<div class=ad>{blurb}</div></article><article><div class=x>{blurb}</div></article>"
    page = f"<article>{opening}{body}{suffix}".format(**PARTS)
    assert main_text(page).split("\n\n") == [ARTICLE[0], *texts]


@pytest.mark.parametrize("wrapper", ["form id=page", "div class=content-sidebar-wrap"])
def test_extracts_article_without_h1_from_boilerplate_like_wrapper(wrapper):
    article = "<article><h2>{}</h2>{body}</article>".format(ARTICLE[0], **PARTS)
    boilerplate = "<div class=sidebar><article>{blurb}</article></div><div id=comments>{posts}</div>"
    page = f"<header><h1>Site</h1></header><{wrapper}>{article}{boilerplate.format(**PARTS)}"
    assert main_text(page).split("\n\n") == ARTICLE


@pytest.mark.parametrize("box", ["div id=comments", "div class=related", "aside"])
def test_ignores_articles_nested_in_boilerplate(box):
    assert main_text(f"<{box}><article>{PARTS['blurb']}</article>") == ""


def test_extracts_all_individually_wrapped_paragraphs():
    wrapped = "".join(f"<div><p>{text}</p></div>" for text in ARTICLE[1:])
    page = f"<div>{PARTS['links']}</div><div>{PARTS['title']}{wrapped}</div>"
    assert main_text(page).split("\n\n") == ARTICLE


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a &amp;lt; &eacute;&#x41;&#66; &unknown; b</p>", "a &lt; éAB &unknown; b"),
        (
            "<P> one\n\t<B>t</B>wo&nbsp; <a href=x>link</a> three </P>",
            "one two link three",
        ),
        ("<div>one<br>two<br> <br/>three</div>", "one two\n\nthree"),
        ("<p><b>open<br><p>next", "open\n\nnext"),
        ("<p title='a > b'>1 < 2</p></span></div>", "1 < 2"),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x --><p>y",
            "y",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><svg/>d<p style='display: none'>e",
            "ad",
        ),
        ("<p>a<span hidden>b<span>c</span>d</span>e", "ae"),
        ("<p>kept<!-- never closed <p>lost", "kept"),
        ("<nav>menu</nav><footer>All rights reserved.</footer>", ""),
        ("plain text", "plain text"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
)
def test_converts_markup_to_text(markup, text):
    assert main_text(markup) == text


@given(
    st.lists(
        st.sampled_from("< > </ <!-- = ' a p td h1 div nav article script & .".split())
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 20_000 + "<p>Deep, and long.</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (3, "<p>y"),
        (3, "<p>y"),
        (4, long_page),
    ]
    pages = corpus.with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows)
    )
    expected_texts = ["", "", "x", "y", "y", "\n\n".join(["Deep, and long."] * 20_000)]
    extracted = corpus.collect_and_check_passthrough(with_main_text(pages))
    assert_rows_equal(
        extracted, [(*row, text) for row, text in zip(rows, expected_texts)]
    )
    assert with_main_text(pages.limit(0)).collect() == []


def test_query_returns_article_text_for_each_page(spark, data_dir):
    expected = []
    for page in samples.read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [re.sub("<[^>]*>", "", block) for block in article.split("<p>")]
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)
