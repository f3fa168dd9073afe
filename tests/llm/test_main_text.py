"""Tests for main text extraction. All pages, ads and comments are synthetic."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, prose
from tests.support import create_df, collect_sorted
from wattspan.llm import main_text
from wattspan.llm.main_text import extract_main_text

SCHEMA = "page_id long, url string, html string, host string"
MENU = '<ul><li><a href="/">Home</a><li><a href="/all">All stories</a></ul>'
A, B = prose("a", 30), prose("b", 25)


def extract_single_page(html):
    return main_text._extract_page_text(0, None, html.encode(), None, None)[2]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>Fish &amp; chips&#33; &lt;b&gt; &amp;lt;\n\t caf&eacute; ",
            "Fish & chips! <b> &lt; café",
        ),
        ("<P>un<b>clo</B>sed<b><br>two<p>three<li>four", "unclosed\ntwo\nthree\nfour"),
        (
            '<p title="a>b">1 < 2<!-- <p>no --><script>"</p>no"</script><style>p{}</style>!',
            "1 < 2!",
        ),
        ("Only text", "Only text"),
        (f"<nav>{MENU}</nav><footer>{A}</footer>", ""),
        (f"<header><h1>Site</h1></header><main><p>{A}</main><aside>{B} {B}</aside>", A),
        (
            f'<form><div class="has-sidebar"><h1>T</h1><p>{A}</p></div></form>',
            f"T\n{A}",
        ),
        (
            f"<div><h1>T</h1><p>Lead</p><div class=text><p>{A}<p>{B}</div></div>",
            f"T\nLead\n{A}\n{B}",
        ),
        (
            f"<div id=x><section id=s1>{A} {A}</section><section id=s2>{B}</section>",
            f"{A} {A}\n{B}",
        ),
        (
            f"<article><header><h1>T</h1></header><p>{A}<span class=ad>Buy</span></p>"
            f"<div class='inlineAd'>Buy</div><p hidden>No</p>{MENU}<form><p>Sign up</form>"
            f"<h2 id=social-life>Life</h2><p>See <a href=/x/>this long link</a>.</p>"
            f"<table><tr><td>1<td>2</table><footer>Tags</footer>"
            f"<section id=comments><p>{B} {B} {B}</section></article>",
            f"T\n{A}\nLife\nSee this long link.\n1\n2",
        ),
    ],
)
def test_extracts_article_from_single_page(html, expected):
    assert extract_single_page(html) == expected


FRAGMENTS = (
    '<p> </p> <div> </div> <b> </b> <a> <td> <tr> <li> <h1> <article> <!-- < > " = & x'
)


@given(st.lists(st.sampled_from(FRAGMENTS.split()) | st.text(max_size=3)).map("".join))
def test_normalizes_whitespace_for_arbitrary_markup(html):
    text = extract_single_page(html)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_deeply_nested_html():
    assert extract_single_page("<div>" * 20_000 + A) == A


def make_blog_page(page_id, n_words, n_comments):
    """Return a blog page row and its expected main text.

    The class names do not distinguish the article from the comments or the ad.
    """
    paragraphs = (
        [prose(f"{page_id}{suffix}", n_words) for suffix in "ab"] if n_words else []
    )
    ad = '<div class="k7">Try our tea today</div>' if paragraphs else ""
    comments = "".join(
        f"<p>{prose(f'{page_id}/{k}', 40)}</p>" for k in range(n_comments)
    )
    html = (
        f'<div class="k1">{MENU}</div><div class="k2 item-{page_id}">'
        f"{ad.join(f'<p>{paragraph}</p>' for paragraph in paragraphs)}</div>"
        f'<div class="k3"><div class="k4">{comments}</div></div>'
    )
    return (page_id, f"https://Blog.example:{page_id}/{page_id}", html), "\n".join(
        paragraphs
    )


def test_extraction_uses_per_host_consensus_paths(spark):
    cases = [make_blog_page(n, 80, n % 2) for n in range(1, 13)]
    cases += [
        make_blog_page(20, 8, 30),
        make_blog_page(21, 0, 3),
        make_blog_page(22, 50_000, 1),
        cases[0],
    ]
    cases += [
        (
            (30 + n, "http://blog.example/wiki", f"<main><p>{prose(n, 9)}</main>"),
            prose(n, 9),
        )
        for n in range(3)
    ]
    cases += [
        ((40, None, f"<p>{A}"), A),
        ((41, "no url", None), ""),
        ((None, "", ""), ""),
    ]
    assert prose("20/0", 40) in extract_single_page(make_blog_page(20, 8, 30)[0][2])

    result = extract_main_text(
        create_df(spark, [page for page, _ in cases], SCHEMA).repartition(3)
    )
    expected = Counter((page[0], page[1], text, len(text)) for page, text in cases)
    assert (
        Counter(collect_sorted(result, "page_id", "url", "text", "n_chars")) == expected
    )
    paths = {
        n: (row["path"], row["by_consensus"])
        for n, row in collect_by_id(result, "page_id").items()
    }
    assert (paths[20], paths[30]) == (("body>div.item-.k", True), ("body>main", True))


def test_handles_many_boilerplate_elements_per_host(spark):
    class_names = [a + b for a in "qxz" for b in "bcdfghjklmnpqrstvwxz"]
    ads = "".join(f'<div class="{name}">Try tea {name}</div>' for name in class_names)
    cases = [make_blog_page(n, 80, 0) for n in range(5)]
    for n in range(10, 15):
        html = f"<article><p>{prose(n, 200)}</p>{ads}</article>"
        cases.append(((n, f"https://busy.example/{n}", html), prose(n, 200)))
    cases += [
        cases[-1],
        ((20, None, f"<p>{A}"), A),
        ((21, "https://busy.example", None), ""),
    ]
    result = extract_main_text(create_df(spark, [page for page, _ in cases], SCHEMA))
    assert collect_sorted(result, "page_id", "text") == sorted(
        (page[0], text) for page, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], SCHEMA)).isEmpty()
