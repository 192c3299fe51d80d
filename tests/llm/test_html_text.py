"""Tests for main text extraction. The pages and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.html_text import main_text
from tests.llm.corpus import generate_text

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
THREE = generate_text(3, 30)
OTHER = generate_text(4, 25)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(30))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
EXPECTED_TEXT = f"Title {ONE} Short. {TWO}"

LAYOUTS = {
    "semantic elements": f"""
        <head><title>{OTHER}</title><style>p {{}}</style><script>x = "</p><p>";</script></head>
        <header><h1>Site</h1><p>{OTHER}</p></header><nav><ul>{LINKS}</ul></nav><!-- <p>ad</p> -->
        <main><article>{BODY}</article><section id="comments"><article><p>{generate_text(5, 300)}</p>
        </article></section></main><aside><p>{OTHER}</p></aside><form><p>{OTHER}</p></form>
        <footer>{OTHER}</footer>""",
    "named boxes": f"""
        <body class="has-sidebar"><div class="cookie-bar">{OTHER}</div><div class="page has-ads">
        <div class="lead">{BODY}</div><div id="sidebar2"><p>{OTHER}</p></div></div>
        <div class="userComments"><p>{generate_text(5, 300)}</p></div>""",
    "nameless boxes": f"""
        <div><ul>{LINKS}</ul></div><div>{OTHER}</div><div>{BODY}</div>
        <div><div><p>A reader</p><p>{THREE}</p></div><div><p>Another</p><p>{OTHER}</p></div></div>
        <div>© Acme</div>""",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><p>{OTHER}</td><td>{BODY}</td></tr></table>",
    "an interrupted article": f"""
        <div class="text"><h1>Title</h1><p>{ONE}</p></div><div class="box"><p>Buy it.</p></div>
        <div class="text"><p>Short.</p><div class="ad">{OTHER}</div><p>{TWO}</p></div>""",
    "furniture within the article": f"""
        <article><header><h1>Title</h1><p>By Someone</p></header><section><p>{ONE}</p></section>
        <ul>{LINKS}</ul><p hidden>{OTHER}</p><section><p>Short.<button>Like</button><p>{TWO}
        </section><footer>{OTHER}</footer></article><article><p>{OTHER}</p></article>""",
    "a form around everything": f'<form><div class="menu">{OTHER}</div><div>{BODY}</div></form>',
    "a misleading wrapper": f"""
        <div class="layout sidebar-left"><div>{BODY}</div>
        <div class="sidebar">{OTHER}</div></div>""",
    "comments under a heading": f"<div>{BODY}<h3>2 Comments</h3><p>{OTHER}</p><p>{THREE}</p></div>",
    "a comment longer than the article": f"<div>{BODY}</div><div><p>{generate_text(5, 300)}</p></div>",
    "boxes as paragraphs": f"<div>{BODY.replace('p>', 'div>')}</div><div><p>{OTHER}</p></div>",
    "a headline in a box of its own": f"""
        <div>{OTHER}</div><div><div><h1>Title</h1></div>
        <div><p>{ONE}</p><p>Short.</p><p>{TWO}</p></div></div>""",
    "the site's name as the only headline": f"""
        <div><div><h1>Site</h1></div><div>{BODY.replace('h1', 'h2')}</div></div>""",
    "a post that is named after its tags": f"""
        <article class="post tag-social category-cookies">{BODY}</article>
        <div id="comments"><p>{generate_text(5, 300)}</p></div>""",
    "a wrapper whose comments outweigh the article": f"""
        <div class="layout sidebar-left"><div>{BODY}</div></div>
        <div id="comments"><p>{generate_text(5, 300)}</p></div>""",
    "comments as articles within the article": f"""
        <article>{BODY}<section><article><p>{OTHER}</p></article>
        <article><p>{generate_text(5, 900)}</p></article></section></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        (f"<nav>{OTHER}</nav><ul>{LINKS}</ul><footer>{OTHER}", ""),
        (f'<div class="masthead"><h1>Site</h1></div><footer>{OTHER}', ""),
        (
            "<article><h1>Title</h1><article><p>The body.</p></article></article>",
            "Title The body.",
        ),
        ("just  text", "just text"),
        (
            "<p> R&amp;D &lt;b&gt;\n\t&#233;&#x1F600; &amp;amp; 1 < 2",
            "R&D <b> é😀 &amp; 1 < 2",
        ),
        (
            '<P>un<b>split</b>, <a href="x">link</a><br>next<p><i>open',
            "unsplit, link next open",
        ),
        (f'<div class="x">{ONE}</div><article><h1>Tiny</h1></article>', "Tiny"),
        ('<p title="a > b">kept<![if x]></p><p>cut <a href="', "kept cut"),
    ],
)
def test_handles_minimal_and_malformed_html(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("box", ["main", "div", "body"])
def test_keeps_all_sections_regardless_of_length(box):
    paragraphs = [THREE, "Short.", generate_text(5, 900), TWO]
    sections = "".join(
        f"<section><h2>Part</h2><p>{paragraph}</p></section>"
        for paragraph in paragraphs
    )
    page = f"<{box}><h1>Title</h1>{sections}</{box}><div><div>{OTHER}</div></div>"
    assert main_text(page) == " Part ".join(["Title", *paragraphs])


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<p>{ONE}" * 20_000) == " ".join([ONE] * 20_000)
    assert main_text("<div><b>word " * 30_000) == " ".join(["word"] * 30_000)
    assert main_text("<div><div>word " * 30_000) == " ".join(["word"] * 30_000)


TAGS = "p div article main header form h1 li a td script br body".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<",
    "&",
    "<!",
    "<![",
    "text ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, '<div class="ad">', '<a href="x">'])))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())
