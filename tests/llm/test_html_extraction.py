"""Tests for HTML main-text extraction. All pages, including malformed ones, are synthetic."""

import re
from html import unescape

import pytest

from planlake.llm.html_blocks import extract_text_blocks
from planlake.llm.html_extraction import fit_block_tree, with_main_text
from planlake.llm.starter_pages import starter_pages
from planlake.llm.tables import read_corpus_table
from tests.building import make_df
from tests.llm.corpus import collect_column_by_id, make_texts_df, generate_text

FIRST, SECOND, COMMENT = (f"{generate_text(seed, 60)}." for seed in range(3))
ARTICLE = f"""<h1>A  title</h1><p>{FIRST}<p>Short &amp; <b>sw</b>eet
    <h2>Part</h2><ul><li>one<li>two</ul><p>See <a href="/x">this page</a>.</p><p>{SECOND}</p>"""
MAIN_TEXT = f"A title\n{FIRST}\nShort & sweet\nPart\none\ntwo\nSee this page.\n{SECOND}"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul>'


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(spark.createDataFrame(starter_pages()))


def test_extracts_article_from_unseen_layouts(spark, tree):
    layouts = [
        f"""<header><h1>Site</h1><p>{COMMENT}</p></header><nav>{MENU}</nav><main><article>{ARTICLE}
        <section id="comments"><article><p>{COMMENT * 5}</p></article></section>
        <footer>Posted today.</footer></article><div><p>{COMMENT}</p></div></main>""",
        f"""<body class="has-sidebar"><div class="cookieBanner"><p>{COMMENT}</p></div>
        <div class="content-sidebar-wrap"><div id="content">{ARTICLE}
        <div class="ad-slot">Buy now.</div>
        <form><p>{COMMENT}</p><button>Send</button></form></div>
        <div class="sidebar"><p>{COMMENT}</p></div></div>""",
        f"<form><div>{MENU}</div><div>{ARTICLE}</div><div>All prices in euros.</div></form>",
        f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{MENU}<tr><td>Made by us.</table>",
        f"""<div>{MENU}</div><div>{ARTICLE}</div>
        <div><div><a href="/u">Ann</a><p>{COMMENT}</p></div><div><p>I agree.</p></div></div>""",
        f"""<ARTICLE title="a > b"><script>x = "<p>no</p>"</script><!-- <p>no</p> -->{ARTICLE}
        <p hidden>no</p><div style="display: none">no</div><svg><text>no</text></svg>
        <p class="cut""",
        f"""<div class="post">{ARTICLE}</div>
        <div><article><h3><a href="/1">Next story</a></h3><p>A teaser.</p></article></div>""",
        f"""<div id="main"><div>{MENU}<p>Welcome to our site.</p></div><div>{ARTICLE}</div>
        <div><h3>Readers say</h3><div><p>{COMMENT}</p></div></div></div>""",
        f"<article><header>{ARTICLE.replace('</h1>', '</h1></header><div>')}</div></article>",
        f"<div>{MENU}</div><div>{ARTICLE.replace('<p>', '<br>')}</div><div><p>{COMMENT}</p></div>",
    ]
    actual = collect_column_by_id(
        with_main_text(make_texts_df(spark, layouts, "html"), tree), "text"
    )
    assert actual == [MAIN_TEXT] * len(layouts)


def test_handles_misleading_attributes_and_unmarked_comments(spark, tree):
    comment_thread = f"<article><p>{COMMENT}</p></article>" * 5
    h2_article = ARTICLE.replace("h1>", "h2>")
    layouts = [
        f"""<div class="has-sidebar"><article class="category-social tag-share">{ARTICLE}</article>
        </div><div id="comments">{comment_thread}</div>""",
        f'<div class="content-sidebar-wrap"><article>{h2_article}</article><aside>{COMMENT}',
        f'<form><nav>{MENU}</nav><div id="content">{h2_article}</div><footer>{COMMENT}',
        f"<article>{ARTICLE}<section><h2>Your turn</h2>{comment_thread}</section></article>",
        f"<div>{ARTICLE}</div><div><h3>Kommentare (5)</h3>{comment_thread}</div>",
        f"""<div id="topnav">Welcome</div><div id="maincontent">{ARTICLE}
        <div class="sharebar">Tell a friend.</div><div id="commentlist">{COMMENT}</div></div>""",
        "<article>" + ARTICLE.replace("A  title", '<a href="/self">A title</a>'),
        '<div><div class="post-header">' + ARTICLE.replace("</h1>", "</h1></div><div>"),
        f"<div><h1>Our site</h1>{MENU}</div><div>{h2_article}</div><div>Made by us.</div>",
        "<main>" + ARTICLE.replace("</h1>", "</h1><article>"),
    ]
    actual = collect_column_by_id(
        with_main_text(make_texts_df(spark, layouts, "html"), tree), "text"
    )
    assert actual == [MAIN_TEXT] * len(layouts)


def test_boilerplate_only_pages_yield_empty_text(spark, tree):
    inner = f"<article><h2>Heading</h2><p>{COMMENT}</p></article>"
    pages = [
        f"<nav>{MENU}</nav>{outer}{inner}"
        for outer in ("<aside>", '<div id="comments">')
    ]
    assert collect_column_by_id(
        with_main_text(make_texts_df(spark, pages, "html"), tree), "text"
    ) == ["", ""]


def test_classifies_short_blocks_by_neighbors_without_markup_hints(spark, tree):
    page = f"{MENU}<p>Hello.</p>{MENU}<p>{FIRST}</p><p>Quite.</p><p>{SECOND}</p>{MENU}<p>Bye.</p>"
    result_df = with_main_text(make_texts_df(spark, [page], "html"), tree)
    assert collect_column_by_id(result_df, "text") == [f"{FIRST}\nQuite.\n{SECOND}"]


def test_accuracy_on_held_out_pages(spark, tree):
    pages = with_main_text(
        spark.createDataFrame(starter_pages(120, seed=2)), tree
    ).collect()
    actual = {block for page in pages for block in page.text.split("\n")}
    expected = {block for page in pages for block in page.main_text.split("\n")}
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_extracts_exact_article_text_from_sample_pages(spark, tree, small_data):
    for page in with_main_text(
        read_corpus_table(spark, small_data, "pages"), tree
    ).collect():
        parts = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        assert page.text == "\n".join(filter(None, blocks))


def test_handles_null_minimal_repetitive_and_long_pages(spark, tree):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        FIRST: FIRST,
        "<p>Hello</p>": "Hello",
        "<article>" + "<p>Again.</p>" * 20_000: "\n".join(["Again."] * 20_000),
    }
    result_df = with_main_text(make_texts_df(spark, list(cases), "html"), tree)
    assert collect_column_by_id(result_df, "text") == list(cases.values())


def test_blocks_include_neighbor_features():
    blocks = extract_text_blocks(
        '<p>one <a href="/">two</a></p>a b\nc<br><a href=/>x</a>'
    )
    assert [block[:7] for block in blocks] == [
        ("one two", 2, 0.5, 0, 0.0, 3, 0.0),
        ("a b c", 3, 0.0, 2, 0.5, 1, 1.0),
        ("x", 1, 1.0, 3, 0.0, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("1 < 2 &lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;x", ["1 < 2 <b> &amp; éé x"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
        ("</p></div>a</b><![if x]>b<!-- never closed <p>c", ["ab"]),
        ("<b><p>a</b>b</p>c", ["ab", "c"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
        ("<b><p>" + "<i>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
        ("x" + '<a b="' * 50_000, ["x"]),
    ],
    ids=[
        "references",
        "huge number",
        "stray",
        "misnested",
        "deep",
        "deep inline",
        "open quotes",
    ],
)
def test_handles_malformed_html(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_training_requires_labeled_text(spark):
    with pytest.raises(ValueError, match="no text"):
        fit_block_tree(
            make_df(spark, "html string, main_text string", [("<p>a</p>", None)])
        )
