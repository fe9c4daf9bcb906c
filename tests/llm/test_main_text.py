"""Tests for main text extraction. The HTML pages are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.support.compare import assert_rows_equal
from tradegrid.llm import queries
from tradegrid.llm.main_text import LineBlockConfig, extract_main_text

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 60)
NOISE = generate_text(3, 90, "bb")
ARTICLE = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><h2>Part</h2><ul><li>One<li>Two</ul><p>{SECOND}</p><p>End.</p>"
BLOCKS = ["Title", FIRST, "Short.", "Part", "One", "Two", SECOND, "End."]
LINKS = "".join(f'<a href="/{index}">Section {index}</a> | ' for index in range(30))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}
        <footer>{NOISE}</footer></article><section id="comments"><article><p>{NOISE}</article></section>
        </main><aside>{NOISE}</aside><form><label>{NOISE}</label></form>""",
    "named": f"""<body class="has-sidebar"><div class="siteHeader">Site</div><div id='cookie-bar'>{NOISE}</div>
        <div class="post tag-social">{ARTICLE}</div><DIV CLASS=sidebar><div><p>{NOISE}</div>{NOISE}</DIV>""",
    "nameless": f"""<div><div>Site</div><div>{LINKS}</div></div><div>We use biscuits.</div><div>{ARTICLE}</div>
        <div><h3>Also read</h3><p>{LINKS}</p></div><div>All rights reserved.</div>""",
    "unmarked comments": f"<article>{ARTICLE}</article><div><p>{NOISE[:300]}</p></div>",
    "comment in main": f"<main><article>{ARTICLE}</article><div><p>{NOISE}</p></div></main>",
    "state in a class": f'<article class="post comments-open">{ARTICLE}</article><ol class="comment-list"><li>{NOISE}',
    "wrapper": f'<div class="content-sidebar-wrap"><article>{ARTICLE}</article><div class="my-sidebar">{NOISE}',
    "page-wide form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div><div>Sign in</div></form>",
    "topics as ids": '<article><section id="cookie-recipes"><div id="binary-search">'
    + ARTICLE.replace("<h2>", '<h2 id="side-effects">').replace(
        "<h1>", '<h1 id="comments">'
    ),
    "inside a form": f"<form><nav>{LINKS}</nav><main>{ARTICLE}</main>{NOISE}</form>",
    "code": f"""<title>{NOISE}</title><style>p>a{{}}</style><script>var a="</p><p>{NOISE}"</script>
        <!-- <p>{NOISE}</p> --><p hidden>{NOISE}<p style="display: none">{NOISE}</p>{ARTICLE}<script>{NOISE}""",
    "advert inside": "<article>"
    + ARTICLE.replace("<p>End", f'<div><p class="ad">{NOISE}</div><p>End'),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert LineBlockConfig().main_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;lt; &#233;&#x1F600;\n\t b&nbsp;c<br>d </p>", "a &lt; é😀 b c d"),
        (
            '<p title="1 > 0">in<b>line</b> <a href="#">and</a> 1 < 2 &lt;p&gt;',
            "inline and 1 < 2 <p>",
        ),
        (
            "<article><header><h1><a href=/>Own title</a></h1></header>Hi</article>",
            "Own title\n\nHi",
        ),
        ("<nav>Only a menu</nav>", ""),
        ("no markup", "no markup"),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=[
        "references",
        "inline",
        "own header",
        "no article",
        "plain",
        "code",
        "endless reference",
    ],
)
def test_blocks_are_decoded_and_normalized(page, text):
    assert LineBlockConfig().main_text(page) == text


def test_region_spans_start_of_first_density_peak_to_end_of_last():
    config = LineBlockConfig(window=2, surge_chars=100)
    window_sums = config.distribution([30, 0, 0, 5, 200, 0, 9, 0, 0, 40, 40, 0, 0, 150])
    assert window_sums == [30, 0, 5, 205, 200, 9, 9, 0, 40, 80, 40, 0, 150, 150]
    assert (config.region(window_sums), config.region(window_sums[:12])) == (
        slice(2, 14),
        slice(2, 7),
    )


def test_keeps_short_paragraph_between_density_peaks():
    paragraphs = [generate_text(num_words, num_words) for num_words in (400, 40, 401)]
    page = "".join(
        f"<div><p>{text}</p></div>"
        for text in ("Site", *paragraphs, "All rights reserved.")
    )
    assert LineBlockConfig().main_text(page) == "\n\n".join(paragraphs)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\"&;!- x",
                "<p",
                "<div",
                "</div",
                "<li",
                "<nav",
                "<main",
                "<!--",
                "<a",
            ]
        )
    )
)
def test_malformed_html_produces_normalized_blocks(fragments):
    text = LineBlockConfig().main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_query_extracts_articles_from_sample_and_edge_case_pages(
    spark, test_data, tmp_path
):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    sample = corpus.read_sample_rows(
        test_data, "pages", "page_id", "url", "html", scale="sf0.01"
    )
    deeply_nested = "<div>" * 20_000 + "<p>word " * 20_000, "\n\n".join(
        ["word"] * 20_000
    )
    edge_cases = [
        (None, None, None, ""),
        *[(1, "", "", "")] * 2,
        (1, "deep", *deeply_nested),
    ]
    # Without semantic tags or class names, only the text density distribution separates article from boilerplate.
    non_semantic_row = (2, "nameless", LAYOUTS["nameless"], "\n\n".join(BLOCKS))
    rows = [
        *edge_cases,
        non_semantic_row,
        *((*row, extract_article(row[2])) for row in sample),
    ]
    generic_pages = [
        re.sub('<(/?)(nav|article|footer|div class="ad")>', r"<\1div>", row[2])
        for row in sample
    ]
    matches = [
        LineBlockConfig().main_text(page) == extract_article(row[2])
        for page, row in zip(generic_pages, sample)
    ]
    assert sum(matches) > 0.9 * len(sample)
    pages = pa.table(dict(zip(["page_id", "url", "html"], zip(*rows))))
    result_df = queries.page_texts(spark, corpus.write_table(tmp_path, "pages", pages))
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    )
    assert "Exchange" not in corpus.physical_plan(result_df)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pages = corpus.with_conflicting_columns(
        spark.createDataFrame(pa.table({"html": ["<p>Hi"]})), "text", "n_chars"
    )
    corpus.assert_columns_unchanged(extract_main_text(pages))
    assert_rows_equal(extract_main_text(pages).select("text", "n_chars"), [("Hi", 2)])
    assert extract_main_text(pages.limit(0)).collect() == []
