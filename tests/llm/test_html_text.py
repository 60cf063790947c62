"""Test main text extraction on known articles in a variety of page layouts."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsignals.llm import jobs
from fleetsignals.llm.html_text import extract_main_text, main_text
from tests.llm.support import generate_text, read_column_map, with_clashing_columns

TITLE, *BODY = ARTICLE = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
    "The end.",
]
HEADING = f"<h1>{TITLE}</h1>"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
OTHER = generate_text(9, 35)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav>{LINKS}</nav><main><article><header>{HEADING}
        <p>By someone</p></header>{PARAGRAPHS}<footer>{OTHER}</footer></article><section id="comments"><article>
        <p>{OTHER * 9}</p></article></section></main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice">{OTHER}</div><div id="menu">{LINKS}</div>
        <div class="content-sidebar-wrap"><div class="post">{HEADING}<div class="ad-slot">{OTHER}</div>{PARAGRAPHS}
        <form><label>{OTHER}</label><input><button>Go</button></form></div><div class="sidebar">{OTHER}</div></div>""",
    "unnamed": f"""<div>{LINKS}</div><div>{generate_text(8, 12)} <a href="#">OK</a></div><div><div>{HEADING}{PARAGRAPHS}</div>
        <div><h3>Replies</h3><div><b>ann</b><p>{OTHER}</p></div><div><b>bob</b><p>{OTHER}</p></div></div></div>
        <div>{LINKS}<span>&copy; 2024</span></div>""",
    "long replies": f'<div class="a1">{HEADING}{PARAGRAPHS}</div><div class="a2">{("<p>" + OTHER) * 10}</div>',
    "linked": f"<div>{HEADING}{PARAGRAPHS.replace('Short.', '<a href=x>Short.</a>')}{LINKS}<p><a href=y>Next</a></div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADING}{PARAGRAPHS}<td>{generate_text(8, 9)}<tr><td><i>Contact</i></table>",
    "flat": f"<a href=/>Home</a> | <b>News</b><br>{LINKS}{HEADING}{PARAGRAPHS.replace('</p>', '')}{LINKS}<i>2024</i>",
    "sections": f"{LINKS}<div>{HEADING}"
    + "".join(f"<section><p>{text}</p></section>" for text in BODY)
    + "</div>",
    "divs": f"<div>{LINKS}</div><div>{HEADING}"
    + "".join(f"<div>{text}</div>" for text in BODY)
    + "</div>",
    "breaks": f"<nav>{LINKS}</nav><article>{'<br>'.join(ARTICLE)}</article>",
    "in a form": f"<form><div>{LINKS}</div><div>{HEADING}{PARAGRAPHS}</div></form>",
    "unseen": f"""<title>{OTHER}</title><style>p {{}}</style><article>{HEADING}<script>let a = "</p>{OTHER}"</script>
        <!-- <p>{OTHER}</p> --><p hidden>{OTHER}<div style="display: none">{OTHER}</div><![odd]>
        {PARAGRAPHS}<a href="cut""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ARTICLE


def test_decodes_entities_and_does_not_split_on_inline_tags():
    page = f"<p> Fish\n &amp;&nbsp;<b>ch</b>ips, <a href=x>caf&eacute;</a> &#x1D11E; &lt;b&gt; &#{'0' * 5000}65;</p>"
    assert main_text(page) == "Fish & chips, café 𝄞 <b> A"


@pytest.mark.parametrize(
    "page",
    ["", " ", "<html></html>", f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", LINKS],
)
def test_page_without_article_returns_empty_string(page):
    assert main_text(page) == ""


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ & &# x <p> </p> <div> </div> <a> <h1> <li> <article> <nav> <svg> <br/>".split()
        )
    )
)
def test_malformed_html_returns_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_cases_return_one_row_per_input_row(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(5000)]
    nested_html = "<div>" * 5000 + "".join(f"<p>{text}" for text in paragraphs)
    rows = [
        (1, None, None),
        (None, "u", "<p>𝄞é"),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", nested_html),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    full_text = "\n".join(paragraphs)
    expected = [
        (1, None, "", 0),
        (None, "u", "𝄞é", 2),
        (2, "u", "", 0),
        (2, "u", "", 0),
        (3, "u", full_text, len(full_text)),
    ]
    assert extract_main_text(pages.withColumn("text", pages.url)).collect() == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_matches_article_elements_in_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
        blocks = re.split("</?(?:p|h1|br)>", article[1]) if article else []
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_map(
            sample_dir, "pages", "page_id", "html"
        ).items()
    }
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, sample_dir).collect()
    } == expected
