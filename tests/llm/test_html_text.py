"""Tests for HTML main text extraction. The pages in this module are synthetic, and some are deliberately malformed."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import jobs
from kerbside.llm.html_text import (
    composite_density,
    extract_main_text,
    html_to_main_text,
)
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import as_tuples

PARAGRAPHS = [
    generate_text(60, 1),
    "Short.",
    generate_text(90, 2),
    generate_text(40, 3),
]
ARTICLE_HTML = "<h1>Title</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS
)
EXPECTED_TEXT = "\n".join(["Title", *PARAGRAPHS])
LINKS_HTML = "".join(f'<li><a href="/{n}">{generate_text(2, n)}</a>' for n in range(12))
REPLIES_HTML = "".join(
    f"<article><p>{generate_text(200, n)}</p></article>" for n in range(10)
)


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert as_tuples(jobs.page_main_text(spark, sample_dir)) == sorted(expected)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div>{generate_text(12, 9)}</div><div>{ARTICLE_HTML}</div><div>© <a>Us</a> {generate_text(9, 8)}</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>{generate_text(10, 9)}</table>",
        f"<header><h1>Site</h1><p>Motto</header><main>{ARTICLE_HTML}<section id=x class=comments>{REPLIES_HTML}</section></main>",
        f"<div id=cookieNotice><p>{generate_text(300, 7)}</div><article>{ARTICLE_HTML}<footer>Tags</footer></article><aside>{REPLIES_HTML}",
        f"<form><div class='layout-sidebar'><nav>Menu</nav><div class='post tag-social'>{ARTICLE_HTML}</div></div></form>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy</div><ul>{LINKS_HTML}</ul><form><label>Name</label></form></article>",
        f"<head><title>T</title><script>'</p>'</script><body><div>{ARTICLE_HTML}<p hidden>no<p style='display: none'>no</div>",
        f"<article><header><h1>Title</h1></header><div>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</div></article>",
        f"<ul>{LINKS_HTML}</ul><div><h1>Title</h1><div>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</div></div>",
        f"<article>{ARTICLE_HTML}</article><div>{REPLIES_HTML.replace('article', 'div')}</div>",
        ARTICLE_HTML.replace("</p>", "").replace("<p>", "<p><b>"),
        f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main></div><div class=comments>{REPLIES_HTML}</div>",
        f"<form><div role=main>{ARTICLE_HTML}</div></form><div class=comments>{REPLIES_HTML}</div>",
        f"<div class=modal><main><p>{generate_text(80, 7)}</main></div><div>{ARTICLE_HTML}</div>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div class=comments>{REPLIES_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section id=comments>{REPLIES_HTML}</section></article>",
        f"<div>{ARTICLE_HTML}</div><div id=disqus_thread><p>{generate_text(130, 8)}</div>",
        f"<article><div role=alert>Old browser</div>{ARTICLE_HTML}<div role=search>Find</div></article>",
    ],
)
def test_removes_boilerplate(page):
    assert html_to_main_text(page) == EXPECTED_TEXT


def test_keeps_article_sections_with_boilerplate_like_attributes():
    page = f"<article>{ARTICLE_HTML}<section id=cookies><h2>Cookies</h2></section><div class=alert>Hot oven</div></article>"
    assert html_to_main_text(page) == f"{EXPECTED_TEXT}\nCookies\nHot oven"


def test_keeps_content_from_multiple_containers_in_document_order():
    extra_paragraphs = [generate_text(70, 4), generate_text(80, 5)]
    page = f"<div>{ARTICLE_HTML}</div><div><ul>{LINKS_HTML}</ul></div><div><p>{extra_paragraphs[0]}<p>{extra_paragraphs[1]}</div><div>Small print</div>"
    assert html_to_main_text(page) == "\n".join([EXPECTED_TEXT, *extra_paragraphs])


def test_handles_entities_whitespace_and_inline_markup():
    page = (
        "<div> a&amp;b &lt;p&gt;\n\t&#233;&nbsp;<b>bo</b>ld <a href=x>link</a><br>next"
    )
    page += "<ul><li>one<li>two</ul>end</div>"
    assert html_to_main_text(page) == "a&b <p> é bold link\nnext\none\ntwo\nend"


def test_composite_density_matches_formula():
    base = math.log(200 / 180 * 20 + 0.3 * 200 + math.e)
    assert composite_density(200, 4, 20, 2, 0.3) == pytest.approx(
        200 / 4 * math.log(200 / 20 * 4 / 2) / math.log(base)
    )
    assert (
        composite_density(200, 4, 200, 4, 0.3)
        == composite_density(0, 4, 0, 0, 0.3)
        == 0
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- --> <? p a li div td body script & &#x # ; = ' x".split()
            + [" "]
        )
    )
)
def test_tolerates_malformed_markup(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(50, seed) for seed in range(4000)]
    pages = [
        None,
        "",
        "<nav>Only a menu</nav>",
        "no markup 😀",
        "<div>" * 20_000 + "deep",
        "<p>".join(paragraphs),
    ]
    texts = [
        "",
        "",
        "",
        "no markup 😀",
        "deep",
        "\n".join(paragraphs),
        "\N{REPLACEMENT CHARACTER}",
    ]
    rows = [
        (n, page, "old") for n, page in enumerate([*pages, "&#" + "9" * 5000 + ";"])
    ]
    duplicated_df = with_conflicting_columns(
        table(spark, "page_id long, html string, text string", rows * 2)
    )
    expected = sorted([(n, text, len(text)) for n, text in enumerate(texts)] * 2)
    assert (
        as_tuples(extract_main_text(duplicated_df), "page_id", "text", "n_chars")
        == expected
    )
    assert extract_main_text(table(spark, "html string", [])).count() == 0
