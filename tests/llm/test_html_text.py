"""All test pages are synthetic, and some contain deliberately malformed markup."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outreach.llm import queries
from outreach.llm.html_text import extract_main_text, main_text
from outreach.operators.frames import create_literal_df
from tests.llm.support import generate_text, read_sample_table, with_clashing_columns
from tests.support.compare import rows

ONE = generate_text(1)
TWO = generate_text(2)
OTHER = generate_text(3)
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{name}'>{name}</a>" for name in ("Home", "News"))
    + "</ul>"
)
ARTICLE_HTML = f"<h1>A title</h1><p>{ONE}<p>Short.<p>{TWO}</p><p>The end.</p>"
ARTICLE_TEXT = f"A title {ONE} Short. {TWO} The end."


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER}</header><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside><footer>{OTHER}",
        f"<div id=cookieNotice>{OTHER}</div><div class=post>{ARTICLE_HTML}</div><div id=comments>{OTHER}",
        f"<div>{MENU_HTML}</div><div>Log in</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>© Site</div>",
        f"<body>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<div>Imprint</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{MENU_HTML}</table>",
        f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><button>Send</button></form>",
        f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main><div class=sidebar>{OTHER}</div>",
        f"<article>{ARTICLE_HTML}<section class=comments><article><h1>Re</h1><p>{OTHER}</article>",
        f"<article>{ARTICLE_HTML.replace('Short.', f'Short.<div class=ad>{OTHER}</div>')}{MENU_HTML}</article>",
        f"<article>{ARTICLE_HTML.replace('<h1>A title</h1>', '<header><h1>A title</h1>By me</header>')}",
        f"<div>{ARTICLE_HTML}</div><form><p>{OTHER}<textarea>{OTHER}</textarea></form><p hidden>{OTHER}",
        f"<title>T</title><script>a='<p>{OTHER}'</script><!-- <p>{OTHER} --><div>{ARTICLE_HTML}<a hre",
        f"<div><div>{ARTICLE_HTML}</div></div>{MENU_HTML}<div><div><p>{generate_text(4, 40)}</div></div>",
        f"<div class=a>{OTHER}</div><div class=b>{ARTICLE_HTML}</div><div class=c><p>{OTHER}<p>{OTHER}",
        f"<div class=a>{ARTICLE_HTML.replace('<p>Short', '</div><div class=a><p>Short')}</div><p>{OTHER}",
        f"<article>{ARTICLE_HTML}</article><section><article><h3>A reader</h3><p>{OTHER}</article>",
        f"<div><div>{ARTICLE_HTML.replace('<p>', '</div><div><p>')}</div></div>{MENU_HTML}",
        f"<div><div>{ARTICLE_HTML.replace('<p>Short', f'</div>{MENU_HTML}<div><p>Short')}</div></div><p>{ONE}",
    ],
    ids=range(18),
)
def test_extracts_article_from_various_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"{MENU_HTML}<article class='post comments-open'>{ARTICLE_HTML}</article><footer>{OTHER}",
        f"<div class=sticky-footer>{MENU_HTML}<main>{ARTICLE_HTML}</main><footer>{OTHER}</footer></div>",
        f"<div class=layout-sidebar-right><div>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}</div></div>",
        f"<div class=menu>{MENU_HTML}<div>{ARTICLE_HTML}</div><div class=footer>{OTHER}</div>",
        f"<article>{ARTICLE_HTML.replace('<p>Short.', '<h2 id=related-work>Short.</h2>')}",
    ],
    ids=range(5),
)
def test_extracts_article_despite_misleading_class_or_id(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("part", ["header", "aside"])
def test_prefers_short_article_over_long_boilerplate_with_title(part):
    assert (
        main_text(f"<{part}><h1>Site</h1><p>{OTHER}</{part}><article><p>Brief.")
        == "Brief."
    )


@pytest.mark.parametrize(
    "page",
    [
        f"{MENU_HTML}<main>{ARTICLE_HTML.replace('</h1>', '</h1><div>By me</div><div class=article-body>')}",
        f"{MENU_HTML}<div>{ARTICLE_HTML.replace('<p>Short', '</div><div class=story><p>Short')}</div>{MENU_HTML}",
        f"{MENU_HTML}<article><header>{ARTICLE_HTML.replace('<p>Short', '<p>By me</header><p>Short')}",
        f"<h1>Site</h1><article>{ARTICLE_HTML.replace('h1', 'h2')}</article>",
    ],
    ids=range(4),
)
def test_includes_title_and_lead_outside_article_body(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"{MENU_HTML}<div>{ARTICLE_HTML}<h3>3 Comments</h3><div><h4>A reader</h4><p>{OTHER}</div></div>",
        f"<article>{ARTICLE_HTML}<section><h2>Kommentare (1)</h2><div><p>{OTHER}</div></section>",
        f"<h3>Recent comments</h3><p>{OTHER}{ARTICLE_HTML}<hr><p>© Site. {OTHER}",
        f"<article>{ARTICLE_HTML.replace('<p>Short', '<div>Advertisement</div><p>Short')}",
        f"<article>{ARTICLE_HTML}<div class=adbox>{OTHER}</div><div class=werbung>{OTHER}</div>",
        f"<article>{ARTICLE_HTML}<div aria-label=Advertisement>{OTHER}</div>",
        f"<div class=post>{ARTICLE_HTML}</div><div class=post><h3><a href=/x>Next</a></h3><p>{OTHER}",
    ],
    ids=range(7),
)
def test_detects_boilerplate_by_keywords(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize(
    "teaser",
    [
        f"<article><p>{OTHER}</article>",
        f"<div class=post><h3><a href=/x>Next</a></h3>{OTHER}</div>",
    ],
    ids=range(2),
)
def test_prefers_longer_content_over_teasers_marked_as_articles(tag, teaser):
    assert (
        main_text(
            f"{MENU_HTML}<{tag}>{ARTICLE_HTML}</{tag}><section>{teaser * 3}</section>"
        )
        == ARTICLE_TEXT
    )


def test_short_block_inherits_label_from_classified_neighbours():
    def extract_with_neighbours(before, after):
        return main_text(
            f"<div>{before}</div><div><div><b>Maybe</b></div></div><div>{after}</div>"
        )

    assert extract_with_neighbours(ONE, TWO) == f"{ONE} Maybe {TWO}"
    assert extract_with_neighbours(ONE, MENU_HTML) == ONE
    assert extract_with_neighbours(MENU_HTML, MENU_HTML) == ""


def test_extracts_article_in_unknown_language():
    text = "漢字かな " * 60
    assert main_text(f"{MENU_HTML}<div><p>{text}<p>終</div>") == f"{text}終"


def test_entities_are_decoded_once_and_inline_tags_do_not_split_text():
    page = "<article><p> caf&eacute;\n\t&amp;lt; un<b>broken</b>&#x1F600;<br>next</p><p>1 < 2"
    assert main_text(page) == "café &lt; unbroken😀 next 1 < 2"
    code = "<main><h2 class=section-header>Use</h2><pre>x <span class=comment># why</span></pre>"
    assert main_text(code) == "Use x # why"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![-=\"' x9", "<p>", "</p>", "<h1>", "<nav>", "<main>"])
    )
)
def test_handles_malformed_markup(fragments):
    text = main_text("<article>" + "".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    nested_html = (
        "<div>" * 20_000 + f"<p>{ONE}</p>" * 5_000 + "<p>&#" + "9" * 5_000 + ";"
    )
    input_rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", ARTICLE_HTML),
        (2, "u", ARTICLE_HTML),
        (3, "u", nested_html),
    ]
    schema = "page_id bigint, url string, html string"
    long_text = " ".join([ONE] * 5_000) + " \ufffd"
    assert rows(
        extract_main_text(
            with_clashing_columns(create_literal_df(spark, input_rows, schema))
        )
    ) == [
        (None, None, "", 0),
        (1, "u", "", 0),
        *[(2, "u", ARTICLE_TEXT, len(ARTICLE_TEXT))] * 2,
        (3, "u", long_text, len(long_text)),
    ]
    assert extract_main_text(create_literal_df(spark, [], schema)).isEmpty()


def test_query_extracts_article_element_from_every_sample_page(spark, sample_dir):
    articles = (
        re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        for page in read_sample_table(sample_dir, "pages")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    expected = [" ".join(html.unescape(article).split()) for article in articles]
    assert [row[2] for row in rows(queries.page_texts(spark, sample_dir))] == expected
