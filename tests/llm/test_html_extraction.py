"""Test that HTML extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import math
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import prose, table
from tripstrata.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tripstrata.llm.page_tree import parse_page
from tripstrata.llm.queries import page_texts
from tripstrata.llm.tables import read_table

ONE, TWO, THREE, OTHER = (" ".join(prose(seed, 40).split()) for seed in range(4))
TITLE = "<h1>Title</h1>"
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "<ul>" + "<li><a href='/'>Another page</a></li>" * 12 + "</ul>"
COMMENTS = f"<div><a href='/u'>Reader</a><p>{OTHER} {OTHER}</p></div>" * 6
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}</header>{PARAGRAPHS}"
    f"<footer>Filed under</footer></article><section id='comments'>{COMMENTS}</section></main><aside>{OTHER}</aside>",
    "classes": f"<div class='cookie-bar'>{OTHER}</div><div class='page has-sidebar'><div class='post'>{TITLE}"
    f"<p>{ONE}<div class='adSlot'>{OTHER}</div><p>{TWO}<p>{THREE}</div><div class='sidebar'>{OTHER}</div></div>",
    "no hints": f"<div>{LINKS}</div><div>Buy this now</div><div>{TITLE}{PARAGRAPHS}{LINKS}</div><div>{COMMENTS}</div>"
    "<div>All rights reserved</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{ONE}<br><br>{TWO}<br> <br>{THREE}<td>Weather</table>",
    "split": f"<div>{LINKS}</div><div>{TITLE}<div class='text'><p>{ONE}<p>{TWO}</div><div>{LINKS}</div>"
    f"<div class='text'><p>{THREE}</div></div>",
    "within a form": f"<form><div>{LINKS}</div><div>{TITLE}{PARAGRAPHS}<button>Send</button></div></form>",
    "hidden": f"<title>T</title><style>p {{}}</style><script>a = '</p>'</script><div>{TITLE}<!-- c -->{PARAGRAPHS}"
    f"<p hidden>{OTHER}</p><div style='display: none'>{OTHER}</div><form><p>{OTHER}</p></form></div>",
    "teasers": f"<div>{TITLE}{PARAGRAPHS}</div><div><article><a href='/'>Read on</a><p>Short teaser</article></div>",
    "comments within": f"<article>{TITLE}{PARAGRAPHS}<div><h3>Replies</h3>{COMMENTS}</div></article>",
    "rows": f"<div class='row'>{LINKS}</div><div class='row'>{TITLE}{PARAGRAPHS}</div><div class='row'>Imprint</div>",
    "long comments": f"<article>{TITLE}{PARAGRAPHS}</article><div>{f'<p>{OTHER}</p>' * 20}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(f"<html><body>{LAYOUTS[layout]}</body></html>")
        == f"Title\n\n{ONE}\n\n{TWO}\n\n{THREE}"
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;amp; b&nbsp;&#x1F600;\n\t&lt;c&gt; d<b>e</b><br>f &copy </p>",
            "a &amp; b 😀 <c> de f ©",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        (
            f"<nav>{LINKS}</nav><div>{OTHER}</div><article><h1>A</h1><p>B</article>",
            "A\n\nB",
        ),
        (
            f"<article><p>{ONE}<p><a href='/'>All link</a><ul><li>a<li>b</ul>",
            f"{ONE}\n\nAll link\n\na\n\nb",
        ),
        (f"<div><p>Intro<ul>{f'<li>{ONE}' * 3}</ul></div>", "Intro" + f"\n\n{ONE}" * 3),
        ("<div>" * 5000 + "deep", "deep"),
        ("</div><![broken[ x ]]><p>a</b></p></p><p>b", "a\n\nb"),
    ],
    ids=[
        "references",
        "plain",
        "no article",
        "tiny article",
        "short blocks",
        "long list",
        "deep",
        "broken",
    ],
)
def test_extracts_text_blocks_and_decodes_entities(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "layout",
    [
        "{nav}<div class='page has-sidebar'><div>{title}{text}</div><div class='sidebar'>{other}</div></div>",
        "{nav}<div class='content-sidebar-wrap'><main><article>{title}{text}</article></main><aside>{other}</aside>",
        "<div class='fixed-header'>{nav}<main>{title}{text}</main></div>",
        "{nav}<article class='post tag-social category-menu'>{title}{text}</article>",
        "{nav}<article>{title}<div class='entry has-comments'>{text}</div></article>",
        "<article>{title}<div class='category-menu'><a href='/'>News</a></div>{text}</article>",
        "<div id='page'><header><h1>Site</h1><p>Motto</header>{nav}<div>{title}{text}</div><footer>End</footer></div>",
        "<form>{nav}<div>{title}{text}</div></form>",
        "<form><div class='menu'><a href='/'>Home</a></div><div>{title}{text}</div></form>",
        "<div><button>Menu<article>{title}{text}</article></div>",
        "<article>{title}<ins class='adsbygoogle'>Buy</ins>{text}<div id='disqus_thread'>{other}</div></article>",
    ],
)
def test_wrapper_of_article_with_h2_title_is_not_boilerplate(layout):
    page = layout.format(
        nav=f"<nav>{LINKS}</nav>", title="<h2>Title</h2>", text=PARAGRAPHS, other=OTHER
    )
    assert main_text(page) == f"Title\n\n{ONE}\n\n{TWO}\n\n{THREE}"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f"<p title='&#{'9' * 5000};'>a &#{'9' * 5000}; &#{'0' * 5000}98; &#99;",
            "a \ufffd b c",
        ),
        ("<p>a" + "<!-- " * 200_000, "a"),
        ("<p>a" + "<b c=" * 20_000, "a"),
        ("<p>a<!-->b<!--->c<!-- note --!>d", "abcd"),
        ("<p>fish &amp", "fish &"),
        ("<p>a <", "a <"),
        ("<div>a</p>b</br>c<br/>d</div>", "a\n\nb c d"),
    ],
    ids=[
        "huge number",
        "open comments",
        "open tags",
        "short comments",
        "open reference",
        "last sign",
        "stray ends",
    ],
)
def test_parses_malformed_html_like_a_browser(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "headline", ["Elsewhere", "<a href='/'>Elsewhere</a>"], ids=["plain", "linked"]
)
@pytest.mark.parametrize(
    "layout, title",
    [
        ("{teaser}<div><h1>Title</h1>{text}</div>", "Title\n\n"),
        ("{teaser}<div><h2>Title</h2>{text}</div>", "Title\n\n"),
        ("<div><h2>Title</h2>{text}{teaser}</div>", "Title\n\n"),
        ("<h1>Title</h1><div>{text}</div>{teaser}", "Title\n\n"),
        ("<article><h2>Title</h2>{text}</article>{teaser}", "Title\n\n"),
        ("{teaser}<div>{text}</div>", ""),
    ],
)
def test_prefers_denser_article_over_teaser_with_headline(layout, title, headline):
    page = layout.format(
        teaser=f"<article><h1>{headline}</h1><p>{OTHER}</p></article>", text=PARAGRAPHS
    )
    assert main_text(f"<nav>{LINKS}</nav>{page}") == f"{title}{ONE}\n\n{TWO}\n\n{THREE}"


@pytest.mark.parametrize("wrapper", ["{}", "<div>{}</div>"])
@pytest.mark.parametrize("cut", [1, 2])
def test_merges_split_article_and_drops_blocks_below_threshold(wrapper, cut):
    paragraphs = [f"<p>{text}</p>" for text in (ONE, TWO, THREE)]
    parts = [
        TITLE + "".join(paragraphs[:cut]),
        "<p>Buy now</p>",
        "".join(paragraphs[cut:]),
    ]
    page = "".join(wrapper.format(f"<article>{part}</article>") for part in parts)
    assert (
        main_text(f"<nav>{LINKS}</nav>{page}") == f"Title\n\n{ONE}\n\n{TWO}\n\n{THREE}"
    )


def test_keeps_article_above_threshold_alongside_denser_content():
    page = f"<nav>{LINKS}</nav><article>{TITLE}{PARAGRAPHS}</article><div><h2>More</h2>{f'<p>{OTHER}' * 5}</div>"
    assert main_text(page) == "\n\n".join(
        ["Title", ONE, TWO, THREE, "More", *[OTHER] * 5]
    )


def test_form_only_page_has_no_main_text():
    assert (
        main_text(
            "<form><h2>Sign in</h2><p>Name <input><p>Password <input><button>Go</button></form>"
        )
        == ""
    )
    assert (
        main_text(f"<nav>{LINKS}</nav><form>{PARAGRAPHS}<button>Agree</button></form>")
        == ""
    )


def test_composite_density_matches_formula():
    body, block, *_ = parse_page(
        f"<div><p>{'x' * 90}</p><a>{'y' * 10}</a></div><a>{'z' * 100}</a>"
    )
    base = math.log(100 / 90 * 10 + 110 / 200 * 100 + math.e)
    assert composite_density(block, body) == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, base)
    )


def test_extracts_full_text_from_every_edge_case_row(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (None, "u", "<p>a"),
        (3, "u", f"<p>{ONE}" * 20_000),
    ]
    expected = [
        (1, None, ""),
        (2, "u", ""),
        (None, "u", "a"),
        (None, "u", "a"),
        (3, "u", "\n\n".join([ONE] * 20_000)),
    ]
    pages = table(spark, "pages", rows).selectExpr("*", "'clash' AS text")
    assert_same_rows(extract_main_text(pages), expected)


def test_page_texts_query_returns_article_element_text(spark, city):
    expected = []
    for page in read_table(spark, city, "pages").collect():
        blocks = re.split(
            "<(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(page_texts(spark, city), expected)
