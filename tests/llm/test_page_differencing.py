"""Tests for main-text extraction. All pages here are synthetic."""

import html
import random
import re
import sys
from functools import cache
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    collect_dicts,
    random_words,
    stored,
    table,
    with_conflicting_columns,
)
from tickwright.llm import html_lines, plans
from tickwright.llm.html_lines import FURNITURE, Page, parse_page
from tickwright.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_unlabelled_page(section: str, title: str, paragraphs: list[str]) -> str:
    """Build a page without semantic markup, so only differencing can detect its template."""
    first, *rest = paragraphs
    blocks = [
        "Home",
        f"More on {section}",
        first,
        "Tell your friends",
        *rest,
        "All rights reserved",
    ]
    return f"<title>{title}</title>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


@given(st.text("abcd", max_size=12), st.text("abce", max_size=12))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + lcs_length(a[1:], b[1:])
        return max(lcs_length(a[1:], b), lcs_length(a, b[1:]))

    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(
        left, right
    )
    assert all(left[pos] in remaining for pos in positions)


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        (
            "<p>a &amp;amp;\n b&nbsp;&#x1F600;<b>c</b><br>d < e",
            ["a &amp; b 😀c", "d < e"],
        ),
        (
            '<SCRIPT>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<nav><li>menu</nav><div class='top-ad'>buy</div><p hidden>no<p>yes<form>no</form>",
            ["yes"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar>yes <span class=ad>no</span>too",
            ["yes too"],
        ),
        (
            "<ul><li class=share>no<li>yes</ul></b></div><svg><text>no</text></svg><svg/>yes",
            ["yes", "yes"],
        ),
        (
            "no<article><header><h1>yes</h1>byline</header>too"
            "<div id=userComments>no</div></article>no",
            ["yes", "too"],
        ),
        ("<form>no<main>yes</main></form><div>no</div>", ["yes"]),
        (
            "<div>the long story of this page</div><article>teaser</article>",
            ["the long story of this page", "teaser"],
        ),
        ("yes<![if x]><?php no ?><!-- never closed <p>no", ["yes"]),
        (
            "<p>yes</p><nav><p>no</p></nav><p>too</p><p CLASS=ad>no<p Hidden>no",
            ["yes", "too"],
        ),
        (
            "<p role=banner>no<p style='display: none'>no<p title='class=ad hidden'>yes",
            ["yes"],
        ),
    ],
)
def test_parses_html_like_a_browser(source, lines):
    page = parse_page(source)
    labelled = zip(page.lines, page.labels, strict=True)
    assert [line for line, label in labelled if label != FURNITURE] == lines


@pytest.mark.parametrize(
    "fragment", ["<a ", "<div>", "</p>", '<a b="', "<!--", "&#9", "9", "<p class="]
)
def test_handles_large_malformed_html(fragment):
    assert parse_page("kept<br>&#" + fragment * 100_000).lines[0] == "kept"


def test_parser_caches_equivalent_elements(monkeypatch):
    monkeypatch.setattr(
        html_lines, "_child", child_spy := Mock(wraps=html_lines._child)
    )
    links = "".join(f'<li><a href="/{n}">Link {n}</a></li>' for n in range(500))
    assert parse_page(f"<ul>{links}</ul>").lines == [f"Link {n}" for n in range(500)]
    assert child_spy.call_count == 3


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        source = f"{space}a{space}b<br>{space}<br>c{space}{space}d{space}"
        assert parse_page(source).lines == ["a b", "c d"]


def test_page_without_text_has_no_lines():
    assert parse_page("") == Page("", [], b"", b"")
    assert parse_page("<title></title><TITLE>One</TITLE><title>Two") == Page(
        "One", [], b"", b""
    )


def test_differencing_removes_section_templates_without_markup_hints(spark):
    rng, rows, expected = random.Random(11), [], []
    for page_id in range(150):
        section = rng.choice(["news", "sport", "shop"])
        paragraphs = [
            " ".join(random_words(rng, 9)) for _ in range(rng.randrange(1, 4))
        ]
        url = f"https://{rng.choice('aaab')}.test/{section}/{rng.randrange(10**6)}"
        rows.append(
            (page_id, url, make_unlabelled_page(section, f"Page {page_id}", paragraphs))
        )
        expected.append("\n".join(paragraphs))
    pages_df = table(spark, rows, PAGE_SCHEMA)
    assert [
        row["text"] for row in collect_dicts(extract_main_text(pages_df, 1), "page_id")
    ] == expected
    assert collect_sorted_rows(extract_main_text(pages_df, 16)) == collect_sorted_rows(
        extract_main_text(pages_df, 1)
    )


def test_removes_page_specific_ads_and_comments_in_template_regions(spark):
    rng, rows, expected = random.Random(15), [], []
    for page_id in range(6):
        ad, link, title, continuation, comment = (
            " ".join(random_words(rng, 5)) for _ in range(5)
        )
        article = " ".join(random_words(rng, 40))
        source = f"""
            <div><div>{ad}</div><div>Welcome</div><div><a>{link}</a> | <a>Home</a></div></div>
            <div><div><h1>{title}</h1><div>Tell your friends</div><p>{article}</div><p>{continuation}</div>
            <div><h3>What readers say</h3><p>{comment}</div>"""
        rows.append((page_id, f"http://a.test/{page_id}", source))
        expected.append(f"{title}\n{article}\n{continuation}")
    extracted = collect_dicts(
        extract_main_text(table(spark, rows, PAGE_SCHEMA)), "page_id"
    )
    assert [row["text"] for row in extracted] == expected


def test_article_is_smallest_element_with_at_least_half_the_text(spark):
    source = "<div><h1>Head</h1><p>Story</p></div><nav>Menu</nav>"
    rows = [(size, None, f"{source}<p>{'x' * size}") for size in (9, 10)]
    at_half, below_half = collect_dicts(
        extract_main_text(table(spark, rows, PAGE_SCHEMA)), "page_id"
    )
    assert (at_half["text"], below_half["text"]) == (
        "Head\nStory",
        "Head\nStory\n" + "x" * 10,
    )


def test_duplicate_page_content_is_not_treated_as_boilerplate(spark):
    article = ["The long first paragraph of the story.", "Its end."]
    rows = [
        (1, "http://a.test/news/1", make_unlabelled_page("news", "Story", article)),
        (
            2,
            "http://a.test/news/1?print",
            make_unlabelled_page("news", "Print", article),
        ),
        (
            3,
            "http://a.test/news/10",
            make_unlabelled_page("news", "Story", [article[0], "Updated."]),
        ),
        (
            4,
            "http://a.test/news/2",
            make_unlabelled_page("news", "Other", ["Another story."]),
        ),
    ]
    original, _, updated, _ = collect_dicts(
        extract_main_text(table(spark, rows, PAGE_SCHEMA)), "page_id"
    )
    assert (original["text"], original["neighbour_id"]) == ("\n".join(article), 4)
    assert updated["text"] == f"{article[0]}\nUpdated."


@pytest.mark.parametrize("stretches", [1, 12])
def test_neighbour_search_skips_runs_of_duplicate_and_empty_pages(spark, stretches):
    article = "The long first paragraph of the story."
    rows = []
    expected = []

    def add_page(url: str, title: str, paragraphs: list[str]) -> None:
        source = make_unlabelled_page("news", title, paragraphs) if paragraphs else None
        rows.append((len(rows), url, source))
        expected.append("\n".join(paragraphs))

    for n in range(60):
        add_page(f"http://copies.test/5?visit={n}", "Story", [article])
        add_page(f"http://empty.test/5/{n}", "", [])
        add_page(f"http://earlier.test/5/{n}", "Story", [article, f"Update {n}."])
        add_page(f"http://later.test/5/{n}", "Story", [article, f"Update {n}."])
    add_page("http://empty.test/1", "Story", [article])
    for host_path in (
        "copies.test/9",
        "empty.test/9",
        "earlier.test/1",
        "later.test/9",
    ):
        add_page(f"http://{host_path}", "Other", ["Another story."])
    extracted = collect_dicts(
        extract_main_text(table(spark, rows, PAGE_SCHEMA), stretches), "page_id"
    )
    assert [row["text"] for row in extracted] == expected


def test_query_extracts_full_articles_with_one_shuffle(spark, corpus):
    def extract_article(source: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br|b)>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    result_df = plans.main_texts(spark, corpus)
    assert get_physical_plan(result_df).count(") Exchange") == 1
    extracted = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in collect_dicts(result_df)
    }
    articles = {
        row["page_id"]: extract_article(row["html"]) for row in stored(corpus, "pages")
    }
    assert extracted == {
        page_id: (text, len(text)) for page_id, text in articles.items()
    }


def test_handles_edge_case_inputs(spark):
    template = [f"<p>row {n % 50}" for n in range(4000)]
    rows = [
        (1, "http://a.test/1", None),
        (2, "http://a.test/2", "<p>same"),
        (2, "http://a.test/2", "<p>same"),
        (3, None, "<p>shared<p>one"),
        (4, "no host", "<p>shared<p>two"),
        (5, "http://b.test/1", "".join([*template, "<p>" + "x" * 3_000_000])),
        (None, "http://b.test/2", "".join(["<p>row 7<p>own", *template])),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "text", "host", "lines"
    )
    texts = [
        row["text"] for row in collect_dicts(extract_main_text(input_df), "page_id")
    ]
    assert texts == [
        "",
        "same",
        "same",
        "shared\none",
        "shared\ntwo",
        "x" * 3_000_000,
        "row 7\nown",
    ]
    assert collect_dicts(extract_main_text(table(spark, [], PAGE_SCHEMA))) == []
