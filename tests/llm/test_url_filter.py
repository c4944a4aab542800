"""Tests for URL parsing, word segmentation, naive Bayes and rules. All URLs are synthetic."""

import math
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_dicts,
    stored,
    table,
    with_conflicting_columns,
)
from tickwright.llm import plans
from tickwright.llm.url_filter import (
    Rule,
    UrlModel,
    classify_urls,
    label_by_keywords,
    train_segmenter,
    train_url_model,
)
from tickwright.llm.urls import Segmenter

ALLOW_ALL = UrlModel(Segmenter({}), prior=-1.0, weights={})


def make_urls_df(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.integers(1, 99)),
)
def test_viterbi_finds_minimum_cost_segmentation(text, counts):
    segmenter = Segmenter(counts)

    def segmentation_cost(cuts: tuple[bool, ...]) -> float:
        boundaries = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(text)]
        return sum(
            segmenter.cost(text[start:end]) for start, end in pairwise(boundaries)
        )

    words = segmenter.split(text)
    min_cost = min(map(segmentation_cost, product([False, True], repeat=len(text) - 1)))
    assert "".join(words) == text
    assert sum(map(segmenter.cost, words)) == pytest.approx(min_cost)


def test_segmenter_learns_page_words_excluding_site_name(spark):
    html = (
        "<script>hidden</script><p class=x>A therapist in Essex grows garden tools.</p>"
    )
    rows = [
        ("http://gardentools.test/", html + " gardentools" * 50),
        ("http://b.test/", html),
    ]
    segmenter = train_segmenter(table(spark, rows, "url string, html string"))
    tokens = segmenter.tokens("CheapGardenTools24/free%20bets")
    assert tokens == ["cheap", "garden", "tools", "free", "bets"]
    assert segmenter.tokens("essextherapist") == ["essex", "therapist"]
    assert not {"hidden", "class"} & segmenter.counts.keys()


def test_naive_bayes_weights_match_closed_form(spark):
    rows = [
        ("x://bad.site/bad", True),
        ("x://good.site/", False),
        ("x://good/", False),
        ("x://bad", None),
    ]
    segmenter = Segmenter({"bad": 1, "good": 1, "site": 1})
    model = train_url_model(
        table(spark, rows, "url string, blocked boolean"), segmenter
    )
    assert model.prior == pytest.approx(math.log(2 / 3))
    assert model.weights == pytest.approx(
        {"bad": math.log(21), "good": -math.log(21), "site": 0}
    )


def test_model_blocks_unseen_hosts_by_words_cooccurring_with_keywords(spark):
    bad = ["casino", "bonus", "spins", "lucky"]
    good = ["garden", "tools", "recipes", "library"]
    segmenter = Segmenter(dict.fromkeys([*bad, *good, "test"], 1))
    hosts = [f"casino{word}" for word in bad[1:]] + [
        a + b for a, b in product(good, good)
    ]
    labelled_df = label_by_keywords(
        make_urls_df(spark, [f"http://{host}.test/" for host in hosts]), segmenter
    )
    unseen_urls = [
        "http://luckyspinsbonus.test/",
        "http://xyz.test/lucky-bonus/spins",
        "http://gardenlibrarytools.test/",
    ]
    classified = collect_dicts(
        classify_urls(
            make_urls_df(spark, unseen_urls), train_url_model(labelled_df, segmenter)
        ),
        "page_id",
    )
    assert [row["verdict"] for row in classified] == ["block", "block", "allow"]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://Blog.EXAMPLE.org/es/1?x=/en/": (
            "blog.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "see http://com/de/a\nb://c": ("com", "/de/a\nb://c", "com/de/", "block"),
        "http://tie.net/": ("tie.net", "/", "net/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*plans.URL_RULES, Rule("allow", "net"), Rule("block", "net")]
    classified = collect_dicts(
        classify_urls(make_urls_df(spark, cases), ALLOW_ALL, rules), "page_id"
    )
    assert [
        (r["host"], r["path"], r["rule"], r["verdict"]) for r in classified
    ] == list(cases.values())


def test_url_verdicts_blocks_suspicious_hosts_when_no_rule_matches(spark, corpus):
    classified = collect_dicts(plans.url_verdicts(spark, corpus))
    assert len(classified) == len(stored(corpus, "pages"))
    verdicts = {
        ("-" in row["host"], row["verdict"])
        for row in classified
        if row["rule"] is None
    }
    assert verdicts == {(True, "block"), (False, "allow")}


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), *[(1, "x://" + "casino" * 5000, "")] * 2]]
)
def test_handles_edge_case_inputs(spark, rows):
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string"), "host", "word"
    )
    segmenter = train_segmenter(pages_df)
    model = train_url_model(label_by_keywords(pages_df, segmenter), segmenter)
    classified = collect_dicts(
        classify_urls(pages_df, model, plans.URL_RULES), "page_id"
    )
    assert [len(row["tokens"]) for row in classified] == [5000, 5000, 0][: len(rows)]
    if rows:
        assert_conflicting_columns_preserved(classified)
