"""Tests for URL path templates and classification rules on synthetic sites."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.llm.corpus import physical_plan, read_sample_rows
from tradestream.llm import queries
from tradestream.llm.url_templates import TreeSettings, classify_urls

NAMES = "ann bob cy di ed flo gus hal ida jo".split()


def urls(spark, rows):
    return spark.createDataFrame(rows, "url string, bad boolean")


def make_labelled_urls(prefix, n_bad, n_good):
    return [(f"http://{prefix}/{n}.html", n < n_bad) for n in range(n_bad + n_good)]


@pytest.fixture(scope="module")
def judged(spark):
    labelled_rows = [
        *make_labelled_urls("mixed.test/news", 0, 30),
        *make_labelled_urls("mixed.test/tag", 30, 1),
        *make_labelled_urls("mixed.test/thin", 2, 0),
        *make_labelled_urls("edge.test/a", 3, 0),
        *(
            row
            for lang in ("en", "de")
            for row in make_labelled_urls(f"shop.test/{lang}/cart", 2, 0)
        ),
        *(
            row
            for lang in ("en", "de")
            for row in make_labelled_urls(f"shop.test/{lang}/item", 0, 8)
        ),
        *((f"http://forum.test/user/{name}/posts", True) for name in NAMES),
        *((f"http://small.test/{name}", True) for name in NAMES[:6]),
    ]
    unseen_urls = (
        "mixed.test/news/77.html mixed.test/tag/77.html mixed.test/thin/7.html edge.test/a/7.html "
        "other.test/tag/7.html shop.test/de/cart/7.html shop.test/en/item/9.html small.test/zed "
        "forum.test/user/zed/posts/ ids.test/f/3f2b8c1e-9d4a-4e7b-a6c5-0f1d2e3c4b5a/a/b/c"
    )
    pages = urls(spark, [(f"http://{url}", None) for url in unseen_urls.split()])
    result = classify_urls(
        pages, urls(spark, labelled_rows), settings=TreeSettings(max_depth=3)
    )
    return {row.url.removeprefix("http://"): row for row in result.collect()}


@pytest.mark.parametrize(
    "url, template, purity, verdict",
    [
        ("mixed.test/news/77.html", "/news/{n}.html", 1 / 32, "allow"),
        ("mixed.test/tag/77.html", "/tag/{n}.html", 31 / 33, "block"),
        ("mixed.test/thin/7.html", "/thin/{n}.html", 3 / 4, "allow"),
        ("edge.test/a/7.html", "/a/{n}.html", 4 / 5, "block"),
        ("other.test/tag/7.html", "/tag/{n}.html", 1 / 2, "allow"),
        ("shop.test/de/cart/7.html", "/*/cart/{n}.html", 5 / 6, "block"),
        ("shop.test/en/item/9.html", "/*/item/{n}.html", 1 / 18, "allow"),
        ("forum.test/user/zed/posts/", "/user/*/posts", 11 / 12, "block"),
        ("small.test/zed", "/zed", 1 / 2, "allow"),
        (
            "ids.test/f/3f2b8c1e-9d4a-4e7b-a6c5-0f1d2e3c4b5a/a/b/c",
            "/f/{n}/a/b/c",
            1 / 2,
            "allow",
        ),
    ],
)
def test_classification_matches_hand_computed_values(
    judged, url, template, purity, verdict
):
    row = judged[url]
    assert (row.template, row.purity, row.verdict) == (
        template,
        pytest.approx(purity),
        verdict,
    )


def test_applies_rules_and_handles_edge_case_rows(spark):
    expected = {
        "http://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "x://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://net/fr/http://b.com/\n": ("net", "/fr/http://b.com/\n", "net/fr/", "block"),
        "http://É.org" + "/a" * 50_000: ("É.org", "/a" * 50_000, None, "allow"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    pages = urls(spark, [(url, None) for url in expected] * 2)
    pages = pages.withColumns(
        {name: F.lit("mine") for name in ("host", "shape", "page", "fit")}
    )
    rows = classify_urls(
        pages, pages, queries.URL_RULES, TreeSettings(max_depth=2)
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert [row.shape for row in rows] == ["mine"] * 2 * len(expected)


def test_handles_empty_input(spark):
    assert classify_urls(urls(spark, []), urls(spark, [])).collect() == []


def test_sample_verdicts_use_longest_matching_rule_without_python_udfs(
    spark, sample_dir
):
    result = queries.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url")
    for row, (id_, url) in zip(to_sorted_tuples(result), pages, strict=True):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert row[:5] == (
            id_,
            host,
            path,
            *max(matching_rules, default=(0, None, row[4]))[1:],
        )
