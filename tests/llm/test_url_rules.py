"""Test URL rules on synthetic URLs against hand-written expectations and reference SQL."""

import re

import pytest

from dwellscope.llm import queries
from dwellscope.llm.queries_sql import URL_VERDICTS
from dwellscope.llm.web.url_rules import (
    UrlRule,
    index_rules,
    apply_url_rules,
    create_rule_table,
    site_rule,
)
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.conftest import run_sql

PAGE_SCHEMA = "page_id long, url string"

CASES = {
    "x://WWW.Example.COM/en/a?q#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://casino-x.example.com/de/": (
        "casino-x.example.com",
        "/de/",
        "com/",
        "allow",
    ),
    "http://a.casino-x.example.org/": ("a.casino-x.example.org", "/", None, "block"),
    "http://net/es/x": ("net", "/es/x", "net/es/", "block"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "http://example.org/a.net/fr/": ("example.org", "/a.net/fr/", None, "allow"),
    "http://example.org?a.net/fr/": ("example.org", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "a\n://É.NET/fr/\n://b": ("É.net", "/fr/\n://b", "net/fr/", "block"),
    f"x://a.net/es/{'long/' * 20_000}": (
        "a.net",
        f"/es/{'long/' * 20_000}",
        "net/es/",
        "block",
    ),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_query_matches_expected_cases_and_sql(spark, data_dir, tmp_path, at_any_size):
    edge_case_pages = spark.createDataFrame(
        list(enumerate(CASES, start=-len(CASES))), PAGE_SCHEMA
    )
    pages = edge_case_pages.union(
        queries.read_table(spark, data_dir, "pages")["page_id", "url"]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = queries.url_verdicts(spark, str(tmp_path))
    assert [row[1:5] for row in sorted(verdicts.collect())[: len(CASES)]] == list(
        CASES.values()
    )
    assert_same_rows(verdicts.toArrow(), run_sql(URL_VERDICTS, pages=pages))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(verdicts))


def test_pattern_syntax(spark):
    patterns = ["||ads.test^", "/get/*.exe|", "bet", "?id=(1)+", "/good/bet/"]
    rules = [UrlRule(pattern, pattern, "block") for pattern in patterns]
    rules += [
        UrlRule("exception", "/good/bet/", "allow"),
        UrlRule("broken", None, "block"),
        *rules,
    ]
    cases = {
        "ads.test": "||ads.test^",
        "a.ADS.test:8/x": "||ads.test^",
        "roads.test/": None,
        "ads.testing/": None,
        "a.test/GET/b/c.exe": "/get/*.exe|",
        "a.test/get/c.exe?d": None,
        "a.test/alphabets": "bet",
        "a.test/?id=(1)+": "?id=(1)+",
        "a.test/?id=11": None,
        "a.test/good/bet/": "exception",
    }
    pages = spark.createDataFrame(
        [(n, f"http://{url}") for n, url in enumerate(cases)], PAGE_SCHEMA
    )
    actual = (
        apply_url_rules(pages, create_rule_table(spark, rules))
        .orderBy("page_id")
        .collect()
    )
    assert [row.rule for row in actual] == list(cases.values())


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules = [
        site_rule("block", "shop.example", "/en/"),
        UrlRule("open", "ra*/shop/unse", "block"),
    ]
    tokens = spark.createDataFrame(
        [("shop",), ("example",)] * 3 + [("en",)], "token string"
    )
    index = index_rules(
        create_rule_table(spark, [*rules, UrlRule("none", "abc", "block")]), tokens
    )
    token_by_rule = dict(index.select("strength.name", "token").collect())
    assert token_by_rule == {"shop.example/en/": "en", "open": "shop", "none": ""}


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(1, "x://a/"), (1, "x://a/"), (2, None), (2, "x://b/"), (None, "x://c/")]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    pages = pages.selectExpr("*", "1 AS host", "2 AS token", "3 AS rule")
    actual = apply_url_rules(pages, create_rule_table(spark, []), default="block")
    assert sorted(actual.collect()) == [
        (1, "a", "/", None, "block", None),
        (2, "b", "/", None, "block", None),
    ]
    assert (
        apply_url_rules(
            pages.limit(0), create_rule_table(spark, queries.SITE_RULES)
        ).collect()
        == []
    )


def test_site_rule_rejects_invalid_path_prefix():
    with pytest.raises(ValueError, match="slash"):
        site_rule("block", "example.com", "en*")
