"""Tests for URL filter rules against a string-matching reference. All URLs are synthetic."""

import re

from pyspark.sql.functions import col

from dealmill.llm import queries
from dealmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    compile_rules,
    index_rules,
    classify_urls,
    build_rule_table,
)
from tests.llm.corpora import read_sample_rows
from tests.support import assert_rows, create_df, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string"


def match_site_rules(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule), rule, verdict)
        for verdict, rule in queries.SITE_RULES
        for domain, _, path_prefix in [rule.partition("/")]
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}")
    ]
    return host, path, *max(matches, default=(0, None, ALLOW))[1:]


def test_query_matches_reference_on_sample_data(spark, data_dir):
    rows = read_sample_rows(data_dir, "pages", "page_id", "url")
    expected = [(page_id, *match_site_rules(url), None) for page_id, url in rows]
    assert_rows(queries.url_filters(spark, data_dir), expected)


def test_site_rules_handle_edge_case_urls(spark, either_plan):
    hosts = [
        "org",
        "EXAMPLE.org",
        "a.b.example.org",
        "myexample.org",
        "example.org:80",
        ".com",
    ]
    hosts += [
        "",
        "xorg",
        "É.COM",
        "u@example.org",
        "line\n.org",
        "example.org.",
        "org\n",
    ]
    suffixes = [
        "",
        "/",
        "/es/",
        "/ES/",
        "/es",
        "/en/12?q#r",
        "?x=/de/",
        "#a.com/de/",
        "/fr/\n",
        "/de/x",
    ]
    urls = [f"http://{host}{suffix}" for host in hosts for suffix in suffixes]
    urls += [
        None,
        "",
        "example.org/es/",
        "://org/",
        "a://b/c://example.org/es/",
        *["x://org/"] * 30,
    ]
    rows = [*enumerate(urls), (None, "http://com/de/")]
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, rows), build_rule_table(spark, queries.SITE_RULES)
    )
    assert_rows(
        classified_df,
        [(page_id, url, *match_site_rules(url), None) for page_id, url in rows],
    )


def test_falls_back_to_patterns_when_no_site_rule_matches(spark):
    blocklist = ["||ads.", "/login^", ".exe|", "/a/*/z^", "track", "/(x+)/"]
    patterns = [
        *((BLOCK, rule) for rule in blocklist),
        (ALLOW, "/login/help^"),
        (None, "/"),
        (BLOCK, ""),
    ]
    expected = {
        "http://ADS.site.test/": ("||ads.", BLOCK),
        "http://eu.ads.site.test": ("||ads.", BLOCK),
        "http://roads.site.test/ads.html": (None, ALLOW),
        "http://site.test/Login": ("/login^", BLOCK),
        "http://site.test/logins": (None, ALLOW),
        "http://site.test/login/help?x": ("/login/help^", ALLOW),
        "http://site.test/setup.exe": (".exe|", BLOCK),
        "http://site.test/setup.exe.html": (None, ALLOW),
        "http://site.test/a/b/c/z": ("/a/*/z^", BLOCK),
        "http://site.test/soundtracks": ("track", BLOCK),
        "http://site.test/(x+)/": ("/(x+)/", BLOCK),
        "http://site.test/xx/": (None, ALLOW),
        "http://trusted.test?next=/login": (None, ALLOW),
    }
    rules_df = build_rule_table(spark, [(ALLOW, "Trusted.test")], patterns)
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, enumerate(expected)), rules_df
    )
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted_rows(
            classified_df, "url", "pattern", "verdict"
        )
    } == expected


def test_rules_are_indexed_by_least_frequent_complete_token(spark):
    tokens_df = create_df(
        spark, "token string", [("example",)] * 5 + [("org",)] * 9 + [("en",)] * 2
    )
    rules_df = build_rule_table(
        spark, [(BLOCK, "example.org/en/1")], [(BLOCK, "*en*"), (BLOCK, "/org/new/")]
    )
    index_df = index_rules(compile_rules(rules_df), tokens_df).select(
        col("precedence.rule"), "token"
    )
    assert dict(collect_sorted_rows(index_df)) == {
        "example.org/en/1": "en",
        "*en*": "",
        "/org/new/": "new",
    }
