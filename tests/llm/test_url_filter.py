"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random
from itertools import product

from hoopframe.llm.prefix_join import join_prefixes
from hoopframe.llm.queries import URL_RULES, url_verdicts
from hoopframe.llm.queries_sql import URL_VERDICTS
from hoopframe.llm.url_filter import apply_url_rules
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    add_conflicting_columns,
    table,
)
from tests.support import data_dir, collect_records, tuples

RULE_SCHEMA = "host string, path string, verdict string"
EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "example.org/es/1": ("", "", None, "allow"),
    "HTTP://WWW.Example.ORG/es/Ab?x=/en/#y": (
        "www.example.org",
        "/es/Ab",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org.com/de/x://y": (
        "example.org.com",
        "/de/x://y",
        "com/de/",
        "block",
    ),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
    "x://" + "a." * 5000 + "com/de/": ("a." * 5000 + "com", "/de/", "com/de/", "block"),
}


def test_example_urls_match_expected_verdicts_with_duplicate_and_invalid_rules(spark):
    invalid_rules = [(None, "", "block"), ("", "", "block"), ("org", "", None)]
    rules_df = spark.createDataFrame([*URL_RULES * 2, *invalid_rules], RULE_SCHEMA)
    pages_df = add_conflicting_columns(
        table(spark, "pages", [(None, url) for url in [*EXPECTED_BY_URL] * 2]),
        "HOST",
        "verdict",
        "key",
    )
    rows = collect_records(
        apply_url_rules(pages_df, add_conflicting_columns(rules_df, "prefix"))
    )
    assert len(rows) == 2 * len(EXPECTED_BY_URL)
    assert all(
        (row["host"], row["path"], row["rule"], row["verdict"])
        == EXPECTED_BY_URL[row["url"]]
        for row in rows
    )
    assert_extra_columns_preserved(rows)


def test_nested_rules_match_brute_force_with_host_skew(spark, as_if_large):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for depth in (1, 2, 3)
        for labels in product(["a", "ab", "a-b", "b"], repeat=depth)
    ]
    paths = [
        "",
        *(
            "/" + "".join(chars)
            for length in range(4)
            for chars in product("x/🏀", repeat=length)
        ),
    ]
    rules = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(300)
    ]
    url_parts = [
        (rng.choice([*hosts, *["a.b"] * 40]), rng.choice(paths)) for _ in range(1500)
    ]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        expected.append(
            (page_id, *(max(matching_rules)[2:] if matching_rules else (None, "block")))
        )
    pages_df = table(
        spark, "pages", enumerate(f"https://{host}{path}" for host, path in url_parts)
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default="block"
    )
    assert tuples(result_df, "page_id", "rule", "verdict") == expected


def test_prefix_join_matches_keys_in_all_overlapping_ranges(spark):
    keys = [
        "".join(chars)
        for length in range(6)
        for chars in product("a\uffff🏀", repeat=length)
    ]
    prefixes = ["", "a", "🏀", "🏀a", "aaaaa", "aaaaaa", "b"]
    joined_df = join_prefixes(
        spark.createDataFrame(zip([*keys, None]), "key string"),
        spark.createDataFrame(zip(prefixes), "prefix string"),
    )
    assert tuples(joined_df) == sorted(
        (k, p) for k in keys for p in prefixes if k.startswith(p)
    )


def test_handles_empty_rules_and_pages(spark):
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    pages_df = table(spark, "pages", [(1, "http://a.org/")])
    assert tuples(apply_url_rules(pages_df, empty_rules_df), "rule", "verdict") == [
        (None, "allow")
    ]
    assert apply_url_rules(
        pages_df.limit(0), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    ).isEmpty()


def test_query_matches_sql_on_sample_data(spark):
    assert_matches_sql(
        url_verdicts(spark, data_dir("sf0.01")), URL_VERDICTS, data_dir("sf0.01")
    )
