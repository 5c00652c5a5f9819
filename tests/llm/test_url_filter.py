"""Tests for URL rule matching against hand-computed cases and a brute-force reference."""

from __future__ import annotations

import random

import pytest

from starmart.llm.queries import URL_RULES
from starmart.llm.url_filter import RULE_SCHEMA, UrlRules
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def _apply_url_rules(spark, rules, urls, **index_options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "HOST",
        "rule",
        "key",
    )
    verdicts_df = UrlRules.build(
        spark.createDataFrame(rules, RULE_SCHEMA), **index_options
    ).judge(pages_df)
    return verdicts_df.select("url", "host", "path", "rule", "verdict")


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/en/1" + "x" * 100_000
    expected = [
        (
            "https://WWW.Example.ORG/es/1?q=/a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/http://org/", "com", "/de/http://org/", "com/de/", "block"),
        ("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        _apply_url_rules(spark, URL_RULES, [row[0] for row in expected]), expected
    )


def test_hash_collisions_and_sharding_do_not_change_verdicts(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 3))), "/" + "".join(
            rng.choices("xy/", k=3)
        )

    host_path_pairs = [generate_host_and_path() for _ in range(80)]
    rules = [
        (host, path[: rng.randint(0, 4)], rng.choice(["allow", "block"]))
        for host, path in host_path_pairs
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(300)):
        matching_rules = [
            (len(domain + prefix), verdict, len(domain), domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    assert_same_rows(
        _apply_url_rules(
            spark, rules, [row[0] for row in expected], digest_bits=3, shard_keys=30
        ),
        expected,
    )


def test_handles_invalid_rules_and_empty_input(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("org", "x", "block"),
        ("org", "/", None),
        ("org", "/", "maybe"),
    ]
    assert collect_rows(_apply_url_rules(spark, invalid_rules, ["http://org/x"])) == [
        ("http://org/x", "org", "/x", None, "allow")
    ]
    assert _apply_url_rules(spark, [("org", None, "block")], []).count() == 0


def test_rejects_index_exceeding_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        _apply_url_rules(spark, URL_RULES, [], max_bytes=10)
