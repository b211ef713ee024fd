"""Tests that the URL rule token index finds every match while evaluating few non-matching rules."""

import re
from random import Random

from pyspark.sql.functions import lit

from fraudmart.llm.url_rules import (
    apply_url_rules,
    compile_pattern_rules,
    build_rarest_token_index,
    compile_site_rules,
)
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support.compare import collect_rows
from tests.support.plans import plan_of, find_unscalable_operators, written_frames

SITES = "host string, path string, verdict string"
PATTERNS = "pattern string, verdict string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    sites = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("example.org", None, "block"),
        ("example.com", "/a.(b", "block"),
        (None, "/", "block"),
    ]
    pattern_rules_df = compile_pattern_rules(
        make_df(spark, [("casino", "block"), (None, "block")], PATTERNS)
    )
    expected = {
        "HTTP://WWW.Example.NET/en/x?y#z": (
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/\n": ("notexample.net", "/en/\n", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://net/x://example.org/": ("net", "/x://example.org/", "net/", "block"),
        "http://É.example.org": ("É.example.org", "", "example.org", "block"),
        "http://example.org.test/a.net/": (
            "example.org.test",
            "/a.net/",
            None,
            "allow",
        ),
        "http://example.com/a.(bc": (
            "example.com",
            "/a.(bc",
            "example.com/a.(b",
            "block",
        ),
        "http://example.com/Casino-1": ("example.com", "/Casino-1", None, "block"),
        "http://example.com/casinos": ("example.com", "/casinos", None, "allow"),
        "http://net/" + "a." * 50_000: ("net", "/" + "a." * 50_000, "net/", "block"),
        **dict.fromkeys([None, "", "example.net/"], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        make_df(spark, zip([*expected] * 2), "url string")
    )
    with written_frames() as written_dfs:
        rules_df = compile_site_rules(make_df(spark, sites * 2, SITES)).unionByName(
            pattern_rules_df
        )
        result_df = apply_url_rules(pages_df.withColumn("host", lit(1)), rules_df)
    assert result_df.columns == [
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "pattern",
        "verdict",
    ]
    actual = collect_rows(result_df, "url", "host", "path", "rule", "verdict")
    assert {row[0]: row[1:] for row in actual} == expected and len(actual) == 2 * len(
        expected
    )
    assert not find_unscalable_operators([*written_dfs, result_df])
    assert not re.search(
        "Python|Arrow|Pandas", "".join(map(plan_of, [*written_dfs, result_df]))
    )


def test_indexed_pattern_matching_agrees_with_brute_force(spark):
    rng = Random(1)
    patterns = {
        "".join(rng.choices("abcab-/*", k=rng.randint(4, 8))) for _ in range(150)
    }
    bare_urls = {
        "".join(rng.choices("abcAB-/.", k=rng.randint(1, 12))) for _ in range(800)
    }

    def matches_pattern(pattern: str, url: str) -> bool:
        boundary = r"(?:(?<![a-z])|(?![a-z]))"
        pattern_regex = ".*".join(map(re.escape, re.split(r"\*+", pattern)))
        return bool(re.search(boundary + pattern_regex + boundary, url.lower()))

    rules_df = compile_pattern_rules(
        make_df(spark, [(pattern, "block") for pattern in patterns], PATTERNS)
    )
    urls = [*bare_urls, *(f"x://{url}" for url in bare_urls)]
    result_df = apply_url_rules(make_df(spark, zip(urls), "url string"), rules_df)
    expected = {
        url: max(
            (pattern for pattern in patterns if matches_pattern(pattern, url)),
            key=lambda pattern: (len(pattern), pattern),
            default=None,
        )
        for url in urls
    }
    assert (
        dict(collect_rows(result_df, "url", "pattern")) == expected
        and len(set(expected.values())) > 20
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    patterns = ["www.shop.com", "www.unseen.com", "shop*.com", "*shop*"]
    rules_df = compile_pattern_rules(
        make_df(spark, [(pattern, "block") for pattern in patterns], PATTERNS)
    )
    url_tokens_df = make_df(
        spark, zip(["www"] * 5 + ["com"] * 9 + ["shop"]), "token string"
    )
    index = dict(
        collect_rows(build_rarest_token_index(rules_df, url_tokens_df), "name", "token")
    )
    assert index == dict(zip(patterns, ["shop", "unseen", "com", ""]))


def test_patterns_match_full_url_and_site_rules_match_only_host_and_path(spark):
    # All URLs are fictitious.
    sites = [("example.org", None, "block"), ("example.net", "/en/", "allow")]
    patterns = [("casino", "block"), ("go?to=*poker", "block"), ("ftp://", "block")]
    expected = {
        "https://a.example.com/go?site=casino": (None, "casino", "block"),
        "https://a.example.com/go#Casino": (None, "casino", "block"),
        "https://a.example.com/go?to=videopoker": (None, "go?to=*poker", "block"),
        "https://a.example.com/go?site=casinos": (None, None, "allow"),
        "https://a.example.com/go": (None, None, "allow"),
        "ftp://a.example.com/go": (None, "ftp://", "block"),
        "casino.example.com/go": (None, "casino", "block"),
        "https://a.example.com?from=www.example.org": (None, None, "allow"),
        "https://example.org?page=1": ("example.org", None, "block"),
        "https://example.net/en/?site=casino": ("example.net/en/", None, "allow"),
    }
    rules_df = compile_site_rules(make_df(spark, sites, SITES))
    rules_df = rules_df.unionByName(
        compile_pattern_rules(make_df(spark, patterns, PATTERNS))
    )
    result_df = apply_url_rules(make_df(spark, zip(expected), "url string"), rules_df)
    actual = collect_rows(result_df, "url", "rule", "pattern", "verdict")
    assert {row[0]: row[1:] for row in actual} == expected and len(actual) == len(
        expected
    )
