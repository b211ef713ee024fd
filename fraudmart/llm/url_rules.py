"""Match URLs against large rule lists using only Spark SQL.

Each rule is a regular expression plus the literal tokens that any matching URL must contain. Rules
are indexed by whichever of their tokens is rarest among the URLs. Joining URL tokens to this index
gives the candidate rules, and only those are evaluated, so the cost scales with the number of
candidates rather than the cross product of URLs and rules.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from fraudmart.operators.skew import broadcast_if_small, prepare_for_skew_join
from fraudmart.runtime import materialize

# Added to every URL's tokens. Used as the index key for rules that contain no whole token.
_CATCH_ALL_TOKEN = ""


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return _ascii_lower(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. A null
    path is treated as empty. Site rules take precedence over patterns, and the longest match wins.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    # Append a wildcard because the rule's path may end partway through a URL token.
    tokens = _extract_whole_tokens(concat(host, lit("/"), path, lit("*")))
    return _compile_rules(sites, name, regex, tokens, is_site=True)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of ``pattern`` and ``verdict``.

    A pattern matches anywhere in the full URL, ignoring ASCII case, but cannot start or end
    mid-word. ``*`` is a wildcard: ``bet`` matches ``/bet/1``, and ``bet*`` also matches ``/bets``.
    """
    pattern = col("pattern")
    parts = transform(split(pattern, r"\*+"), _escape_regex)
    boundary = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
    regex = concat(lit(f"(?is){boundary}"), array_join(parts, ".*"), lit(boundary))
    return _compile_rules(
        patterns, pattern, regex, _extract_whole_tokens(pattern), is_site=False
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching site ``rule`` or ``pattern``, and the ``verdict``.

    ``rules`` is any union of compiled rules. Ties on length are broken by the greater name, then
    the greater verdict, so block overrides allow. Rules with a null name or verdict are ignored.
    Each row of ``pages`` is returned once, and existing columns with these names are replaced.
    """
    url_key = coalesce("url", lit("")).alias("subject")
    host_path = concat(extract_host(col("subject")), extract_path(col("subject")))
    token_array = array_distinct(
        array_append(_extract_tokens(col("subject")), _CATCH_ALL_TOKEN)
    )
    distinct_urls = materialize(pages.select(url_key).distinct())
    url_tokens = distinct_urls.select("subject", explode(token_array).alias("token"))

    rule_index = broadcast_if_small(build_rarest_token_index(rules, url_tokens))
    priority = struct("is_site", length("name").alias("length"), "name", "verdict")
    best_matches = (
        url_tokens.join(rule_index, "token")
        .filter(
            regexp_like(
                when(col("is_site"), host_path).otherwise(col("subject")), "regex"
            )
        )
        .groupBy("subject")
        .agg(F.max(priority).alias("winner"))
    )
    added_columns = ("host", "path", "rule", "pattern", "verdict")
    keyed_pages = pages.drop(*added_columns).select(struct("*").alias("page"), url_key)
    url = col("page.url")
    best_match = col("winner")
    return keyed_pages.join(
        prepare_for_skew_join(best_matches, "subject"), "subject", "left"
    ).select(
        "page.*",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        when(best_match["is_site"], best_match["name"]).alias("rule"),
        when(~best_match["is_site"], best_match["name"]).alias("pattern"),
        coalesce(best_match["verdict"], lit(default_verdict)).alias("verdict"),
    )


def build_rarest_token_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per rule, keyed by the rule's ``token`` that occurs in the fewest URLs."""
    exploded_rules = materialize(
        rules.withColumn("token", explode("tokens")).drop("tokens")
    )
    rule_tokens = broadcast_if_small(exploded_rules.select("token"))
    token_counts = (
        url_tokens.join(rule_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"].alias(
        "token"
    )
    rules_with_counts = exploded_rules.join(token_counts, "token", "left")
    return materialize(
        rules_with_counts.groupBy("is_site", "name", "verdict", "regex").agg(
            rarest_token
        )
    )


def _compile_rules(
    rows: DataFrame, name: Column, regex: Column, tokens: Column, is_site: bool
) -> DataFrame:
    return rows.filter(name.isNotNull() & isnotnull("verdict")).select(
        lit(is_site).alias("is_site"),
        name.alias("name"),
        "verdict",
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_tokens(text: Column) -> Column:
    return regexp_extract_all(_ascii_lower(text), lit("[a-z0-9]+"), 0)


def _extract_whole_tokens(pattern: Column) -> Column:
    """Return the tokens not adjacent to a ``*``, which any matching URL has as whole tokens."""
    return regexp_extract_all(
        _ascii_lower(pattern), lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
