"""Tests for URL classification. All URLs in this module are synthetic."""

import random
import re
from collections import Counter
from dataclasses import astuple
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from placebook.llm import queries, queries_sql
from placebook.llm.site_rules import SiteRule
from placebook.llm.urls import Vocabulary, classify_urls
from tests.helpers import (
    assert_matches_sql,
    get_executed_plan,
    collect_rows,
    table,
    collect_unique_tuples,
)

PAGE_SCHEMA = "page_id bigint, url string"

RULE_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://EXAMPLE.com/en/a?b#c": ("example.com", "/en/a", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://a.org?to=http://b.net/es/": ("a.org", "", None, "allow"),
    "http://xxx.example.com/de/": ("xxx.example.com", "/de/", "com/", "allow"),
}

VOCABULARY_CASES = {
    "http://a.test/XXX": "block",
    "http://a.test/%78xx/": "block",
    "xxx": "block",
    "http://maxxxwell.test/": "allow",
    "http://sussex.test/adulthood/dating": "allow",
    "http://a.test/poker/poker/poker": "allow",
    "http://poker.test/jackpot7": "block",
    "http://a.test/?s=a9xxx3f": "allow",
    "http://a.test/free-bonus-win": "allow",
    "http://a.test/free_spins": "allow",
    "http://a.test/free_spins/free": "block",
    "http://a.test/" + "a/" * 100_000 + "warez": "block",
}


def pages(spark, urls):
    return table(spark, PAGE_SCHEMA, enumerate(urls))


def test_stored_page_verdicts_match_sql(spark, data_dir):
    stored = pq.read_table(f"{data_dir}/pages.parquet")
    result_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, pages=stored)


def test_longest_matching_rule_takes_precedence(spark):
    result_df = classify_urls(pages(spark, RULE_CASES), queries.SITE_RULES)
    expected = {(url, *outcome) for url, outcome in RULE_CASES.items()}
    assert (
        collect_unique_tuples(result_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    result_df = classify_urls(pages(spark, VOCABULARY_CASES))
    assert collect_unique_tuples(result_df, "url", "verdict") == set(
        VOCABULARY_CASES.items()
    )
    with pytest.raises(ValueError, match="words of letters"):
        Vocabulary(["18+"], {})


def test_synthetic_page_verdicts_and_terms_match_sql(spark):
    pages_df = pages(spark, [*RULE_CASES, *VOCABULARY_CASES])
    result_df = classify_urls(pages_df, queries.SITE_RULES).drop("url")
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, pages=pages_df.toArrow())


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        SiteRule("block", "org", "/a/"),
        SiteRule("allow", "b.org", "/"),
        SiteRule("allow", "org", "/a/"),
    ]
    result_df = classify_urls(
        pages(spark, ["x://b.org/a/", "x://c.org/a/"]), rules, Vocabulary([], {})
    )
    assert collect_unique_tuples(result_df, "page_id", "verdict") == {
        (0, "allow"),
        (1, "block"),
    }
    with pytest.raises(ValueError, match="allows or blocks"):
        SiteRule("deny", "org", "/")


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark):
    rows = [("x://a/xxx", 1, 2, 3)] * 2
    pages_df = table(spark, "url string, host int, verdict int, note int", rows)
    result_df = classify_urls(pages_df).select("host", "verdict", "note")
    assert list(map(tuple, result_df.collect())) == [("a", "block", 3)] * 2
    assert classify_urls(pages_df.limit(0)).collect() == []


def test_term_variants_resolve_to_strictest_entry(spark):
    vocabulary = Vocabulary(
        ["Fake-Pills"], {"fake pills": 0.5, "win-big": 2.0, "WIN_BIG": 0.5}
    )
    result_df = classify_urls(
        pages(spark, ["x://a/fake_pills", "x://a/win.big"]), vocabulary=vocabulary
    )
    assert collect_unique_tuples(result_df, "verdict", "soft_weight") == {
        ("block", 0.0),
        ("block", 2.0),
    }


def test_rule_host_matching_is_case_insensitive(spark):
    result_df = classify_urls(
        pages(spark, ["x://Shop.test/A"]), [SiteRule("block", "Shop.TEST", "/A")]
    )
    assert collect_unique_tuples(result_df, "rule", "verdict") == {
        ("Shop.TEST/A", "block")
    }


def reference_verdict(url, rules, vocabulary):
    """Return the matched rule, verdict and soft terms for a URL (single-word terms only)."""
    host, slash, rest = re.split("[?#]", url.partition("://")[2])[0].partition("/")
    matches = [
        (len(rule.name), len(rule.host), rule.verdict, rule.name)
        for rule in rules
        if f".{host}".lower().endswith(f".{rule.host}".lower())
        and (slash + rest).startswith(rule.path)
    ]
    if matches:
        *_, verdict, name = max(matches)
        return name, verdict, []
    words = {
        word.strip("0123456789") for word in re.split(r"[\W_]", unquote(url).lower())
    }
    soft_terms = sorted(words & vocabulary.soft.keys())
    is_blocked = (
        words & {*vocabulary.strict} or sum(map(vocabulary.soft.get, soft_terms)) >= 2
    )
    return None, "block" if is_blocked else "allow", soft_terms


@pytest.mark.parametrize("as_table", [False, True])
def test_random_url_verdicts_match_reference(spark, as_table):
    rng = random.Random(3)
    tokens = [
        "/",
        "/",
        "x",
        "7",
        "-",
        "%",
        "%2F",
        "%ff",
        "+",
        "?",
        "bad",
        "ÜBEL",
        "Odd",
        "%6Fdd",
    ]

    def random_host(min_labels):
        return ".".join(
            rng.choices(["a", "A", "b", "ab", "c", ""], k=rng.randint(min_labels, 3))
        )

    paths = ["", "/", "/x", "/x/", "/xx", "//"]
    rules = [
        SiteRule(verdict, random_host(2), rng.choice(paths))
        for verdict in ["allow", "block"] * 25
    ]
    urls = [
        f"x://{random_host(1)}/{''.join(rng.choices(tokens, k=n % 12))}"
        for n in range(4000)
    ]
    vocabulary = Vocabulary(["bad"], {"übel": 1.5, "odd": 1.0, "x": 0.5})
    rules_df = table(
        spark, "verdict string, host string, path string", map(astuple, rules * 2)
    )
    rows = collect_rows(
        classify_urls(pages(spark, urls), rules_df if as_table else rules, vocabulary)
    )
    assert Counter(row["url"] for row in rows) == Counter(urls)
    for row in rows:
        actual = row["rule"], row["verdict"], row["soft_terms"]
        assert actual == reference_verdict(row["url"], rules, vocabulary)
    assert len({(row["rule"] is None, row["verdict"]) for row in rows}) == 4


def test_handles_host_skew_without_cross_join(spark):
    host = "if(id % 2 = 0, 'hot.test', id || '.test')"
    path = "'/' || id || '/'"
    rules_df = spark.range(100_000).selectExpr(
        "'block' verdict", f"{host} host", f"{path} path"
    )
    pages_df = spark.range(120_000).selectExpr(
        "id", f"'x://www.' || {host} || {path} || 'a' AS url"
    )
    result_df = classify_urls(pages_df, rules_df)
    assert "NestedLoop" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)
    expected = {(n, "block" if n < 100_000 else "allow") for n in range(120_000)}
    assert collect_unique_tuples(result_df, "id", "verdict") == expected


def test_rules_table_may_be_empty_or_contain_nulls_but_requires_valid_verdicts(spark):
    schema = "verdict string, host string, path string, site int"
    pages_df = pages(spark, [None, "x://" + "a." * 50_000 + "test", "x://b.example/"])
    rules_df = table(spark, schema, [("block", "test", None), ("block", None, "/")])
    assert collect_unique_tuples(
        classify_urls(pages_df, rules_df).filter("verdict = 'block'"), "page_id"
    ) == {(1,)}
    assert (
        classify_urls(pages_df, table(spark, schema, []))
        .filter("verdict = 'allow'")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="2 of the table"):
        classify_urls(
            pages_df, table(spark, schema, [("deny", "a", "/"), (None, "a", "/")])
        )


def test_vocabulary_loads_from_table_and_enforces_size_limit(spark):
    rows = [
        ("bad", None),
        ("bad", 1.0),
        ("odd", 0.5),
        ("odd", 1.5),
        (None, 1.0),
        ("", None),
    ]
    terms_df = table(spark, "term string, weight double", rows)
    assert Vocabulary.from_table(terms_df) == Vocabulary(["bad"], {"odd": 1.5})
    assert Vocabulary.from_table(terms_df.limit(0)) == Vocabulary([], {})
    with pytest.raises(ValueError, match="6 bytes"):
        Vocabulary.from_table(terms_df, max_bytes=5)
