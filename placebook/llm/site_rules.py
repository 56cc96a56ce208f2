"""Allow and block rules for hosts and path prefixes, and matching of URLs against them."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    struct,
    translate,
    when,
    zeroifnull,
)

from placebook.algorithms.skew import join_skewed
from placebook.scratch import materialize_with_metric

VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"a rule either allows or blocks, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_matching_rule(
    urls: DataFrame, rules: Sequence[SiteRule] | DataFrame
) -> DataFrame:
    """Add a `rule` struct (`name`, `verdict`) matched on the lowercased `host` and the `path`.

    `rule` is null if nothing matches. The longest match wins. Ties are broken by longer host, then
    block over allow, then the lexicographically greater name.

    A list of rules compiles to a single expression with no shuffle, which suits up to a few hundred
    rules. A DataFrame of `verdict`, `host` and `path` is joined and can be any size. It may contain
    duplicates. A null path matches the whole site, and a null host matches nothing.
    """
    if isinstance(rules, DataFrame):
        matches = _match_rules_by_join(urls.select("host", "path").distinct(), rules)
        return join_skewed(urls, matches, ["host", "path"], "left")
    return urls.withColumn("rule", _match_inline_rules(col("host"), col("path"), rules))


def _match_inline_rules(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    def precedence(rule: SiteRule) -> tuple[int, int, bool, str]:
        return len(rule.name), len(rule.host), rule.verdict == "block", rule.name

    dotted_host = concat(lit("."), host)
    cases = [
        when(
            dotted_host.endswith(lower_ascii(lit(f".{rule.host}")))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def _match_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `host`, `path` and `rule` for each of the distinct `urls` that matches a rule.

    One site can account for a large share of both rules and URLs, so joining on site alone would
    be heavily skewed. Instead, each URL is joined to the distinct path lengths of its site's rules,
    and its prefixes of those lengths become part of the join key.
    """
    rules, max_labels = _materialize_rules(rules)
    prefix_lengths = rules.groupBy("site").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    num_labels = least(regexp_count("host", lit(r"\.")) + 1, lit(max_labels))
    host_suffixes = urls.withColumn(
        "labels", explode(sequence(lit(1), num_labels))
    ).select("host", "path", expr("substring_index(host, '.', -labels)").alias("site"))
    path_prefixes = (
        join_skewed(host_suffixes, prefix_lengths, ["site"])
        .withColumn(
            "length", explode(F.filter("lengths", lambda n: n <= length("path")))
        )
        .select("host", "path", "site", left("path", "length").alias("prefix"))
    )
    precedence = struct(
        length("name"), length("site"), col("verdict") == "block", "name"
    )
    return (
        join_skewed(path_prefixes, rules, ["site", "prefix"])
        .groupBy("host", "path")
        .agg(max_by(struct("name", "verdict"), precedence).alias("rule"))
    )


def _materialize_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate, materialize and validate the rules. Also return the maximum host label count."""
    prefix = coalesce("path", lit(""))
    normalized = rules.filter("host IS NOT NULL").select(
        lower_ascii(col("host")).alias("site"),
        prefix.alias("prefix"),
        concat("host", prefix).alias("name"),
        "verdict",
    )
    metrics = struct(
        zeroifnull(F.max(regexp_count("site", lit(r"\.")))).alias("dots"),
        (count("*") - count_if(col("verdict").isin(*VERDICTS))).alias("invalid"),
    )
    materialized, (max_dots, num_invalid) = materialize_with_metric(
        normalized.distinct(), metrics
    )
    if num_invalid:
        raise ValueError(
            f"a rule either allows or blocks, and {num_invalid} of the table do neither"
        )
    return materialized, max_dots + 1
