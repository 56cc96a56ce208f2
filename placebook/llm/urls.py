"""URL classification using site rules and a weighted vocabulary of blocklist terms."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    concat,
    every,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from placebook.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from placebook.llm.site_rules import SiteRule, lower_ascii, with_matching_rule

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_INVALID_PERCENT_ESCAPE = r"%(?!\p{XDigit}{2})"
# A run of non-letter characters, unless it is all digits.
_WORD_SEPARATOR = r"(?<!\d)\d*+[^\p{L}\d]\P{L}*+"
_NON_ALPHANUMERIC = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms for URL classification.

    A URL is blocked by any `strict` term, or when the total weight of its distinct `soft` terms
    reaches `limit`. Among terms that differ only in case or punctuation, a strict term takes
    precedence, then the highest weight.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    limit: float = 2.0

    def __post_init__(self):
        for term in [*self.strict, *self.soft]:
            if not any(map(str.isalpha, term)) or any(map(str.isdigit, term)):
                raise ValueError(
                    f"a term is one or more words of letters, not {term!r}"
                )

    @classmethod
    def from_table(
        cls, terms: DataFrame, limit: float = 2.0, max_bytes: int = 2**22
    ) -> Self:
        """Load a vocabulary from a table of `term` and `weight`. A null weight marks a strict term.

        Duplicate rows are allowed, and null or empty terms are ignored. Every task holds the whole
        automaton in memory, so this raises ValueError if the distinct terms exceed `max_bytes`.
        """
        weight = when(every(col("weight").isNotNull()), F.max("weight").cast("double"))
        distinct_terms = terms.filter(col("term") != "").groupBy("term").agg(weight)
        (total_bytes,) = distinct_terms.agg(
            zeroifnull(F.sum(octet_length("term")))
        ).first()
        if total_bytes > max_bytes:
            raise ValueError(
                f"the terms take {total_bytes} bytes, and max_bytes is {max_bytes}"
            )
        weights = dict(sorted(distinct_terms.collect()))
        soft = {term: weight for term, weight in weights.items() if weight is not None}
        return cls([term for term in weights if term not in soft], soft, limit)


# Terms that indicate adult, gambling and spam sites. Soft terms also have harmless uses.
DEFAULT_VOCABULARY = Vocabulary(
    strict=[
        "porn",
        "porno",
        "xxx",
        "hentai",
        "camgirls",
        "warez",
        "keygen",
        "payday-loans",
    ],
    soft={
        **dict.fromkeys(
            ["escorts", "nude", "viagra", "cialis", "casino", "free-spins"], 1.5
        ),
        **dict.fromkeys(
            ["sex", "erotic", "adult", "webcam", "dating", "pills", "replica"], 1.0
        ),
        **dict.fromkeys(
            ["poker", "slots", "betting", "jackpot", "crack", "torrent"], 1.0
        ),
        **dict.fromkeys(["free", "cheap", "bonus", "hot", "girls", "win"], 0.5),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] | DataFrame = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `verdict` and matched terms for each row's `url`.

    The host follows the first `://`, with ASCII letters lowercased, and the path runs from there to
    `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule sets
    the verdict, `allow` or `block`; see `with_matching_rule` for tie-breaking and rule tables. Term
    matching runs only when no rule matches, and scans the whole URL regardless of length.

    Terms are matched in one Aho-Corasick pass over the percent-decoded, lowercased URL, as whole
    words only: `sex` does not match `sussex`. Any run of non-letters separates words, so
    `free-spins` matches `free_spins7`. Digits alone between letters do not, so `xxx` does not match
    a key like `a9xxx3f`. Each term counts once, and a soft match is ignored if a longer term
    overlaps it. Matches are reported in `strict_terms`, `soft_terms` and `soft_weight`.

    Rows are classified independently, so duplicates get identical results and empty input returns
    no rows. Existing columns with the same names as the added ones are overwritten.
    """
    url = coalesce("url", lit(""))
    parsed_urls = pages.select(
        struct("*").alias("row"),
        "url",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    words = when(col("rule").isNull(), _tokenize_url(url)).otherwise("")
    annotated = with_matching_rule(parsed_urls, rules).withColumn(
        "found", _match_terms(words, vocabulary)
    )

    strict_matches = F.filter("found", lambda match: match.weight.isNull())
    soft_matches = F.filter("found", lambda match: match.weight.isNotNull())
    soft_weight = aggregate(soft_matches.weight, lit(0.0), lambda acc, x: acc + x)
    is_blocked = (size(strict_matches) > 0) | (soft_weight >= vocabulary.limit)
    new_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce(
            "rule.verdict", when(is_blocked, "block").otherwise("allow")
        ),
        "strict_terms": strict_matches.term,
        "soft_terms": soft_matches.term,
        "soft_weight": soft_weight,
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return annotated.select(row.alias("row")).select("row.*")


def _tokenize_url(url: Column) -> Column:
    """Percent-decode a URL and return its words separated and surrounded by single spaces."""
    decoded = url_decode(regexp_replace(url, _INVALID_PERCENT_ESCAPE, " "))
    return regexp_replace(concat(lit(" "), decoded, lit(" ")), _WORD_SEPARATOR, " ")


def _match_terms(words: Column, vocabulary: Vocabulary) -> Column:
    """Return sorted distinct terms in space-delimited `words`, with `weight` (null if strict)."""
    by_priority = sorted(vocabulary.soft.items(), key=lambda entry: entry[1])
    by_priority += dict.fromkeys(vocabulary.strict).items()
    # If two terms normalize to the same pattern, the later (higher-priority) one wins.
    patterns = {
        _NON_ALPHANUMERIC.sub(" ", entry[0].lower()).strip(): entry
        for entry in by_priority
    }
    patterns = dict(sorted(patterns.items(), key=lambda item: item[1][0]))

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = pa.array(
            patterns.values(), pa.struct({"term": "string", "weight": "double"})
        )
        automaton = ahocorasick.Automaton()
        for term_id, pattern in enumerate(patterns):
            # Pad with spaces to enforce word boundaries.
            automaton.add_word(f" {pattern} ", (term_id, len(pattern)))
        automaton.make_automaton()

        for texts in map(pc.utf8_lower, batches):
            ends, term_ids = _find_filtered_matches(
                automaton, terms, get_bytes_and_offsets(texts)[0].tobytes().decode()
            )
            rows = (
                lengths_to_offsets(pc.utf8_length(texts).to_numpy()).searchsorted(
                    ends, "right"
                )
                - 1
            )
            rows, term_ids = np.unique(np.stack([rows, term_ids]), axis=1)
            offsets = rows.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, terms.take(term_ids))

    return arrow_udf(match_batches, "array<struct<term: string, weight: double>>")(
        words
    )


def _find_filtered_matches(
    automaton: ahocorasick.Automaton, terms: pa.Array, text: str
) -> np.ndarray:
    """Return match end offsets and term ids, skipping soft matches that overlap a longer match."""
    is_strict = terms.field("weight").is_null().to_numpy(zero_copy_only=False)
    accepted = []
    is_covered = np.zeros(len(text), bool)
    matches = automaton.iter(text) if len(automaton) else ()
    for end, (term_id, length) in sorted(matches, key=lambda match: -match[1][1]):
        if is_strict[term_id] or not is_covered[end - length : end].any():
            is_covered[end - length : end] = True
            accepted.append((end, term_id))
    return np.array(accepted, np.int64).reshape(-1, 2).T
