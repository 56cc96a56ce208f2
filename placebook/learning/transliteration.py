"""Transliterate English city names into other languages, training on cities that have both names.

1. Spark counts how often characters of the two names co-occur at nearby positions.
2. Each name pair is aligned using these counts, so that every English character, and the end of
   the name, maps to a segment of zero or more target characters.
3. Spark counts the alignments. A character's most frequent segment becomes its default rule, with
   exceptions for contexts that strongly favour another, such as "sh" in Russian.

The model is a DataFrame that is never truncated or collected to the driver. It is applied by a join.
"""

import logging
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    map_keys,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    rpad,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from placebook import vocabulary as terms
from placebook.algorithms.skew import join_skewed
from placebook.functions.evaluation import let
from placebook.functions.text import null_if_empty, search_form, text_array
from placebook.learning import alignment
from placebook.learning.holdout import is_held_out, role
from placebook.operators import facts
from placebook.scratch import Workspace, materialize
from placebook.summaries import collect_languages

logger = logging.getLogger(__name__)

# Pickle the alignment module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(alignment)

# Marks the start and end of a name. The end marker aligns with a language's typical suffix.
_BOUNDARY_CHAR = "\0"

# Pads segments to a fixed width. This byte never occurs in valid UTF-8.
_PAD_BYTE = b"\xff"

# Segments compress so well that Spark would treat a table of any size as small enough to broadcast.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
}

# Approximate number of name pairs, all in one language, that a task aligns at a time.
_PAIRS_PER_BUCKET = 100_000

# Minimum example count, and minimum share of its context's examples, for an exception rule.
_MIN_EXCEPTION_VOTES = 5
_MIN_EXCEPTION_SHARE = 0.8


def transliterate_names(
    triples: DataFrame, languages: Sequence[str], max_offset: int = 3
) -> DataFrame:
    """Propose a name for each city and language where the name is missing or held out.

    Two characters co-occur in step 1 if they are within `max_offset` positions of each other after
    scaling for the name lengths. Languages with no training data get no proposals. Those languages
    are logged, along with the accuracy on the holdout cities.
    """
    cities = materialize(_named_cities(triples, languages))
    pairs = cities.where(~is_held_out("city_id")).select(
        "city_id",
        search_form("english_name").alias("english"),
        explode("names").alias("language", "name"),
    )
    pairs = pairs.withColumn("name", search_form("name"))
    with Workspace(triples.sparkSession) as workspace:
        counts = workspace.table(
            _count_alignments(pairs, workspace.table(_letter_costs(pairs, max_offset)))
        )
        rules = materialize(_learn_spelling_rules(counts))

    trained_langs = collect_languages(rules)
    if untrained_langs := set(languages) - {*trained_langs, terms.FALLBACK_LANGUAGE}:
        logger.warning(
            "no names to learn from in: %s", ", ".join(sorted(untrained_langs))
        )
    contexts = cities.select(
        explode(_letter_contexts("english_name")).alias("context")
    ).distinct()
    spellings = materialize(
        _apply_spelling_rules(contexts, rules, trained_langs),
        **_UNCOMPRESSED_WRITE_OPTIONS,
    )

    lang_array = text_array(trained_langs)
    held_out = is_held_out("city_id")
    all_indices = array_remove(sequence(lit(-1), lit(len(trained_langs) - 1)), -1)
    name_indices = transform(
        map_keys("names"), lambda lang: array_position(lang_array, lang) - 1
    )
    known_indices = array_remove(name_indices.cast("array<int>"), -1)
    holdout_cities = cities.where(held_out & (size("names") > 0))
    _log_holdout_accuracy(
        _generate_transliterations(
            holdout_cities, spellings, trained_langs, known_indices
        )
    )
    target_indices = when(held_out, all_indices).otherwise(
        array_except(all_indices, known_indices)
    )
    return _generate_transliterations(cities, spellings, trained_langs, target_indices)


def _named_cities(triples: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return cities that have an English name, with a map of their names in the other `languages`."""
    is_english = col("lang") == terms.FALLBACK_LANGUAGE
    other_names = collect_list(when(~is_english, struct("lang", "name")))
    return (
        facts.of_cities(
            facts.names(triples, facts.with_fallback(languages), "city_id"), triples
        )
        .groupBy("city_id")
        .agg(
            F.max(when(is_english, col("name"))).alias("english_name"),
            map_from_entries(other_names).alias("names"),
        )
        .where(col("english_name").isNotNull())
    )


def _letter_costs(pairs: DataFrame, max_offset: int) -> DataFrame:
    """Compute alignment costs, which are lower for characters that co-occur more than by chance."""
    letters = pairs.select(
        "language",
        split(concat("english", lit(_BOUNDARY_CHAR)), "").alias("letters"),
        ((length("english") + 1) / length("name")).alias("stretch"),
        "name",
    )
    centre = (col("index") * col("stretch")).cast("int")
    start = greatest(centre - max_offset, lit(0))
    nearby_letters = F.slice("letters", start + 1, centre + max_offset + 1 - start)

    def over_partition(aggregate: Column, *partition_cols: str) -> Column:
        return aggregate.over(Window.partitionBy("language", *partition_cols))

    total, excess = F.sum("votes"), col("excess")
    expected_count = over_partition(total, "own") * (
        over_partition(total, "foreign") / over_partition(total)
    )
    cost = sum(
        log(over_partition(F.max(excess), side) / excess) for side in ("own", "foreign")
    )
    return (
        letters.select("*", posexplode(split("name", "")).alias("index", "foreign"))
        .select("language", "foreign", explode(nearby_letters).alias("own"))
        .groupBy("language", "own", "foreign")
        .agg(count("*").alias("votes"))
        .withColumn("excess", col("votes") - expected_count)
        .where(excess > 0)
        .withColumn("cost", least(cost, lit(alignment.UNSEEN_COST)))
        .select("language", concat("own", "foreign").alias("letters"), "cost")
    )


def _letter_contexts(name: Column | str) -> Column:
    """Return the trigrams centred on each character of a name and on its end marker."""
    padded = concat(lit(_BOUNDARY_CHAR), name, lit(_BOUNDARY_CHAR * 2))
    return regexp_extract_all(padded, lit(r"(?s)(?=(.{3}))."), 1)


def _count_alignments(pairs: DataFrame, costs: DataFrame) -> DataFrame:
    """Count how often the middle character of each trigram (`key`) aligns with a segment (`value`).

    Each language's pairs are hashed into buckets of bounded size, and its costs are replicated to
    every bucket.
    """

    def align_bucket(pairs_pdf: pd.DataFrame, costs_pdf: pd.DataFrame) -> pd.DataFrame:
        sources = [english + _BOUNDARY_CHAR for english in pairs_pdf["english"]]
        segments = alignment.align(
            sources, [*pairs_pdf["name"]], costs_pdf.set_index("letters")["cost"]
        )
        return pairs_pdf[["language", "english"]].assign(
            runs=pd.Series(segments, dtype=object)
        )

    bucket_counts = pairs.groupBy("language").agg(
        ceil(count("*") / _PAIRS_PER_BUCKET).alias("lanes")
    )
    broadcast_counts = broadcast(materialize(bucket_counts))
    bucket_id = pmod(xxhash64("city_id"), col("lanes"))
    all_bucket_ids = explode(sequence(lit(0), col("lanes") - 1))
    pairs = (
        pairs.join(broadcast_counts, "language")
        .withColumn("lane", bucket_id)
        .drop("lanes")
    )
    costs = (
        costs.join(broadcast_counts, "language")
        .withColumn("lane", all_bucket_ids)
        .drop("lanes")
    )
    aligned_segments = inline(arrays_zip(_letter_contexts("english"), "runs")).alias(
        "key", "value"
    )
    return (
        pairs.groupBy("language", "lane")
        .cogroup(costs.groupBy("language", "lane"))
        .applyInPandas(
            align_bucket, "language string, english string, runs array<string>"
        )
        .select("language", aligned_segments)
        .groupBy("language", "key", "value")
        .agg(count("*").alias("votes"))
    )


def _learn_spelling_rules(counts: DataFrame) -> DataFrame:
    """Learn a default spelling for each character, plus trigram exceptions that override it."""
    letter = substring("key", 2, 1)
    letter_rules = _select_most_frequent_spellings(counts.withColumn("key", letter))
    defaults = letter_rules.select("language", col("key").alias("letter"), "value")
    exceptions = (
        _select_most_frequent_spellings(counts)
        .where(
            (col("votes") >= _MIN_EXCEPTION_VOTES)
            & (col("share") >= _MIN_EXCEPTION_SHARE)
        )
        .withColumn("letter", letter)
        .join(defaults, defaults.columns, "left_anti")
    )
    return letter_rules.unionByName(exceptions.drop("letter")).select(
        "language", "key", "value"
    )


def _select_most_frequent_spellings(counts: DataFrame) -> DataFrame:
    most_frequent = F.max(struct("votes", "value"))
    return (
        counts.groupBy("language", "key", "value")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("language", "key")
        .agg(
            most_frequent.alias("winner"),
            (F.max("votes") / F.sum("votes")).alias("share"),
        )
        .select("language", "key", "winner.*", "share")
    )


def _apply_spelling_rules(
    contexts: DataFrame, rules: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Look up the segments (`runs`) for the middle character of each `context`, in `languages` order.

    Capitalisation is preserved, and characters with no rule are left unchanged. The segments are
    shuffled with every character of every name, so they are packed into a single binary value of
    `width` bytes per segment.
    """
    prev_letter, letter, next_letter = (
        substring("context", pos, 1) for pos in (1, 2, 3)
    )
    lowercase = [
        substring(lower(char), 1, 1) for char in (prev_letter, letter, next_letter)
    ]
    lookups = contexts.select(
        "context",
        concat(*lowercase).alias("exception_key"),
        lowercase[1].alias("usual_key"),
        posexplode(text_array(languages)).alias("place", "language"),
    )
    for rule_type in ("exception", "usual"):
        renamed_rules = rules.toDF("language", f"{rule_type}_key", rule_type)
        lookups = join_skewed(
            lookups, renamed_rules, ["language", f"{rule_type}_key"], "left"
        )

    segment = coalesce("exception", "usual")
    capitalised = concat(upper(left(segment, lit(1))), substr(segment, lit(2)))
    cased = when(letter == lowercase[1], segment).otherwise(capitalised)
    indexed_segment = struct(
        "place", coalesce(cased, replace(letter, lit(_BOUNDARY_CHAR))).alias("run")
    )

    def pad_segment(text: Column) -> Column:
        return rpad(text.cast("binary"), col("width"), lit(_PAD_BYTE)).cast("string")

    return (
        lookups.groupBy("context")
        .agg(
            sort_array(collect_list(indexed_segment))["run"].alias("runs"),
            F.max(octet_length(indexed_segment["run"])).alias("width"),
        )
        .withColumn(
            "runs", array_join(transform("runs", pad_segment), "").cast("binary")
        )
    )


def _generate_transliterations(
    cities: DataFrame,
    spellings: DataFrame,
    languages: Sequence[str],
    lang_indices: Column,
) -> DataFrame:
    """Transliterate each city's name into the languages at its zero-based `lang_indices`.

    Characters are looked up once for all languages and concatenated into names before the result
    is exploded to one row per language.
    """
    exploded_contexts = posexplode(_letter_contexts("english_name")).alias(
        "at", "context"
    )
    city_segments = (
        join_skewed(cities.select("city_id", exploded_contexts), spellings, ["context"])
        # Partial aggregation before the shuffle would sort the characters twice for no benefit.
        .repartition("city_id")
        .groupBy("city_id")
        .agg(sort_array(collect_list(struct("at", "width", "runs"))).alias("letters"))
    )

    def unpack_letter(letter: Column) -> Column:
        # Unpack once to avoid copying the segments out of the serialised row for each language.
        return struct(letter.width.alias("width"), letter.runs.alias("runs"))

    def build_proposal(letters: Column, lang_index: Column) -> Column:
        def extract_segment(letter: Column) -> Column:
            return substring(
                letter.runs, lang_index * letter.width + 1, letter.width
            ).cast("string")

        padded_name = concat_ws("", transform(letters, extract_segment))
        return struct(lang_index.alias("place"), padded_name.alias("filled"))

    proposals = let(
        transform("letters", unpack_letter),
        lambda letters: transform(
            lang_indices, lambda lang_index: build_proposal(letters, lang_index)
        ),
    )
    name = replace("filled", lit(_PAD_BYTE).cast("string"))
    return (
        city_segments.join(cities.hint("shuffle_hash"), "city_id")
        .select(*cities.columns, inline(proposals))
        .withColumn("language", text_array(languages)[col("place")])
        .withColumn("known_name", col("names")[col("language")])
        .select(
            "language",
            "city_id",
            role("city_id", "known_name").alias("role"),
            "english_name",
            "known_name",
            coalesce(null_if_empty(name), "english_name").alias("proposed_name"),
        )
    )


def _log_holdout_accuracy(holdout_df: DataFrame) -> None:
    accuracy_exprs = (
        avg((col(prediction_col) == col("known_name")).cast("double"))
        for prediction_col in ("proposed_name", "english_name")
    )
    accuracy, baseline = holdout_df.agg(*accuracy_exprs).first()
    if accuracy is not None:
        logger.info(
            "held-out names spelt exactly: %.3f (%.3f by the fallback)",
            accuracy,
            baseline,
        )
