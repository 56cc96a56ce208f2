"""Graph data quality checks for incomplete, ambiguous or stale gazetteer data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    arrays_overlap,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log2,
    map_from_entries,
    size,
    struct,
    when,
    zeroifnull,
)

from placebook import vocabulary as terms
from placebook.algorithms.skew import join_skewed, top_per_group
from placebook.functions.geo import parse_point
from placebook.functions.numbers import floor_percent, parse_population
from placebook.functions.text import is_blank, non_blank, text_array
from placebook.operators import facts
from placebook.scratch import materialize
from placebook.summaries import collect_languages


def compute_extraction_funnel(
    triples: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Count, per language, the cities dropped by extraction and those using the fallback name."""
    label_tags = facts.Attribute(
        "tags", terms.LABEL, collect_set, _make_language_tag_extractor(languages)
    )
    has_location = col("location").isNotNull()
    has_fallback = array_contains("tags", terms.FALLBACK_LANGUAGE)
    # Count each city once per language tag, and once under a null tag for the overall totals.
    tag_counts = (
        facts.cities(triples, facts.LOCATION, label_tags)
        .withColumn("tag", explode(array_append("tags", lit(None).cast("string"))))
        .groupBy("tag")
        .agg(
            struct(
                count("*").alias("cities"),
                count_if(has_location).alias("located"),
                count_if(has_location & has_fallback).alias("with_fallback"),
            ).alias("tally")
        )
    )
    tag = col("tag")
    summary = tag_counts.agg(
        F.max(when(tag.isNull(), col("tally"))).alias("overall"),
        map_from_entries(
            collect_list(when(tag.isNotNull(), struct(tag, "tally")))
        ).alias("by_tag"),
    )

    def get_total(metric: str) -> Column:
        return zeroifnull(col("overall")[metric])

    def get_language_count(metric: str) -> Column:
        return zeroifnull(col("by_tag")[col("language")][metric])

    fallback_count = get_total("with_fallback") - get_language_count("with_fallback")
    return summary.withColumn("language", explode(text_array(languages))).select(
        "language",
        get_total("cities").alias("cities"),
        (get_total("cities") - get_total("located")).alias("no_point"),
        get_language_count("located").alias("own_label"),
        fallback_count.alias("english_fallback"),
        (get_total("located") - get_language_count("located") - fallback_count).alias(
            "no_label"
        ),
        floor_percent(
            get_language_count("located"),
            get_language_count("located") + fallback_count,
        ).alias("own_pct"),
    )


def find_largest_untranslated(
    triples: DataFrame, languages: Sequence[str], top_n: int = 100
) -> DataFrame:
    """Return each language's `top_n` most populous untranslated cities with an English name."""

    def extract_non_blank_label_tag(label_col: str) -> Column:
        return when(
            ~is_blank(label_col), _make_language_tag_extractor(languages)(label_col)
        )

    def extract_english_label(label_col: str) -> Column:
        return when(col("lang") == terms.FALLBACK_LANGUAGE, non_blank(label_col))

    cities = facts.cities(
        triples,
        facts.POPULATION,
        facts.Attribute("tags", terms.LABEL, collect_set, extract_non_blank_label_tag),
        facts.Attribute("english_name", terms.LABEL, F.max, extract_english_label),
    )
    eligible_cities = materialize(
        cities.filter((col("population") > 0) & col("english_name").isNotNull())
    )
    untranslated = eligible_cities.withColumn(
        "band", floor(4 * log2("population"))
    ).withColumn("language", explode(array_except(text_array(languages), "tags")))

    # Counting cities by population band is far cheaper than sorting them for every language, and
    # prunes the candidates to at most `top_n` bands per language.
    band_window = Window.partitionBy("language").orderBy(desc("band"))
    top_bands = (
        untranslated.groupBy("language", "band")
        .agg((F.sum(count("*")).over(band_window) - count("*")).alias("larger_cities"))
        .filter(col("larger_cities") < top_n)
    )
    candidates = untranslated.join(
        broadcast(top_bands), ["language", "band"], "left_semi"
    )
    sort_order = [desc("population"), asc("city_id")]
    ranked = top_per_group(candidates, ["language"], sort_order, top_n)
    return ranked.select("language", "place", "city_id", "english_name", "population")


def find_ambiguous_facts(triples: DataFrame) -> DataFrame:
    """Find cities with multiple distinct coordinates, countries, regions or populations."""
    predicate = col("predicate")
    link_predicates = list(terms.LINKED_FIELDS.values())
    distinct_values = (
        facts.stated(triples, terms.COORDINATE, terms.POPULATION, *link_predicates)
        .select(
            col("subject").alias("city_id"),
            predicate,
            when(predicate == terms.COORDINATE, parse_point("object")).alias("point"),
            when(predicate == terms.POPULATION, parse_population("object")).alias(
                "population"
            ),
            when(predicate.isin(link_predicates), col("object")).alias("target"),
        )
        .distinct()
    )
    return (
        distinct_values.groupBy("city_id", predicate)
        .agg(
            (count("point") + count("population") + count("target")).alias(
                "value_count"
            ),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
        )
        .filter(col("value_count") > 1)
        .join(facts.get_city_ids(triples), "city_id", "left_semi")
    )


def find_unlabelled_targets(triples: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Find countries and regions with no fallback label, a cause of missing localized values."""
    targets = materialize(
        facts.get_city_links(triples, *terms.LINKED_FIELDS.values())
        .groupBy("predicate", "target_id")
        .agg(count("*").alias("cities"))
    )
    labels = facts.filter_label_triples(triples, facts.with_fallback(languages))
    label_tags = labels.filter(~is_blank("object")).select("subject", "lang")
    target_tags = _group_details_by_subject(
        targets.select("target_id"), label_tags, triples
    ).agg(collect_set("lang").alias("tags"))
    tags = coalesce("tags", array())
    missing_count = size(array_except(text_array(languages), tags)).cast("bigint")
    return (
        targets.join(target_tags, "target_id", "left")
        .filter(~array_contains(tags, terms.FALLBACK_LANGUAGE))
        .select(
            "predicate",
            "target_id",
            "cities",
            missing_count.alias("languages_missing"),
            col("tags").isNotNull().alias("in_graph"),
        )
    )


def find_stale_records(records: DataFrame, triples: DataFrame) -> DataFrame:
    """Find stored records that extraction would no longer produce, each with a `reason`."""
    predicate = col("predicate")
    relevant_predicates = (
        terms.MERGED_INTO,
        terms.INSTANCE_OF,
        terms.COORDINATE,
        terms.LABEL,
    )
    details = facts.stated(triples, *relevant_predicates).select(
        "subject",
        (predicate == terms.MERGED_INTO).alias("is_merged"),
        facts.is_city_fact().alias("is_city"),
        when(predicate == terms.COORDINATE, col("object")).alias("point"),
        when(
            predicate == terms.LABEL,
            _make_language_tag_extractor(collect_languages(records))("object"),
        ).alias("tag"),
    )
    subject_summary = _group_details_by_subject(
        records.select("city_id"), details, triples
    ).agg(
        (count_if("is_merged") > 0).alias("is_merged"),
        (count_if("is_city") > 0).alias("is_city"),
        count(parse_point("point")).alias("points"),
        collect_set("tag").alias("tags"),
    )
    usable_tags = array("language", lit(terms.FALLBACK_LANGUAGE))
    failed_check = (
        when(col("tags").isNull(), "absent")
        .when(~col("is_city"), "not_a_city")
        .when(col("points") == 0, "no_point")
        .when(~arrays_overlap("tags", usable_tags), "no_label")
    )
    reason = when(col("is_merged"), "merged").otherwise(failed_check)
    return (
        records.join(subject_summary, "city_id", "left")
        .filter(failed_check.isNotNull())
        .select("language", "city_id", "city_name", reason.alias("reason"))
    )


def _group_details_by_subject(
    ids: DataFrame, details: DataFrame, triples: DataFrame
) -> GroupedData:
    """Group `details` by subject, with one group for each of `ids` that is a subject in the graph.

    The existence check reads only the `subject` column of `triples`. It adds one row of nulls
    to each group.
    """
    (id_column,) = ids.columns
    combined = details.unionByName(
        triples.select("subject").distinct(), allowMissingColumns=True
    )
    combined = combined.withColumnRenamed("subject", id_column)
    return join_skewed(combined, ids.distinct(), [id_column], "left_semi").groupBy(
        id_column
    )


def _make_language_tag_extractor(languages: Sequence[str]) -> Callable[[str], Column]:
    """Return a function that extracts the language tag of a non-null label.

    Tags are limited to `languages` and the fallback, which bounds the size of collected tag sets.
    """
    is_allowed_language = col("lang").isin(facts.with_fallback(languages))
    return lambda label_col: when(
        col(label_col).isNotNull() & is_allowed_language, col("lang")
    )
