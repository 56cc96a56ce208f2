"""Reporting tables for gazetteer consumers, derived from published records.

`records` has one row per language and city, so a city's group size is bounded by the number of
published languages. Countries, names and prefixes can be hot keys, and are only counted or ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    asc,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    explode,
    flatten,
    grouping,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    try_sum,
    when,
)

from placebook.algorithms.skew import join_skewed, top_per_group
from placebook.functions.numbers import positive_or_null
from placebook.functions.text import null_if_empty, search_form, text_array
from placebook.functions.values import is_known, known
from placebook.schemas import KEY

_LANGUAGE_INDEPENDENT_FIELDS = ["latitude", "longitude", "population"]


def build_multilingual_cities(
    records: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return one row per city with all its names and the first known values in language order."""
    position = col("position")
    point = struct("latitude", "longitude")
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    has_point = has_coordinates & (is_known("latitude") | is_known("longitude"))
    entry = struct("language", col("city_name").alias("name"))
    ranked_name = when(is_known("city_name"), struct(position, entry.alias("entry")))
    cities = (
        records.withColumn(
            "position", array_position(text_array(languages), col("language"))
        )
        .filter(position > 0)
        .groupBy("city_id")
        .agg(
            count("*").alias("language_count"),
            sort_array(collect_list(ranked_name))["entry"].alias("names"),
            min_by(point, when(has_point, position)).alias("point"),
            min_by("population", when(is_known("population"), position)).alias(
                "population"
            ),
        )
    )
    distinct_names = (
        size(array_distinct("names.name")).cast("bigint").alias("distinct_names")
    )
    return cities.select(
        "city_id", "language_count", "names", distinct_names, "point.*", "population"
    )


def find_language_conflicts(records: DataFrame) -> DataFrame:
    """Find each city's conflicting coordinates and populations, and the non-majority languages."""
    values = (
        known(field).cast("double").alias(field)
        for field in _LANGUAGE_INDEPENDENT_FIELDS
    )
    value_counts = (
        records.select(*KEY, *values)
        .unpivot(KEY, _LANGUAGE_INDEPENDENT_FIELDS, "field", "value")
        .filter(col("value").isNotNull())
        .repartition("city_id")
        .groupBy("city_id", "field", "value")
        .agg(count("*").alias("votes"), collect_list("language").alias("languages"))
    )
    majority = F.max(struct("votes", "value", "languages"))
    conflicting = array_except(
        flatten(collect_list("languages")), majority["languages"]
    )
    return (
        value_counts.groupBy("city_id", "field")
        .agg(
            F.sum("votes").alias("language_count"),
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            majority["value"].alias("majority_value"),
            array_join(sort_array(conflicting), ",").alias("dissenting"),
        )
        .filter(col("value_count") > 1)
    )


def compute_population_rollup(records: DataFrame) -> DataFrame:
    """Roll up city counts and populations by region, country and language.

    Unknown labels form their own group. A 64-bit overflow yields null instead of failing the job.
    """
    level = (
        when(grouping("admin_region") == 0, "region")
        .when(grouping("country") == 0, "country")
        .otherwise("language")
    )
    hierarchy = ["language", "country", "admin_region"]
    population = positive_or_null(col("population"))
    metrics = {
        "cities": count("*"),
        "with_population": count(population),
        "total_population": try_sum(population),
        "max_population": F.max(population),
    }
    return (
        records.withColumns({field: null_if_empty(field) for field in hierarchy[1:]})
        .groupingSets([hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy)
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .select("language", "level", "country", "admin_region", *metrics)
    )


def get_largest_cities(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest cities per language and country, with their population share."""
    group_key = ["language", "country"]
    populated = records.filter(is_known("country") & (col("population") > 0))
    totals = populated.groupBy(*group_key).agg(
        F.sum(col("population").cast("decimal(20,0)")).cast("double").alias("total")
    )
    ranked = top_per_group(
        populated, group_key, [desc("population"), asc("city_id")], top_n
    )
    share = col("population") / col("total")
    return ranked.join(totals, group_key).select(
        *group_key, "place", "city_id", "city_name", "population", share.alias("share")
    )


def build_display_names(records: DataFrame) -> DataFrame:
    """Build display names, disambiguating duplicate names by country, then region, then id."""
    name_key = ["language", "city_name"]
    named_cities = records.filter(is_known("city_name"))
    name_counts = named_cities.groupBy(*name_key).agg(count("*").alias("namesakes"))
    qualifiers = posexplode(array("country", "admin_region")).alias(
        "priority", "qualifier"
    )
    unique_qualifiers = (
        named_cities.select(*name_key, "city_id", qualifiers)
        .filter(col("qualifier") != "")
        .groupBy(*name_key, "priority", "qualifier")
        .agg(count("*").alias("holders"), F.min("city_id").alias("city_id"))
        .filter(col("holders") == 1)
        .groupBy(*KEY)
        .agg(min_by("qualifier", "priority").alias("qualifier"))
    )
    display_name = (
        when(col("namesakes") == 1, col("city_name"))
        .when(col("qualifier").isNotNull(), concat_ws(", ", "city_name", "qualifier"))
        .otherwise(concat("city_name", lit(" ("), "city_id", lit(")")))
    )
    return (
        join_skewed(named_cities, name_counts, name_key)
        .join(unique_qualifiers, KEY, "left")
        .select(*KEY, "city_name", "namesakes", display_name.alias("display_name"))
    )


def build_prefix_index(
    records: DataFrame, max_length: int = 3, top_n: int = 5
) -> DataFrame:
    """Build an autocomplete index of the `top_n` largest cities per language and name prefix."""
    prefix_key = ["language", "prefix"]
    prefix = explode(_generate_prefixes(col("form"), max_length)).alias("prefix")
    entries = records.withColumn("form", search_form("city_name")).select(
        *KEY, "city_name", "population", prefix
    )
    match_counts = entries.groupBy(*prefix_key).agg(count("*").alias("matches"))
    sort_order = [desc_nulls_last("population"), asc("city_id")]
    return (
        top_per_group(entries, prefix_key, sort_order, top_n)
        .join(match_counts, prefix_key)
        .select(*prefix_key, "place", "city_id", "city_name", "matches")
    )


def _generate_prefixes(text: Column, max_length: int) -> Column:
    prefixes = array(
        *(substring(text, 1, length) for length in range(1, max_length + 1))
    )
    return when(text.isNotNull(), array_distinct(prefixes))
