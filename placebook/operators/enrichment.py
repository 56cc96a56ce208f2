"""Enrich existing city records, keyed by language and ID, with values from the graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    explode,
    lit,
    struct,
    when,
)

from placebook import vocabulary as terms
from placebook.algorithms.skew import join_skewed
from placebook.functions.numbers import parse_population
from placebook.functions.text import non_blank, text_array
from placebook.functions.values import is_known
from placebook.operators import facts
from placebook.schemas import FIELDS, KEY, LOOKUP_FIELDS
from placebook.scratch import materialize
from placebook.summaries import collect_languages


def backfill(
    records: DataFrame, triples: DataFrame, fields: Sequence[str] = tuple(LOOKUP_FIELDS)
) -> DataFrame:
    """Fill missing values of `fields` from the graph, and count them in `filled_fields`.

    Known values are never overwritten. Missing values with no match in the graph are unchanged.
    """
    joined = records
    if "population" in fields:
        joined = joined.join(_get_populations(triples), "city_id", "left")
    if linked_fields := [field for field in fields if field in terms.LINKED_FIELDS]:
        joined = joined.join(
            _get_linked_labels(records, triples, linked_fields), KEY, "left"
        )

    fill_conditions = {
        field: ~is_known(field) & col(f"found_{field}").isNotNull() for field in fields
    }
    filled_cols = {
        field: when(should_fill, col(f"found_{field}")).otherwise(col(field))
        for field, should_fill in fill_conditions.items()
    }
    filled_count = sum(
        (should_fill.cast("int") for should_fill in fill_conditions.values()), lit(0)
    )
    return joined.withColumns({**filled_cols, "filled_fields": filled_count}).select(
        *FIELDS, "filled_fields"
    )


def get_country_codes(triples: DataFrame) -> DataFrame:
    """Return each city's country and country code, taking the maximum code if there are several."""
    country_codes = (
        facts.stated(triples, terms.COUNTRY_CODE)
        .groupBy(col("subject").alias("country_id"))
        .agg(F.max(non_blank("object")).alias("country_code"))
    )
    cities = facts.get_city_ids(triples)
    country_links = facts.links(triples, terms.COUNTRY).toDF("city_id", "country_id")
    candidates = join_skewed(country_links, cities, ["city_id"], "left_semi")
    best_matches = (
        join_skewed(candidates, country_codes, ["country_id"], "left")
        .groupBy("city_id")
        .agg(F.max(struct("country_code", "country_id")).alias("best"))
    )
    cities_with_codes = cities.join(best_matches, "city_id", "left")
    return cities_with_codes.select("city_id", "best.country_id", "best.country_code")


def _get_populations(triples: DataFrame) -> DataFrame:
    return (
        facts.stated(triples, terms.POPULATION)
        .groupBy(col("subject").alias("city_id"))
        .agg(F.max(parse_population("object")).alias("found_population"))
        .filter(col("found_population") != 0)
    )


def _get_linked_labels(
    records: DataFrame, triples: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Look up labels for missing fields, preferring the record's language, then the maximum."""
    predicates = {field: terms.LINKED_FIELDS[field] for field in fields}
    missing_predicates = array(
        *(when(~is_known(field), predicate) for field, predicate in predicates.items())
    )
    missing_fields = records.select(
        *KEY, explode(array_compact(missing_predicates)).alias("predicate")
    )
    link_triples = facts.stated(triples, *predicates.values()).select(
        "subject", "predicate", "object"
    )
    links = link_triples.toDF("city_id", "predicate", "entity_id").distinct()
    tags = array_union(array("language"), text_array([terms.FALLBACK_LANGUAGE]))
    lookup_keys = join_skewed(
        links, missing_fields, ["city_id", "predicate"]
    ).withColumn("lang", explode(tags))
    # If the materialized target set is small, Spark pushes this join down and skips other labels.
    target_ids = materialize(
        link_triples.select(col("object").alias("entity_id")).distinct()
    )
    names = facts.names(triples, facts.with_fallback(collect_languages(records)))
    names = names.join(target_ids, "entity_id", "left_semi")

    sort_key = struct((col("lang") == col("language")).alias("is_own"), "name")
    return (
        join_skewed(lookup_keys, names, ["entity_id", "lang"])
        .groupBy(*KEY)
        .agg(
            *(
                F.max(when(col("predicate") == predicate, sort_key))["name"].alias(
                    f"found_{field}"
                )
                for field, predicate in predicates.items()
            )
        )
    )
