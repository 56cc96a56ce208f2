"""Queries on the triples table shared by the graph operators.

Facts may be missing, duplicated or multi-valued, and triples are unordered. A subject's value is
therefore always selected by aggregation, which also reduces hot keys before the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from placebook import vocabulary as terms
from placebook.algorithms.skew import join_skewed
from placebook.functions.geo import parse_point
from placebook.functions.numbers import parse_population
from placebook.functions.text import strip


@dataclass(frozen=True)
class Attribute:
    """A per-subject value: the objects of `predicate`, parsed and then aggregated with `choose`."""

    name: str
    predicate: str
    choose: Callable[[Column], Column]
    parse: Callable[[str], Column] = col

    def aggregate(self) -> Column:
        value = when(col("predicate") == self.predicate, self.parse("object"))
        return self.choose(value).alias(self.name)


LOCATION = Attribute("location", terms.COORDINATE, F.max, parse_point)
POPULATION = Attribute("population", terms.POPULATION, F.max, parse_population)
FIRST_COUNTRY = Attribute("country_id", terms.COUNTRY, F.min)


def is_city_fact(city_class: str = terms.CITY_CLASS) -> Column:
    """Check whether a triple declares its subject a direct instance of the city class."""
    return (col("predicate") == terms.INSTANCE_OF) & col("object").eqNullSafe(
        city_class
    )


def stated(triples: DataFrame, *predicates: str) -> DataFrame:
    """Filter to triples with one of the given predicates and a non-null object."""
    return triples.filter(
        col("predicate").isin(*predicates) & col("object").isNotNull()
    )


def links(triples: DataFrame, predicate: str) -> DataFrame:
    """Return the distinct (`source`, `target`) edges for a predicate."""
    edges = stated(triples, predicate).select("subject", "object")
    return edges.toDF("source", "target").distinct()


def get_city_ids(triples: DataFrame) -> DataFrame:
    """Return the `city_id` of every direct instance of the city class."""
    return (
        triples.filter(is_city_fact())
        .select(col("subject").alias("city_id"))
        .distinct()
    )


def extract_entities(
    triples: DataFrame, *attributes: Attribute, city_class: str = terms.CITY_CLASS
) -> DataFrame:
    """Return `entity_id`, `is_city` and `attributes` for cities and subjects with any attribute."""
    predicates = sorted({attribute.predicate for attribute in attributes})
    return (
        triples.filter(is_city_fact(city_class) | col("predicate").isin(predicates))
        .groupBy(col("subject").alias("entity_id"))
        .agg(
            bool_or(is_city_fact(city_class)).alias("is_city"),
            *(attribute.aggregate() for attribute in attributes),
        )
    )


def cities(
    triples: DataFrame, *attributes: Attribute, city_class: str = terms.CITY_CLASS
) -> DataFrame:
    """Return `city_id` and `attributes` for every city, using one scan and one shuffle."""
    entities = extract_entities(triples, *attributes, city_class=city_class)
    return (
        entities.filter("is_city")
        .drop("is_city")
        .withColumnRenamed("entity_id", "city_id")
    )


def get_city_links(triples: DataFrame, *predicates: str) -> DataFrame:
    """Return the distinct outgoing edges of cities as `city_id`, `predicate` and `target_id`."""
    edges = stated(triples, *predicates).select(
        col("subject").alias("city_id"), "predicate", col("object").alias("target_id")
    )
    return of_cities(edges.distinct(), triples)


def of_cities(rows: DataFrame, triples: DataFrame) -> DataFrame:
    """Filter to rows whose `city_id` is a direct instance of the city class."""
    return join_skewed(rows, get_city_ids(triples), ["city_id"], "left_semi")


def with_fallback(
    languages: Sequence[str], fallback: str = terms.FALLBACK_LANGUAGE
) -> list[str]:
    """Return `languages` plus the fallback language, deduplicated with order preserved."""
    return list(dict.fromkeys([*languages, fallback]))


def filter_label_triples(triples: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Filter labels by exact language tag: `de-ch` does not match `de`, nor does `EN` match `en`."""
    return stated(triples, terms.LABEL).filter(col("lang").isin(list(tags)))


def names(
    triples: DataFrame, tags: Sequence[str], id_column: str = "entity_id"
) -> DataFrame:
    """Return the maximum trimmed, non-blank label per entity and language tag, as `name`."""
    return (
        filter_label_triples(triples, tags)
        .groupBy(col("subject").alias(id_column), "lang")
        .agg(F.max(strip("object")).alias("name"))
        .filter(col("name") != "")
    )


def get_english_names(
    triples: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Return one row per entity that has a name in the fallback language."""
    english_names = names(triples, [terms.FALLBACK_LANGUAGE], id_column)
    return english_names.select(id_column, col("name").alias(name_column))
