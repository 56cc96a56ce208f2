"""Geospatial validation, clustering and duplicate detection for cities."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_sum, when, zeroifnull

from placebook import vocabulary as terms
from placebook.algorithms.components import connected_components, add_component_stats
from placebook.algorithms.similarity import find_similar_text_pairs
from placebook.algorithms.skew import join_skewed
from placebook.algorithms.spatial import find_nearest_sites, build_proximity_edges
from placebook.functions import geo
from placebook.functions.numbers import positive_or_null
from placebook.functions.text import search_form
from placebook.operators import facts
from placebook.scratch import materialize

# A sum of unit vectors with a norm below this is effectively zero and has no defined direction.
_MIN_VECTOR_NORM = 1e-9


def filter_valid_locations(entities: DataFrame) -> DataFrame:
    """Filter to rows whose `location` is in range, and add its unit vector as `at`."""
    location = col("location")
    return entities.filter(geo.has_valid_coordinates(location)).withColumn(
        "at", geo.unit_vector(location)
    )


def find_suspicious_coordinates(triples: DataFrame, max_km: float = 3000) -> DataFrame:
    """Find cities located out of range, at (0, 0), or over `max_km` from their country's centroid.

    `swap_fixes` indicates whether swapping latitude and longitude would pass all three checks.
    """
    location = col("location")
    cities = materialize(
        facts.cities(triples, facts.LOCATION, facts.FIRST_COUNTRY).filter(
            location.isNotNull()
        )
    )
    vector_norm = geo.norm(*map(col, geo.AXES))
    direction = struct(*((col(axis) / vector_norm).alias(axis) for axis in geo.AXES))
    centroids = (
        filter_valid_locations(cities.filter(~geo.is_null_island(location)))
        .groupBy("country_id")
        .agg(*(F.sum(col("at")[axis]).alias(axis) for axis in geo.AXES))
        .select(
            "country_id",
            when(vector_norm > _MIN_VECTOR_NORM, direction).alias("centre"),
        )
    )

    def is_far_from_centroid(point: Column) -> Column:
        return geo.chord(geo.unit_vector(point), col("centre")) > geo.km_to_chord(
            max_km
        )

    problem = (
        when(~geo.has_valid_coordinates(location), "out_of_range")
        .when(geo.is_null_island(location), "origin")
        .when(is_far_from_centroid(location), "far_from_country")
    )
    swapped = geo.swap_axes(location)
    is_valid_if_swapped = (
        geo.has_valid_coordinates(swapped)
        & ~geo.is_null_island(swapped)
        & ~is_far_from_centroid(swapped)
    )
    return (
        join_skewed(cities, centroids, ["country_id"], "left")
        .withColumns(
            {
                "problem": problem,
                "swap_fixes": coalesce(is_valid_if_swapped, lit(False)),
            }
        )
        .filter(col("problem").isNotNull())
        .select("city_id", "country_id", "location.*", "problem", "swap_fixes")
    )


def find_nearest_cities(triples: DataFrame, radius_km: float = 50) -> DataFrame:
    """Match each geolocated non-city entity to the nearest city within `radius_km`, if any."""
    places = materialize(
        filter_valid_locations(facts.extract_entities(triples, facts.LOCATION)).drop(
            "location"
        )
    )
    non_cities = places.filter(~col("is_city")).select(
        col("entity_id").alias("probe"), "at"
    )
    cities = places.filter("is_city").select(col("entity_id").alias("site"), "at")
    nearest = non_cities.join(
        find_nearest_sites(non_cities, cities, radius_km), "probe", "left"
    )
    return nearest.drop("at").withColumnsRenamed(
        {"probe": "entity_id", "site": "city_id"}
    )


def find_duplicate_clusters(triples: DataFrame, radius_km: float = 5) -> DataFrame:
    """Transitively cluster cities that share an English name and are within `radius_km`."""
    located_cities = filter_valid_locations(facts.cities(triples, facts.LOCATION))
    named_cities = join_skewed(
        _get_normalized_english_names(triples), located_cities, ["city_id"]
    )
    points = named_cities.select("city_id", "name", "at").toDF("node", "layer", "at")
    edges = build_proximity_edges(materialize(points), radius_km)
    clusters = add_component_stats(connected_components(edges))
    return clusters.toDF("city_id", "cluster_id", "cluster_size")


def find_agglomerations(triples: DataFrame, radius_km: float = 5) -> DataFrame:
    """Transitively cluster cities within `radius_km`, and sum each cluster's population."""
    cities = materialize(
        filter_valid_locations(facts.cities(triples, facts.LOCATION, facts.POPULATION))
        .filter(~geo.is_null_island(col("location")))
        .select(col("city_id").alias("node"), "at", "population")
    )
    components = connected_components(build_proximity_edges(cities, radius_km))
    members = materialize(
        cities.join(components, "node", "left").select(
            "node", coalesce("group", "node").alias("group"), "population"
        )
    )
    total_population = try_sum(zeroifnull(positive_or_null(col("population"))))
    members_with_stats = add_component_stats(members, total_population)
    return members_with_stats.toDF(
        "city_id", "agglomeration_id", "cities", "total_population"
    )


def find_similar_names(
    triples: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find pairs of near-duplicate English city names within a country by trigram similarity."""
    city_countries = facts.get_city_links(triples, terms.COUNTRY)
    names = join_skewed(
        _get_normalized_english_names(triples), city_countries, ["city_id"]
    )
    pairs = find_similar_text_pairs(
        names.select("target_id", "name").toDF("group", "text"), threshold
    )
    return pairs.toDF("country_id", "name_a", "name_b", "similarity")


def _get_normalized_english_names(triples: DataFrame) -> DataFrame:
    """Return the distinct lowercased English names of each subject."""
    return (
        facts.filter_label_triples(triples, [terms.FALLBACK_LANGUAGE])
        .select(col("subject").alias("city_id"), search_form("object").alias("name"))
        .distinct()
        .filter(col("name").isNotNull())
    )
