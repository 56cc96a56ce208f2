"""Queries for spatial proximity and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession

from placebook.operators import places
from placebook.sources.tables import Tables


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest city within 50 km of each non-city entity with coordinates."""
    return places.find_nearest_cities(Tables(spark, data_dir).read("triples"))


def duplicate_city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate cities that share an English name and are within 5 km."""
    return places.find_duplicate_clusters(Tables(spark, data_dir).read("triples"))


def urban_agglomerations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cities within 5 km and sum each component's population."""
    return places.find_agglomerations(Tables(spark, data_dir).read("triples"))


def similar_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match city names within each country to find likely misspellings or duplicates."""
    return places.find_similar_names(Tables(spark, data_dir).read("triples"))
