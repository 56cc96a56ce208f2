"""Queries that build reports and serving tables from the latest snapshots."""

from pyspark.sql import DataFrame, SparkSession

from placebook.operators import reports
from placebook.plans.inputs import read_latest_snapshots
from placebook.sources.tables import Tables


def multilingual_city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city with its names in all target languages."""
    tables = Tables(spark, data_dir)
    return reports.build_multilingual_cities(
        read_latest_snapshots(tables), tables.languages()
    )


def country_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up city counts and population at the region, country and language levels."""
    return reports.compute_population_rollup(
        read_latest_snapshots(Tables(spark, data_dir))
    )


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest cities per country and language, with their population share."""
    return reports.get_largest_cities(read_latest_snapshots(Tables(spark, data_dir)))


def disambiguate_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display name for each city, disambiguating cities that share a name."""
    return reports.build_display_names(read_latest_snapshots(Tables(spark, data_dir)))


def city_name_prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete index of the five largest cities per language and name prefix."""
    return reports.build_prefix_index(read_latest_snapshots(Tables(spark, data_dir)))
