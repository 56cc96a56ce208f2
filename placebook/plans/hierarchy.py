"""Queries that traverse class hierarchies, region hierarchies and id redirects."""

from pyspark.sql import DataFrame, SparkSession

from placebook.operators import hierarchy
from placebook.plans.inputs import read_latest_snapshots
from placebook.sources.tables import Tables


def cities_with_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city instances, including instances of subclasses that the direct filter misses."""
    return hierarchy.find_cities_with_subclasses(
        Tables(spark, data_dir).read("triples")
    )


def admin_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestor regions of each city."""
    return hierarchy.find_city_ancestors(Tables(spark, data_dir).read("triples"))


def infer_country_from_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city's missing country from the nearest ancestor region that has one."""
    return hierarchy.infer_countries_from_regions(
        Tables(spark, data_dir).read("triples")
    )


def region_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city counts and populations for each region, at every level of the hierarchy."""
    return hierarchy.compute_region_totals(Tables(spark, data_dir).read("triples"))


def admin_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles in the region hierarchy so that they can be fixed."""
    return hierarchy.find_region_cycles(Tables(spark, data_dir).read("triples"))


def resolve_merged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map published ids that have been merged in the graph to their canonical ids."""
    tables = Tables(spark, data_dir)
    return hierarchy.resolve_id_redirects(
        read_latest_snapshots(tables), tables.read("triples")
    )
