"""Queries that use sketches to approximate expensive aggregations."""

from pyspark.sql import DataFrame, SparkSession

from placebook.operators import profile
from placebook.sources.tables import Tables


def approx_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fact counts and approximate subject and value cardinality per predicate."""
    return profile.profile_graph(Tables(spark, data_dir).read("triples"))


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate city population quantiles for each country."""
    return profile.estimate_population_quantiles(
        Tables(spark, data_dir).read("triples")
    )


def approx_heavy_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently referenced classes, countries and regions (heavy hitters)."""
    return profile.find_frequent_link_targets(Tables(spark, data_dir).read("triples"))


def approx_language_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the intersection and union sizes of labelled cities for each language pair."""
    tables = Tables(spark, data_dir)
    return profile.estimate_language_overlap(tables.read("triples"), tables.languages())
