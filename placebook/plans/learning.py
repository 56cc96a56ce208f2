"""Queries that train a model, evaluate it on held-out cities and run inference."""

from pyspark.sql import DataFrame, SparkSession

from placebook.learning.countries import predict_countries
from placebook.learning.places import score_places
from placebook.learning.population import estimate_populations
from placebook.learning.transliteration import transliterate_names
from placebook.learning.updates import score_updates
from placebook.plans.inputs import read_latest_snapshots
from placebook.sources.tables import Tables


def predict_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country from coordinates for cities that are missing one."""
    return predict_countries(Tables(spark, data_dir).read("triples"))


def estimate_missing_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate populations missing from the graph using each city's other facts."""
    return estimate_populations(Tables(spark, data_dir).read("triples"))


def classify_untyped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each untyped entity with coordinates is a city."""
    return score_places(Tables(spark, data_dir).read("triples"))


def transliterate_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate names that currently fall back to English into each target language."""
    tables = Tables(spark, data_dir)
    return transliterate_names(tables.read("triples"), tables.languages())


def score_suspect_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the error probability of each fetched value that would overwrite an existing one."""
    tables = Tables(spark, data_dir)
    return score_updates(tables.read("fetched_cities"), read_latest_snapshots(tables))
