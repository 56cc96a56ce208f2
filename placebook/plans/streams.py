"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from placebook.plans.inputs import read_latest_snapshots, create_scratch_store
from placebook.scratch import new_scratch_path
from placebook.sources.tables import Tables
from placebook.streaming.answers import LiveGazetteer, UnansweredLookups
from placebook.streaming.fetches import (
    CityChanges,
    FetchArchive,
    HourlyCoverage,
    NewCities,
)
from placebook.streaming.live_table import LiveTable
from placebook.streaming.refresh import start_refresh


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetch stream into a copy of the store and return the latest snapshots."""
    tables = Tables(spark, data_dir)
    store = create_scratch_store(tables)
    checkpoint = new_scratch_path(spark, "checkpoint")
    start_refresh(tables.stream("fetched_cities"), store, checkpoint).awaitTermination()
    return store.latest()


def stream_gazetteer_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gazetteer incrementally from core and lookup responses arriving in any order."""
    job = LiveGazetteer(spark, new_scratch_path(spark, "gazetteer"))
    return _process_available_and_read(job, Tables(spark, data_dir).stream("responses"))


def stream_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookups that are still unanswered and need to be retried."""
    job = UnansweredLookups(spark, new_scratch_path(spark, "unanswered"))
    return _process_available_and_read(job, Tables(spark, data_dir).stream("responses"))


def stream_fetch_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an archive that contains every fetched record exactly once."""
    job = FetchArchive(spark, new_scratch_path(spark, "archive"))
    return _process_available_and_read(
        job, Tables(spark, data_dir).stream("fetched_cities")
    )


def stream_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run progress and field coverage by hour."""
    job = HourlyCoverage(spark, new_scratch_path(spark, "coverage"))
    return _process_available_and_read(
        job, Tables(spark, data_dir).stream("fetched_cities")
    )


def stream_new_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched cities that are not yet published in any language."""
    tables = Tables(spark, data_dir)
    job = NewCities(
        spark, new_scratch_path(spark, "new-cities"), read_latest_snapshots(tables)
    )
    return _process_available_and_read(job, tables.stream("fetched_cities"))


def stream_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of name, country, region and population updates between runs."""
    job = CityChanges(spark, new_scratch_path(spark, "changes"))
    return _process_available_and_read(
        job, Tables(spark, data_dir).stream("fetched_cities")
    )


def _process_available_and_read(
    job: LiveTable | FetchArchive, stream: DataFrame
) -> DataFrame:
    job.start(stream).awaitTermination()
    return job.read()
