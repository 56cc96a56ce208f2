"""Queries that read, publish and maintain versioned snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placebook.algorithms.skew import join_skewed
from placebook.jobs.refresh import publish_runs
from placebook.operators import snapshots
from placebook.plans.inputs import create_scratch_store, read_snapshot_tables
from placebook.schemas import FIELDS
from placebook.scratch import new_scratch_path
from placebook.sources.tables import Tables
from placebook.store import SnapshotStore


def snapshot_read_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest and previous snapshots for each language."""
    return snapshots.get_tagged_records(*read_snapshot_tables(Tables(spark, data_dir)))


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fetch runs to an empty store and return the last two snapshots per language."""
    store = SnapshotStore(spark, new_scratch_path(spark, "store"))
    publish_runs(store, Tables(spark, data_dir).read("fetched_cities"))
    published_df = join_skewed(store.tagged(), store.log(), snapshots.SNAPSHOT_KEY)
    return published_df.select(
        "tag", col("run_key").cast("bigint").alias("run_id"), *FIELDS
    )


def snapshot_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the last publish in a copy of the store and read the resulting latest snapshots."""
    store = create_scratch_store(Tables(spark, data_dir))
    latest_version = store.log().agg(F.max("version")).first()[0]
    rolled_back_languages = (
        store.roll_back(latest_version) if latest_version is not None else []
    )
    return store.tagged([snapshots.LATEST]).select(
        col("version").alias("source_version"),
        col("language").isin(rolled_back_languages).alias("rolled_back"),
        *FIELDS,
    )


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain only the last two snapshots per language and report each version's status."""
    tables = Tables(spark, data_dir)
    compacted_store = create_scratch_store(tables).compact_into(
        new_scratch_path(spark, "store")
    )
    return snapshots.build_retention_report(
        *read_snapshot_tables(tables), compacted_store.stored()
    )


def snapshot_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set between each language's previous and latest snapshots."""
    return snapshots.diff_latest_snapshots(
        *read_snapshot_tables(Tables(spark, data_dir))
    )


def city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of published cities, with version and time validity ranges."""
    return snapshots.build_record_history(
        *read_snapshot_tables(Tables(spark, data_dir))
    )


def published_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored version's files, totals and per-language publish status."""
    return snapshots.summarize_versions(*read_snapshot_tables(Tables(spark, data_dir)))
