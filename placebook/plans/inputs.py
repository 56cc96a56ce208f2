"""Shared input helpers and constants for the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from placebook.operators.fetches import get_distinct_run_records
from placebook.operators.snapshots import get_latest_records
from placebook.scratch import new_scratch_path
from placebook.sources.tables import Tables
from placebook.store import SnapshotStore

# Queries that write documents use a fixed timestamp so that their results are comparable.
RUN_START = datetime(2025, 3, 16, 2, tzinfo=UTC)

# Name of the source graph for the input tables.
SOURCE = "graph.example"


def read_snapshot_tables(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Read the versioned snapshot records and their publish log."""
    return tables.read("snapshot_cities"), tables.read("publish_log")


def read_latest_snapshots(tables: Tables) -> DataFrame:
    return get_latest_records(*read_snapshot_tables(tables))


def read_latest_fetch(tables: Tables) -> DataFrame:
    return get_distinct_run_records(tables.read("fetched_cities"))


def create_scratch_store(tables: Tables) -> SnapshotStore:
    """Create a scratch store as a shallow copy. The source snapshot tables are never modified."""
    log_df = tables.read("publish_log")
    root = new_scratch_path(log_df.sparkSession, "store")
    return SnapshotStore.shallow_copy(tables.path("snapshot_cities"), log_df, root)
