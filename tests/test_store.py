import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from placebook.errors import PlacebookError
from placebook.operators.snapshots import summarize_tags
from placebook.store import SnapshotStore
from tests.helpers import record, records, table, collect_unique_tuples

START = datetime(2025, 3, 16, 2, tzinfo=UTC)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


def run(spark, run_name, *languages):
    """Build a DataFrame with one record per language, using the run name as the city ID."""
    return records(spark, *(record(run_name, language) for language in languages))


def tags(store):
    return collect_unique_tuples(store.tagged(), "language", "tag", "city_id")


def test_publish_tracks_latest_and_previous_snapshots_per_language(spark, store):
    assert tags(store) == set()
    store.publish(run(spark, "first", "en", "de", "fr"), "1")
    pinned_df = store.latest()
    store.publish(run(spark, "second", "en", "de"), "2")
    store.publish(run(spark, "third", "en"), "3")

    assert tags(store) == {
        ("en", "latest", "third"),
        ("en", "previous", "second"),
        ("de", "latest", "second"),
        ("de", "previous", "first"),
        ("fr", "latest", "first"),
    }
    assert collect_unique_tuples(pinned_df.select("city_id").distinct()) == {("first",)}
    assert collect_unique_tuples(
        store.log().filter("version = 3"), "language", "record_count"
    ) == {("en", 1)}


def test_uncommitted_rows_are_excluded_from_reads_and_later_snapshots(spark, store):
    store.publish(run(spark, "first", "en"), "1")
    store.stage(run(spark, "leftover", "en", "de"))
    assert tags(store) == {("en", "latest", "first")}
    store.publish(run(spark, "second", "en"), "2")
    assert tags(store) == {("en", "latest", "second"), ("en", "previous", "first")}


def test_rollback_restores_previous_snapshot_and_is_idempotent(spark, store):
    store.publish(run(spark, "first", "en"), "1")
    store.publish(run(spark, "second", "en"), "2")
    store.publish(run(spark, "bad", "en", "de"), "3")

    assert store.roll_back(3) == ["en"]
    assert store.roll_back(3) == []
    assert store.publish(run(spark, "bad", "en", "de"), "3") == []
    assert tags(store) == {
        ("en", "latest", "second"),
        ("en", "previous", "first"),
        ("de", "latest", "bad"),
    }


def test_compaction_preserves_both_tags_and_leaves_source_store_unchanged(
    spark, store, tmp_path
):
    for run_name in "abc":
        store.publish(run(spark, run_name, "en"), run_name)
    store.stage(run(spark, "leftover", "en"))

    compacted_store = store.compact_into(str(tmp_path / "compact"))

    assert tags(compacted_store) == tags(store)
    assert collect_unique_tuples(compacted_store.stored(), "version") == {(2,), (3,)}
    assert collect_unique_tuples(compacted_store.log(), "version") == {(2,), (3,)}
    assert compacted_store.publish(run(spark, "c", "en"), "c") == []
    assert store.stored().count() == 4
    with pytest.raises(PlacebookError, match="not empty"):
        store.compact_into(str(tmp_path))


def test_committed_version_without_rows_is_still_tagged(spark, tmp_path):
    stored_df = table(spark, "snapshot_cities", [record("Q1") | {"version": 1}])
    log_df = table(
        spark, "publish_log", [("en", 1, START), ("en", 7, START), ("en", 7, START)]
    )
    store = SnapshotStore.from_tables(stored_df, log_df, str(tmp_path))
    assert tags(store) == {("en", "previous", "Q1")}
    tag_counts = collect_unique_tuples(
        summarize_tags(store.tagged(), store.log()), "tag", "version", "record_count"
    )
    assert tag_counts == {("latest", 7, 0), ("previous", 1, 1)}
    assert store.stage(run(spark, "next", "en")) == 8


def test_shallow_copy_leaves_source_unchanged_and_ignores_uncommitted_rows(
    spark, tmp_path
):
    source_dir = tmp_path / "table"
    rows = [
        record("old", version=1),
        record("old", "de", version=1),
        record("leftover", version=2),
    ]
    table(spark, "snapshot_cities", rows).write.parquet(str(source_dir))
    files_before = sorted(source_dir.iterdir())
    log_df = table(spark, "publish_log", [("en", 1, START), ("de", 1, START)])
    SnapshotStore.shallow_copy(str(source_dir), log_df, str(tmp_path / "copy"))

    store = SnapshotStore(spark, str(tmp_path / "copy"))
    store.publish(run(spark, "new", "en"), "2")

    expected = {
        ("en", "latest", "new"),
        ("en", "previous", "old"),
        ("de", "latest", "old"),
    }
    assert tags(store) == expected
    assert sorted(source_dir.iterdir()) == files_before
    compacted_store = store.compact_into(str(tmp_path / "compact"))
    assert tags(compacted_store) == expected
    assert all("/compact/" in path for path in compacted_store.tagged().inputFiles())


def test_missing_snapshot_partition_raises_path_not_found(spark, store, tmp_path):
    store.publish(run(spark, "first", "en", "de"), "1")
    (tmp_path / "store/cities/version=1/language=de").rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.latest()
