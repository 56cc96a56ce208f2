"""Tests for concurrent runs writing to the same snapshot store."""

import json
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from placebook.files import FileSystemClient
from placebook.store import SnapshotStore
from tests.helpers import record, records, collect_unique_tuples


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def make_store_with_commit_race(spark, root, concurrent_run):
    """Return a store that calls `concurrent_run` between its first commit's log check and write."""
    store = SnapshotStore(spark, root)
    pending_runs = [concurrent_run]
    original_create = store._files.create_if_absent

    def create_after_concurrent_run(path, content):
        if "/log/" in path and pending_runs:
            pending_runs.pop()(SnapshotStore(spark, root))
        return original_create(path, content)

    store._files.create_if_absent = create_after_concurrent_run
    return store


def tags(store):
    return collect_unique_tuples(store.tagged(), "language", "tag", "city_id")


def test_create_if_absent_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    fs = FileSystemClient(spark, str(tmp_path))
    barrier = Barrier(8)

    def try_create_files(writer_id):
        created = []
        for index in range(20):
            barrier.wait(timeout=60)
            created.append(
                fs.create_if_absent(f"{tmp_path}/{index}", bytes([writer_id]) * 1000)
            )
        return created

    with ThreadPoolExecutor(8) as pool:
        outcomes = list(zip(*pool.map(try_create_files, range(8))))
    for index, created in enumerate(outcomes):
        assert sum(created) == 1
        assert (
            fs.read_bytes(f"{tmp_path}/{index}") == bytes([created.index(True)]) * 1000
        )
    assert len(list(tmp_path.iterdir())) == 20


def test_last_committed_run_is_latest_even_if_started_first(spark, root):
    store = make_store_with_commit_race(
        spark, root, lambda other: other.publish(records(spark, record("Q1")), "1")
    )
    assert store.publish(records(spark, record("Q2")), "2") == ["en"]
    assert tags(store) == {("en", "latest", "Q2"), ("en", "previous", "Q1")}


def test_merge_does_not_restore_concurrently_rolled_back_records(spark, root):
    for name in ("good", "bad"):
        SnapshotStore(spark, root).publish(records(spark, record(name)), name)
    store = make_store_with_commit_race(spark, root, lambda other: other.roll_back(2))
    store.merge(records(spark, record("new")), "new")
    assert collect_unique_tuples(store.latest(), "city_id") == {("good",), ("new",)}


def test_concurrent_duplicate_runs_publish_once(spark, root):
    updates_df = records(spark, record("Q1"))
    store = make_store_with_commit_race(
        spark, root, lambda other: other.merge(updates_df, "weekly")
    )
    assert store.merge(updates_df, "weekly") == []
    assert tags(store) == {("en", "latest", "Q1")}
