"""Test that streaming jobs produce the same table regardless of batching, order or duplicates."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from placebook.plans import streams, streams_sql
from placebook.plans.inputs import read_latest_snapshots, create_scratch_store
from placebook.sources.tables import Tables, stream_table
from placebook.store import SnapshotStore
from placebook.streaming.answers import LiveGazetteer, UnansweredLookups
from placebook.streaming.fetches import (
    CityChanges,
    FetchArchive,
    HourlyCoverage,
    NewCities,
)
from placebook.streaming.keyed_table import KeyedTable
from placebook.streaming.refresh import start_refresh
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    record,
    records,
    collect_rows,
    read_stored_rows,
    table,
    collect_unique_tuples,
)


class StreamInputDirectory:
    """Input directory for a file stream. The job is restarted after each file is written."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._folder = folder / "inbox"
        self._name = name
        self._folder.mkdir()

    def deliver(self, rows, start_query):
        if isinstance(rows, list):
            rows = table(self._spark, self._name, rows).toArrow()
        pq.write_table(
            rows, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )
        self.catch_up(start_query)

    def catch_up(self, start_query):
        start_query(
            stream_table(self._spark, str(self._folder), self._name)
        ).awaitTermination()

    def deliver_shuffled(self, data_dir, start_query):
        """Stream a whole table in three randomly ordered batches, with 20% of rows duplicated."""
        rows = pq.read_table(f"{data_dir}/{self._name}.parquet")
        rng = random.Random(9)
        row_indices = [*range(len(rows)), *rng.sample(range(len(rows)), len(rows) // 5)]
        rng.shuffle(row_indices)
        for batch_index in range(3):
            self.deliver(rows.take(row_indices[batch_index::3]), start_query)


def make_fetch_record(run_id, city_id="Q1", language="en", **values):
    return record(city_id, language, **values) | {"run_id": run_id}


def test_single_batch_gazetteer_matches_brute_force(spark, tables_dir):
    expected = brute_force.gazetteer_from_responses(
        read_stored_rows(tables_dir, "responses")
    )
    assert_same_rows(
        collect_rows(streams.stream_gazetteer_from_responses(spark, tables_dir)),
        expected,
    )


def test_single_batch_failed_lookups_match_brute_force(spark, tables_dir):
    expected = brute_force.unanswered_lookups(read_stored_rows(tables_dir, "responses"))
    assert_same_rows(
        collect_rows(streams.stream_failed_lookups(spark, tables_dir)), expected
    )


@pytest.mark.parametrize(
    ("job_class", "expect"),
    [
        (LiveGazetteer, brute_force.gazetteer_from_responses),
        (UnansweredLookups, brute_force.unanswered_lookups),
    ],
)
def test_response_jobs_match_brute_force_on_shuffled_input(
    spark, data_dir, tmp_path, job_class, expect
):
    job = job_class(spark, str(tmp_path))
    StreamInputDirectory(spark, tmp_path, "responses").deliver_shuffled(
        data_dir, job.start
    )
    assert_same_rows(
        collect_rows(job.read()), expect(read_stored_rows(data_dir, "responses"))
    )


@pytest.mark.parametrize("job_class", [FetchArchive, HourlyCoverage, CityChanges])
def test_fetch_jobs_match_sql_on_shuffled_input(spark, data_dir, tmp_path, job_class):
    sql_by_job = {
        FetchArchive: streams_sql.FETCH_ARCHIVE,
        HourlyCoverage: streams_sql.HOURLY_COVERAGE,
        CityChanges: streams_sql.CITY_CHANGES,
    }
    job = job_class(spark, str(tmp_path))
    StreamInputDirectory(spark, tmp_path, "fetched_cities").deliver_shuffled(
        data_dir, job.start
    )
    assert_matches_sql(job.read(), sql_by_job[job_class], data_dir)


def test_new_cities_match_sql_on_shuffled_input(spark, data_dir, tmp_path):
    job = NewCities(
        spark, str(tmp_path), read_latest_snapshots(Tables(spark, data_dir))
    )
    StreamInputDirectory(spark, tmp_path, "fetched_cities").deliver_shuffled(
        data_dir, job.start
    )
    assert_matches_sql(job.read(), streams_sql.NEW_CITIES, data_dir)


def test_refresh_matches_sql_on_shuffled_input(spark, data_dir, tmp_path):
    store = create_scratch_store(Tables(spark, data_dir))
    StreamInputDirectory(spark, tmp_path, "fetched_cities").deliver_shuffled(
        data_dir,
        lambda stream_df: start_refresh(stream_df, store, str(tmp_path / "checkpoint")),
    )
    assert_matches_sql(store.latest(), streams_sql.UPSERTED_RECORDS, data_dir)


def test_refresh_skips_replayed_batch_and_keeps_newer_values_over_late_records(
    spark, tmp_path
):
    class FailAfterCommitStore(SnapshotStore):
        def commit(self, *args):
            super().commit(*args)
            raise RuntimeError("stopped before the batch was checkpointed")

    store_dir = str(tmp_path / "store")
    checkpoint_dir = str(tmp_path / "checkpoint")
    store = SnapshotStore(spark, store_dir)
    stream_input = StreamInputDirectory(spark, tmp_path, "fetched_cities")
    store.publish(records(spark, record("Q0", country=""), record("Q0", "de")), "start")

    def start_query(stream_df, target_store=store):
        return start_refresh(stream_df, target_store, checkpoint_dir)

    with pytest.raises(StreamingQueryException, match="stopped before"):
        newer_records = [
            make_fetch_record(8, population=80),
            make_fetch_record(8, "Q0"),
        ]
        stream_input.deliver(
            newer_records,
            lambda stream_df: start_query(
                stream_df, FailAfterCommitStore(spark, store_dir)
            ),
        )
    stream_input.catch_up(start_query)
    assert collect_unique_tuples(store.log(), "language", "version") == {
        ("de", 1),
        ("en", 1),
        ("en", 2),
    }

    stream_input.deliver(
        [make_fetch_record(7, population=70, country="", admin_region="Late")],
        start_query,
    )
    columns = "language", "tag", "city_id", "country", "admin_region", "population"
    assert collect_unique_tuples(store.tagged(), *columns) == {
        ("de", "latest", "Q0", None, None, None),
        ("en", "latest", "Q0", "", None, None),
        ("en", "latest", "Q1", "", "Late", 80),
        ("en", "previous", "Q0", "", None, None),
        ("en", "previous", "Q1", None, None, 80),
    }


def test_refresh_does_not_republish_duplicates_or_rolled_back_values(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    stream_input = StreamInputDirectory(spark, tmp_path, "fetched_cities")
    store.publish(records(spark, record("Q1", population=1)), "start")

    def start_query(stream_df):
        return start_refresh(stream_df, store, str(tmp_path / "checkpoint"))

    for _ in range(2):
        stream_input.deliver([make_fetch_record(8, population=999)], start_query)
        assert collect_unique_tuples(store.log(), "version") == {(1,), (2,)}
        assert collect_unique_tuples(store.tagged(), "tag", "population") == {
            ("latest", 999),
            ("previous", 1),
        }

    store.roll_back(2)
    stream_input.deliver([make_fetch_record(9, country="New")], start_query)
    assert collect_unique_tuples(store.latest(), "population", "country") == {
        (1, "New")
    }
    stream_input.deliver([make_fetch_record(10, population=999)], start_query)
    assert collect_unique_tuples(store.latest(), "population", "country") == {
        (999, "New")
    }


def test_refresh_keeps_one_state_row_per_city_and_rewrites_only_changed_bucket(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path / "store"), shard_records=5)
    stream_input = StreamInputDirectory(spark, tmp_path, "fetched_cities")
    queries = []
    store.publish(records(spark, record("Q0", country="")), "start")

    def start_query(stream_df):
        queries.append(start_refresh(stream_df, store, str(tmp_path / "checkpoint")))
        return queries[-1]

    weekly_records = [
        make_fetch_record(run_id, f"Q{n}", population=run_id)
        for run_id in (2, 4, 6)
        for n in range(100)
    ]
    stream_input.deliver(weekly_records, start_query)
    stream_input.deliver(
        [*weekly_records, make_fetch_record(5, population=5)], start_query
    )
    assert collect_unique_tuples(store.log(), "version") == {(1,), (2,)}

    files_before = set(store.latest().inputFiles())
    stream_input.deliver([make_fetch_record(1, "Q0", admin_region="Late")], start_query)
    assert (
        len(files_before) == 4
        and len(set(store.latest().inputFiles()) - files_before) == 1
    )
    changed_df = store.latest().filter("city_id = 'Q0'")
    assert collect_unique_tuples(
        changed_df, "country", "admin_region", "population"
    ) == {("", "Late", 6)}
    assert [
        state.numRowsTotal for state in queries[-1].lastProgress.stateOperators
    ] == [100]


def test_new_cities_job_excludes_published_cities_from_state(spark, tmp_path):
    job = NewCities(
        spark, str(tmp_path), records(spark, record("Q1"), record("Q2", "de"))
    )
    fetched_df = table(
        spark, "fetched_cities", [make_fetch_record(1, f"Q{n}") for n in (1, 2, 3)]
    )
    fetched_df.write.parquet(str(tmp_path / "inbox"))
    query = job.start(stream_table(spark, str(tmp_path / "inbox"), "fetched_cities"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_record_updates_change_feed(spark, tmp_path):
    job = CityChanges(spark, str(tmp_path))
    stream_input = StreamInputDirectory(spark, tmp_path, "fetched_cities")
    on_time_records = [
        make_fetch_record(1, population=10),
        make_fetch_record(3, population=0),
        make_fetch_record(4, population=20),
    ]
    stream_input.deliver(on_time_records, job.start)
    assert collect_unique_tuples(job.read()) == {
        ("en", "Q1", "population", 4, "20", 1, "10")
    }
    stream_input.deliver([make_fetch_record(2, population=20)], job.start)
    assert collect_unique_tuples(job.read()) == {
        ("en", "Q1", "population", 2, "20", 1, "10")
    }


def test_starting_job_leaves_session_config_unchanged(spark, tmp_path):
    conf_before = spark.conf.getAll
    job = FetchArchive(spark, str(tmp_path))
    StreamInputDirectory(spark, tmp_path, "fetched_cities").catch_up(job.start)
    assert spark.conf.getAll == conf_before
    assert job.read().isEmpty()


def test_keyed_table_upserts_idempotently_and_compacts_changes(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], fold_every=2
    )
    batches = [{"a": 1, "b": 1}, {"a": 2}, {"b": None, "c": 3}, {"c": 4}, {}, {"b": 5}]
    expected = {}
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            changes_df = table(spark, "key string, value int", changes.items())
            keyed_table.upsert(changes_df, batch_id, delete_if=col("value").isNull())
        expected |= changes
        assert collect_unique_tuples(keyed_table.read()) == {
            item for item in expected.items() if item[1]
        }
    assert not any("batch=0" in path for path in keyed_table.read().inputFiles())
