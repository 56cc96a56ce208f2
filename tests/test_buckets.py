"""Tests for file reuse across versions and bucketed merges that avoid shuffling the snapshot."""

import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException

from placebook.sinks import buckets
from placebook.store import SnapshotStore
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    record,
    records,
    collect_rows,
    settings,
    written_plans,
)

# The last two values are synthetic edge cases for partition directory names.
LANGUAGES = ["en"] * 20 + ["de", "", "a b/'é%"]
CITIES = [
    record(f"Q{n}", LANGUAGES[n % len(LANGUAGES)], population=n) for n in range(460)
]


@pytest.fixture
def store(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "the store"), shard_records=25)
    store.publish(records(spark, *CITIES), "start")
    return store


def get_input_files(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def tagged(store, tag):
    return collect_rows(store.tagged([tag]).drop("tag", "version"))


def test_single_city_merge_rewrites_one_file_and_supports_tags_and_rollback(
    spark, store
):
    before = get_input_files(store.latest())
    change = record("Q1", population=7, city_name="")
    assert len(before) == 4 + 3

    assert store.merge(records(spark, change), "change") == ["en"]

    after = get_input_files(store.latest())
    assert len(after - before) == len(before - after) == 1
    assert_same_rows(tagged(store, "latest"), brute_force.upsert(CITIES, [change]))
    assert_same_rows(
        tagged(store, "previous"), [c for c in CITIES if c["language"] == "en"]
    )
    assert store.log().where("version = 2").first().record_count == 400

    store.roll_back(2)
    updates = [
        record("Q2", country="X"),
        *(record("new", language) for language in LANGUAGES[-3:]),
    ]
    store.merge(records(spark, *updates, record("Q1", "fr")), "later")
    expected = brute_force.upsert(CITIES, [*updates, record("Q1", "fr")])
    assert_same_rows(collect_rows(store.latest()), expected)


def test_merge_does_not_shuffle_snapshot_or_read_unaffected_files(spark, store):
    city_files = (
        store.latest().selectExpr("city_id", "input_file_name() AS file").toPandas()
    )
    affected_name = Path(city_files.set_index("city_id").file["Q1"]).name
    unaffected_files = [
        path
        for path in get_input_files(store.latest(["en"]))
        if path.name != affected_name
    ]
    for path in unaffected_files:
        # Corrupt the file so that the merge fails if it tries to read it.
        path.write_bytes(b"not Parquet")

    with settings(spark, buckets._WRITE_SETTINGS), written_plans(spark) as plans:
        store.stage_merge(records(spark, record("Q1", population=7)))

    (plan,) = plans
    snapshot_side = re.search(r"Join.*?FileScan[^\n]*", plan, re.DOTALL)[0]
    assert len(unaffected_files) == 3 and "Bucketed: true" in snapshot_side
    assert "Exchange" not in snapshot_side and plan.count("Exchange") == 1


def test_language_is_rebucketed_when_shard_or_bucket_count_grows(spark, store):
    inserts = [record(f"N{n}", "de") for n in range(400)]
    store.merge(records(spark, *inserts), "grown")
    assert len(get_input_files(store.latest(["de"]))) == 4

    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        store.merge(records(spark, record("Q1", population=7)), "more buckets")
    assert len(get_input_files(store.latest(["en"]))) > 4
    updates = [record("Q2", population=9), record("N2", "de", population=9)]
    store.merge(records(spark, *updates), "both")
    changes = [*inserts, record("Q1", population=7), *updates]
    assert_same_rows(collect_rows(store.latest()), brute_force.upsert(CITIES, changes))


def test_compaction_avoids_shuffle_and_copies_shared_buckets_once(
    spark, store, tmp_path
):
    for number in (1, 2, 3):
        store.merge(
            records(spark, record(f"Q{number}", population=7)), f"change {number}"
        )

    with written_plans(spark) as plans:
        compacted = store.compact_into(str(tmp_path / "compact"))

    copy_plans = [plan for plan in plans if "city_id" in plan]
    assert copy_plans and not any("Exchange" in plan for plan in copy_plans)
    assert_same_rows(collect_rows(compacted.tagged()), collect_rows(store.tagged()))
    assert (
        len(get_input_files(compacted.stored()))
        == len(get_input_files(store.tagged()))
        == 4 + 3 + 1
    )
    assert {entry["record_count"] for entry in collect_rows(compacted.log())} == {
        400,
        20,
    }


@pytest.mark.parametrize("has_buckets", [True, False])
def test_first_merge_after_compaction_rewrites_one_file(
    spark, store, tmp_path, has_buckets
):
    if not has_buckets:
        SnapshotStore.from_tables(store.tagged(), store.log(), str(tmp_path / "plain"))
        store = SnapshotStore(spark, str(tmp_path / "plain"), shard_records=25)
    compacted = store.compact_into(str(tmp_path / "compact"))
    before = get_input_files(compacted.latest())
    change = record("Q1", population=7)

    compacted.merge(records(spark, change), "change")

    after = get_input_files(compacted.latest())
    assert len(before) == 4 + 3 and len(after - before) == len(before - after) == 1
    assert_same_rows(tagged(compacted, "latest"), brute_force.upsert(CITIES, [change]))
    compacted.roll_back(2)
    assert_same_rows(tagged(compacted, "latest"), CITIES)


def test_merge_fails_on_missing_file_instead_of_dropping_records(
    spark, store, tmp_path
):
    (data_file,) = get_input_files(store.latest(["de"]))
    data_file.rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.merge(records(spark, record("Q1", "de")), "change")
