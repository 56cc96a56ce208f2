"""Tests for query plan properties that determine scalability on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, when

from placebook.algorithms.components import connected_components
from placebook.algorithms.skew import join_skewed, top_per_group
from placebook.algorithms.traversal import loop_members
from placebook.errors import PlacebookError
from placebook.operators import facts
from placebook.plans import extraction, quality, results, snapshots, steps
from placebook.scratch import materialize, temporary_table
from placebook.session import CHECKPOINT_SETTING, get_shared_dir
from placebook.sinks.tables import read_triples, write_gazetteer, write_triples
from placebook.summaries import MAX_SUMMARY_ROWS, collect_summary
from tests.helpers import (
    city,
    get_executed_plan,
    record,
    records,
    settings,
    table,
    written_plans,
)

# Lower the thresholds so that a few megabytes of data is not broadcast and triggers skew splitting.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8)
    return df.select(key.alias("key"), md5(F.bin("id")).alias("load"))


def test_skew_join_splits_hot_key_between_two_aggregations(spark, hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    joined_df = (
        join_skewed(hot_rows, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("load"), F.sum("count"))
    )
    with settings(spark, SMALL_CLUSTER_SETTINGS):
        assert max(row[2] for row in joined_df.collect()) == 20_000**2
    assert "skew=true" in get_executed_plan(joined_df)


def test_top_per_group_applies_limit_before_shuffle(hot_rows):
    plan = get_executed_plan(top_per_group(hot_rows, ["key"], [desc("load")], 100))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_skewed_language_partition_is_written_by_multiple_tasks(spark, tmp_path):
    cities = [record(f"Q{n}", "en" if n % 2 else f"l{n % 10}") for n in range(2000)]
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        write_gazetteer(records(spark, *cities), str(tmp_path / "table"))
    assert len(list(tmp_path.glob("table/language=en/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("table/*/*.parquet"))) <= 8 + 6


def test_cities_are_exploded_by_language_after_last_shuffle(spark, data_dir):
    plan = get_executed_plan(extraction.build_gazetteer(spark, data_dir))
    assert "Exchange" not in plan.partition("Generate")[0]
    assert "Python" not in plan


@pytest.mark.parametrize("job", [extraction.build_gazetteer_from_dump])
def test_writers_shuffle_cities_before_exploding_into_records(spark, data_dir, job):
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    with settings(spark, small_partition_conf), written_plans(spark) as plans:
        job(spark, data_dir)
    after_explode, _, before_explode = plans[-1].partition("Generate")
    assert "Sort" in after_explode and "Exchange" not in after_explode
    assert re.search(r"Exchange rangepartitioning\(share[^,]*, city_id", before_explode)
    (label_map_plan,) = (
        plan for plan in plans if "partial_bool_or" in plan or "(role#" in plan
    )
    assert "Join" in label_map_plan.partition("partial_max(trim(")[2]


def test_languages_without_new_records_are_filtered_at_scan(spark, data_dir):
    assert "Exchange" not in get_executed_plan(
        steps.skip_empty_language(spark, data_dir)
    )


def test_response_status_filter_is_pushed_down(spark, data_dir):
    plan = get_executed_plan(results.result_csv_scan(spark, data_dir))
    assert "GreaterThanOrEqual(status,200)" in plan


@pytest.mark.parametrize(
    "query", [quality.stale_cities, quality.unlabelled_link_targets]
)
def test_facts_are_filtered_to_required_entities_before_aggregation(
    spark, data_dir, query
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(query(spark, data_dir))
    assert "LeftSemi" in plan.partition("partial_collect_set")[2]
    scans = [line for line in plan.splitlines() if "triples.parquet" in line]
    pruned_scan_pattern = r"(In|EqualTo)\(predicate|ReadSchema: struct<subject:string>"
    assert scans and all(re.search(pruned_scan_pattern, scan) for scan in scans)


def test_gazetteer_from_saved_results_needs_one_shuffle_and_no_join(spark, data_dir):
    plan = get_executed_plan(results.build_gazetteer_from_results(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_snapshot_version_filter_is_pushed_down(spark, data_dir):
    plan = get_executed_plan(snapshots.snapshot_read_tag(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(version", plan)
    assert "Exchange" not in plan


def test_stored_graph_partitions_are_pruned_by_predicate(spark, tmp_path):
    path = str(tmp_path / "triples")
    write_triples(table(spark, "triples", city("Q1", en="A")), path)
    # Deliberately corrupt file: the query succeeds only if the label partition is pruned.
    (tmp_path / "triples/predicate=label/unreadable.parquet").write_text("not Parquet")
    assert facts.cities(read_triples(spark, path), facts.LOCATION).count() == 1


def test_intermediate_tables_are_written_to_shared_dir(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    persisted_paths = get_input_paths(materialize(spark.range(3)))
    with temporary_table(spark.range(3)) as temp_df:
        temp_paths = get_input_paths(temp_df)
    assert all(
        path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        for path in persisted_paths + temp_paths
    )
    assert all(path.exists() for path in persisted_paths) and not any(
        path.exists() for path in temp_paths
    )


@pytest.mark.parametrize("search", [connected_components, loop_members])
def test_iterative_job_cleans_up_intermediate_tables(spark, search):
    cycle_df = spark.range(20).selectExpr("id AS source", "(id + 1) % 20 AS target")
    shared_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_markers = set(shared_dir.rglob("_SUCCESS"))
    assert search(cycle_df).count() == 20
    assert len(set(shared_dir.rglob("_SUCCESS")) - existing_markers) == 1


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PlacebookError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_summary_over_row_limit_raises_instead_of_truncating(spark):
    with pytest.raises(PlacebookError):
        collect_summary(spark.range(MAX_SUMMARY_ROWS + 1))
