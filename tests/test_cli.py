import gzip
import json
import re
from pathlib import Path

import pytest

from placebook.cli import main
from placebook.store import SnapshotStore
from tests.helpers import record, table, collect_unique_tuples


def run(*args):
    return main([str(arg) for arg in args])


def write_dump(path, city_id, name):
    subject = f"<http://graph.example/entity/{city_id}>"
    property_prefix = "http://graph.example/prop/direct"
    statements = [
        f"<{property_prefix}/P31> <http://graph.example/entity/Q515>",
        f'<{property_prefix}/P625> "Point(7 51)"',
        f'<http://schema.example/rdf-schema#label> "{name}"@en',
    ]
    lines = "".join(f"{subject} {statement} .\n" for statement in statements)
    path.write_bytes(gzip.compress(lines.encode()))
    return path


def read_city_names(path):
    return [city["city_name"] for city in json.loads(path.read_text("utf-8"))["cities"]]


@pytest.mark.usefixtures("spark")
def test_gazetteer_lifecycle_from_export_to_rollback(tmp_path):
    first_dump = write_dump(tmp_path / "first.nt.gz", "Q1", "Köln")
    second_dump = write_dump(tmp_path / "second.nt.gz", "Q2", "Bonn")
    export = tmp_path / "export"
    store = tmp_path / "store"
    graph = tmp_path / "graph"

    assert run("export", export, "--dump", first_dump, "--languages", "de,en") == 0
    assert run("adopt", export, store, tmp_path / "invalid") == 0
    assert run("load-dump", second_dump, graph) == 0
    assert (
        run(
            "update", store, export, "--triples", graph / "triples", "--languages", "de"
        )
        == 0
    )
    assert read_city_names(export / "de_cities.json") == ["Köln", "Bonn"]
    assert read_city_names(export / "en_cities.json") == ["Köln"]

    assert run("flatten", export, tmp_path / "flat", "--formats", "csv") == 0
    assert "Bonn" in "".join(
        path.read_text("utf-8") for path in tmp_path.glob("flat/csv/*.csv")
    )

    assert run("rollback", store, 2) == 0
    assert run("compact", store, tmp_path / "compact") == 0
    assert run("pull", tmp_path / "compact", tmp_path / "pulled") == 0
    assert read_city_names(tmp_path / "pulled/gazetteer/de/latest/de_cities.json") == [
        "Köln"
    ]

    assert (
        run(
            "pull",
            store,
            tmp_path / "chosen",
            "en",
            "de:previous",
            "--source",
            "a graph",
        )
        == 0
    )
    (pulled_file,) = (tmp_path / "chosen").rglob("*.json")
    assert json.loads(pulled_file.read_text("utf-8"))["metadata"]["source"] == "a graph"


def test_update_with_no_publish_does_not_write_to_store(spark, data_dir, tmp_path):
    result_paths = (f"{data_dir}/{name}_results.parquet" for name in ("core", "lookup"))
    options = (
        "--no-publish",
        "--languages",
        "en",
        "--started-at",
        "2025-03-16T04:00+02:00",
    )
    assert (
        run(
            "update", tmp_path / "store", tmp_path, "--results", *result_paths, *options
        )
        == 0
    )
    entry = json.loads((tmp_path / "manifest.json").read_text())["languages"]["en"]
    assert (entry["published"], entry["fetched_at"]) == (False, "2025-03-16T02:00:00Z")
    assert not (tmp_path / "store").exists()


def test_export_without_cities_exits_with_error(spark, tmp_path):
    assert run("export", tmp_path / "export", "--answers", tmp_path) == 1


def test_follow_refresh_streams_fetched_cities_into_store(spark, tmp_path):
    input_dir = str(tmp_path / "arrivals")
    store = str(tmp_path / "store")
    table(spark, "fetched_cities", [record("Q1") | {"run_id": 1}]).write.parquet(
        input_dir
    )
    assert run("follow", "refresh", input_dir, tmp_path / "job") == 1
    assert run("follow", "refresh", input_dir, tmp_path / "job", "--store", store) == 0
    assert collect_unique_tuples(SnapshotStore(spark, store).latest(), "city_id") == {
        ("Q1",)
    }


def test_runs_query_by_name(spark, data_dir, capsys):
    assert run("query", "coverage_stats", data_dir) == 0
    assert "population_pct" in capsys.readouterr().out
