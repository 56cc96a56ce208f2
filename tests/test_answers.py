"""Tests for CSV response parsing and result rows. Malformed response bodies are synthetic."""

import logging
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from placebook.jobs import build
from placebook.operators import requests, results
from placebook.plans import results as plans
from placebook.sources.answer_parts import (
    split_and_deduplicate_responses,
    read_response_files,
)
from placebook.sources.answers import parse_response_cells
from placebook.sources.chunks import CHUNK_BYTES
from placebook.sources.tables import stream_table
from placebook.streaming import runtime
from placebook.streaming.answers import LiveGazetteer, repartition_large_responses
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    record,
    collect_rows,
    settings,
    read_stored_rows,
    table,
    collect_unique_tuples,
)


def make_response(response_id, body, pass_name="core", **values):
    return {
        "response_id": response_id,
        "batch_id": response_id,
        "language": "en",
        "pass_name": pass_name,
        "requested_ids": None,
        "status": 200,
        "received_at": datetime(2025, 1, 1, tzinfo=UTC),
        "body": body,
    } | values


def test_parsing_stored_responses_matches_csv_module(spark, tables_dir):
    expected = brute_force.answer_cells(read_stored_rows(tables_dir, "responses"))
    assert_same_rows(collect_rows(plans.result_csv_scan(spark, tables_dir)), expected)


def test_builds_expected_gazetteer_from_stored_responses(spark, tables_dir):
    expected = brute_force.gazetteer_from_responses(
        read_stored_rows(tables_dir, "responses")
    )
    assert_same_rows(
        collect_rows(plans.build_gazetteer_from_responses(spark, tables_dir)), expected
    )


def test_parsing_random_bodies_matches_csv_module(spark):
    rng = random.Random(2)
    fragments = ['"', '""', *",,,\n", "\r\n", *"\r\\ ", "e/Q1", "Q2", "1", "2.5", "é𠮷"]
    headers = {
        "core": [
            "city,label,lat,lon",
            '"lon",x,city',
            "city",
            "label,label,city",
            "",
            'ci"ty,"lat',
        ],
        "population": ["city,pop", "pop,city,rank", "pop"],
        "country": ["city,countryLabel", "city"],
    }
    responses = []
    for response_id in range(3000):
        pass_name = rng.choice(list(headers))
        rows = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        body = rng.choice(headers[pass_name]) + rng.choice(["\n", "\r\n", "\r"]) + rows
        responses.append(
            make_response(
                response_id, body, pass_name, language=f"l{response_id % 100}"
            )
        )

    df = table(spark, "responses", responses)
    assert_same_rows(
        collect_rows(parse_response_cells(df)), brute_force.answer_cells(responses)
    )
    expected = brute_force.gazetteer_from_responses(responses)
    assert_same_rows(collect_rows(build.build_from_responses(df)), expected)


def test_large_quoted_field_is_not_truncated(spark):
    label = 'a""\n,' * 300_000
    df = table(spark, "responses", [make_response(1, f'label,city\n"{label}",Q1')])
    assert collect_unique_tuples(parse_response_cells(df), "label", "city") == {
        (label.replace('""', '"'), "Q1")
    }


def generate_randomly_quoted_responses(count):
    """Generate responses with multiline fields from random opening, closing and escaped quotes."""
    rng = random.Random(4)
    fragments = ['"', '""', ',"', '\n"', *",\n\n\n\r", "\r\n", "Q1", "é𠮷"]
    headers = ["city,label\n", '"ci\nty",city\r\n', "\n", "label"]
    bodies = (rng.choices(fragments, k=rng.randint(0, 120)) for _ in range(count))
    return [
        make_response(n, rng.choice(headers) + "".join(body))
        for n, body in enumerate(bodies)
    ]


@pytest.mark.parametrize("part_bytes", [1, 3, 40])
def test_splitting_responses_preserves_rows_and_row_numbers(spark, part_bytes):
    responses = [
        *generate_randomly_quoted_responses(300),
        make_response(300, None),
        make_response(301, "a\nb", status=500),
    ]
    parts_df = split_and_deduplicate_responses(
        table(spark, "responses", responses * 2), part_bytes
    )
    assert_same_rows(
        collect_rows(parse_response_cells(parts_df)),
        brute_force.answer_cells(responses),
    )


def test_large_response_is_parsed_by_multiple_tasks(spark):
    body = "city,label\r\n" + "".join(
        f'Q{n},"{n}""\r\n,"\r\n\r\n' for n in range(1, 20_001)
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    with settings(spark, small_partition_conf):
        parts_df = split_and_deduplicate_responses(
            table(spark, "responses", [make_response(1, body)]), part_bytes=10_000
        )
        rows = collect_rows(
            parse_response_cells(parts_df).withColumn("task", spark_partition_id())
        )
    assert len({row["task"] for row in rows}) > 1
    expected = [(n, f"Q{n}", f'{n}"\n,') for n in range(1, 20_001)]
    assert (
        sorted((row["row_no"], row["city"], row["label"]) for row in rows) == expected
    )


def test_responses_are_split_and_deduplicated_in_one_scan_and_one_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(plans.result_csv_scan(spark, data_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_stream_parses_large_response_in_multiple_tasks_and_preserves_order(
    spark, tmp_path
):
    rows = (f'e/Q{n % 700},"{n}""\r\n,{"é" * 80}",1,{n}\r\n\r\n' for n in range(20_000))
    responses = [
        make_response(1, "city,label,lat,lon\r\n" + "".join(rows)),
        make_response(2, None),
    ]
    responses.append(make_response(3, "city,label,lat,lon\ne/Q1,Later,3,4"))
    assert len(responses[0]["body"]) > 2 * CHUNK_BYTES
    table(spark, "responses", responses).write.parquet(f"{tmp_path}/inbox")
    stream = stream_table(spark, f"{tmp_path}/inbox", "responses")
    cells = []

    parsed_df = parse_response_cells(repartition_large_responses(stream)).withColumn(
        "task", spark_partition_id()
    )
    writer = parsed_df.writeStream.foreachBatch(
        lambda batch_df, _: cells.extend(collect_rows(batch_df))
    )
    runtime.start(spark, writer, f"{tmp_path}/checkpoint").awaitTermination()
    tasks = {(row["response_id"], row.pop("task")) for row in cells}
    assert sum(response_id == 1 for response_id, _ in tasks) > 1
    assert_same_rows(cells, brute_force.answer_cells(responses))

    job = LiveGazetteer(spark, f"{tmp_path}/live")
    job.start(stream).awaitTermination()
    assert_same_rows(
        collect_rows(job.read()), brute_force.gazetteer_from_responses(responses)
    )


def test_response_files_are_read_in_splits(spark, tmp_path):
    responses = generate_randomly_quoted_responses(12)
    responses.append(
        make_response(
            12,
            "".join(
                response["body"] for response in generate_randomly_quoted_responses(100)
            ),
        )
    )
    (tmp_path / "en/core").mkdir(parents=True)
    for response in responses:
        (tmp_path / f"en/core/{response['response_id']}.csv").write_bytes(
            response["body"].encode()
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        parts_df = read_response_files(spark, str(tmp_path), part_bytes=50)
    assert_same_rows(
        collect_rows(parse_response_cells(parts_df)),
        brute_force.answer_cells(responses),
    )


def test_response_files_are_ordered_numerically(spark, tmp_path):
    bodies = {
        "de/core/9.csv": "city,label,lat,lon\r\ne/Q1,Old,1,2\r\n",
        "de/core/10.csv": "city,label,lat,lon\r\ne/Q1,Köln,1,2\r\n",
        "de/population/1.csv": "city,pop\r\ne/Q1,5\r\n",
    }
    for name, body in bodies.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(body.encode())
    gazetteer_df = build.build_from_responses(read_response_files(spark, str(tmp_path)))
    assert collect_rows(gazetteer_df) == [
        record("Q1", "de", city_name="Köln", population=5)
    ]


def test_failed_batches_are_counted_and_logged(spark, caplog):
    def make_attempt(response_id, batch_id, status, body, ids):
        request = {"batch_id": batch_id, "status": status, "requested_ids": ids}
        return make_response(response_id, body, "admin", **request)

    attempts = [
        make_attempt(1, 1, 429, "slow\ndown", ["Q1"]),
        make_attempt(2, 1, 200, "city\rQ1", ["Q1"]),
        make_attempt(3, 2, 200, "city\r\n\r\n", ["Q2", "Q3", None]),
        make_attempt(4, 3, None, None, ["Q3"]),
    ]
    df = table(spark, "responses", attempts + attempts[2:])
    assert collect_unique_tuples(requests.summarize_batch_failures(df)) == {
        ("en", "admin", 4, 3, 1, 2, 2)
    }
    with caplog.at_level(logging.WARNING, "placebook"):
        assert build.build_from_responses(df).isEmpty()
    assert caplog.messages == ["en: 2 of 3 admin batches failed"]


def test_keeps_all_fields_from_latest_valid_core_row(spark):
    rows = [
        ("e/Q1", "First", "1.5", "2.5"),
        (" e/Q1 ", "  Second ", "3.5", "4.5"),
        ("e/Q1", "Broken", "abc", "9"),
        ("", "No key", "1", "1"),
        ("e/Q2", "No longitude", "7", ""),
        ("e/Q3", None, "0", "0"),
        ("Q4", 'Say "hi", 東京', "1e1", "-2"),
        ("e/Q5", "Not finite", "NaN", "1"),
    ]
    core_df = table(
        spark, "core_results", [(order, "en", *row) for order, row in enumerate(rows)]
    )
    lookups_df = table(spark, "lookup_results", [])
    assert collect_unique_tuples(
        build.build_from_results(core_df, lookups_df),
        "city_id",
        "city_name",
        "latitude",
    ) == {
        ("Q1", "Second", 3.5),
        ("Q3", "", 0.0),
        ("Q4", 'Say "hi", 東京', 10.0),
    }
    assert collect_unique_tuples(
        results.get_rejected_rows(core_df, lookups_df), "label", "reason"
    ) == {
        ("Broken", "bad_latitude"),
        ("No key", "blank_key"),
        ("No longitude", "bad_longitude"),
        ("Not finite", "bad_latitude"),
    }


def test_keeps_latest_valid_population(spark):
    cases = [
        (["200", "100"], 100),
        (["100", "", "abc", None], 100),
        (["-12.9"], -12),
        (["1e3"], 1000),
        (["100", "0"], 0),
        (["NaN", "inf", "1e30"], None),
    ]
    core_rows = [
        (index, "en", f"Q{index}", "", "1", "2") for index in range(len(cases))
    ]
    values = [
        (f"e/Q{index}", value)
        for index, (inputs, _) in enumerate(cases)
        for value in inputs
    ]
    values.append(("Q0 ", "7"))
    lookup_rows = [
        (order, "en", "population", *cells) for order, cells in enumerate(values)
    ]
    gazetteer_df = build.build_from_results(
        table(spark, "core_results", core_rows),
        table(spark, "lookup_results", lookup_rows),
    )
    expected = {
        (f"Q{index}", population) for index, (_, population) in enumerate(cases)
    }
    assert collect_unique_tuples(gazetteer_df, "city_id", "population") == expected
