"""Tests for reading stored JSON documents. The corrupt bodies are synthetic."""

import json

from pyspark.sql.functions import col, concat, lit, repeat
from placebook.sources.documents import (
    validate_documents,
    explode_document_records,
    get_latest_cities,
    with_language_validity,
)
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    record,
    records,
    collect_rows,
    table,
    collect_unique_tuples,
)
from tests.json_bodies import JsonBodyGenerator

REQUIRED_FIELDS_JSON = (
    '"city_id": "Q1", "city_name": "A", "language": "en", "latitude": 1, "longitude": 2'
)

BODIES_BY_VERDICT = {
    "not_json": [
        None,
        "",
        " ",
        '{"cities": [',
        "{} {}",
        "{}]",
        "{}, 1",
        '{"a": "',
        "{'cities': []}",
        '{"a": NaN}',
        '{"cities": [],}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
    ],
    "bad_shape": [
        "null",
        "[]",
        "7",
        '"{}"',
        '{"cities": null}',
        '{"cities": {}}',
        '{"cities": "[]"}',
        '{"cities": [], "cities": 1}',
    ],
    "missing_key": [
        '{"cities": [null, 1, [], {}]}',
        json.dumps({"cities": [f"{{{REQUIRED_FIELDS_JSON}}}"]}),
        f'{{"cities": [{{{REQUIRED_FIELDS_JSON}}}, {{"nested": {{{REQUIRED_FIELDS_JSON}}}}}]}}',
        f'{{"cities": [{{{REQUIRED_FIELDS_JSON.replace("city_id", "City_ID")}}}]}}',
        f'{{"metadata": {{"a": 1, "a": 2}}, "cities": [{json.dumps(f"{{{REQUIRED_FIELDS_JSON}}}")}]}}',
    ],
    "valid": [
        "{}",
        '\n{"metadata": {"total_records": 0}, "cities": []}\r\n',
        '{"metadata": {"total_records": "0"}}',
        '{"metadata": [], "cities": 1, "cities": []}',
        f'{{"metadata": {{"total_records": 1.0}}, "cities": [{{{REQUIRED_FIELDS_JSON}, "city_name": null}}]}}',
        f'{{"metadata": {{"total_records": 2}}, "cities": [{{{REQUIRED_FIELDS_JSON}, "latitude": 1e400}}]}}',
        f'{{"cities": [{{{REQUIRED_FIELDS_JSON.replace('"A"', '{"a": 1, "a": 2}')}}}]}}',
    ],
}


def as_documents(bodies, language="en"):
    return [
        {"document_id": index, "language": language, "body": body}
        for index, body in enumerate(bodies)
    ]


def test_validation_distinguishes_corrupt_from_empty_documents(spark):
    verdicts = [
        verdict for verdict, bodies in BODIES_BY_VERDICT.items() for _ in bodies
    ]
    documents = as_documents(
        body for bodies in BODIES_BY_VERDICT.values() for body in bodies
    )
    df = table(spark, "city_documents", documents)
    checks_df = with_language_validity(validate_documents(df))
    assert collect_unique_tuples(checks_df, "document_id", "verdict") == set(
        enumerate(verdicts)
    )
    assert_same_rows(collect_rows(checks_df), brute_force.document_checks(documents))
    assert_same_rows(
        collect_rows(explode_document_records(df)),
        brute_force.document_records(documents),
    )


def test_parsing_matches_json_module_for_duplicate_keys_and_unexpected_elements(spark):
    generator = JsonBodyGenerator(seed=1)
    bodies = [generator.document() for _ in range(3000)]
    documents = as_documents([*bodies, *map(generator.damaged, bodies[:1000])])
    df = table(spark, "city_documents", documents)
    checks = collect_rows(validate_documents(df).withColumn("language_ok", lit(False)))
    assert_same_rows(checks, brute_force.document_checks(documents))
    assert_same_rows(
        collect_rows(explode_document_records(df)),
        brute_force.document_records(documents),
    )


def test_type_mismatch_is_parsed_as_null(spark):
    numbers = [7, 7.0, 1e22, 0.1 + 0.2, 2**63 - 1, 2**63, 10**40]
    values = [*numbers, "7", "", "é\n𠮷", True, None, [7], {"a": 7}]
    cities = [
        record("Q1", city_name=value, latitude=value, population=value)
        for value in values
    ]
    documents = as_documents([json.dumps({"cities": cities})])
    records_df = explode_document_records(table(spark, "city_documents", documents))
    assert_same_rows(collect_rows(records_df), brute_force.document_records(documents))
    assert collect_unique_tuples(
        records_df.filter("population IS NOT NULL"), "population"
    ) == {(7,), (2**63 - 1,)}


def test_parses_document_exceeding_variant_size_limit(spark):
    city_json = json.dumps(record("Q1", city_name="x" * 10_000))
    body = concat(
        lit('{"cities": ['), repeat(lit(f"{city_json},"), "id"), lit(f"{city_json}]}}")
    )
    counts_df = spark.range(14_999, 15_000).select(col("id").cast("int"))
    documents_df = counts_df.withColumns(
        {"document_id": lit(1), "language": lit("en"), "body": body}
    )
    assert collect_unique_tuples(
        validate_documents(documents_df), "verdict", "record_count"
    ) == {("valid", 15_000)}
    assert explode_document_records(documents_df).count() == 15_000


def test_reading_documents_preserves_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    documents_df = table(
        session, "city_documents", as_documents(BODIES_BY_VERDICT["valid"])
    )
    assert collect_unique_tuples(
        validate_documents(documents_df).select("verdict").distinct()
    ) == {("valid",)}
    assert session.conf.getAll == original_conf
