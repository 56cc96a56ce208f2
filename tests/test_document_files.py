"""Tests for reading document folders in splits. The corrupt files are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit
from placebook.sources.document_files import DocumentFolder
from tests import brute_force
from tests.helpers import assert_same_rows, record, records, collect_rows
from tests.json_bodies import JsonBodyGenerator
from tests.test_documents import BODIES_BY_VERDICT

CITIES = [record(f"Q{n:03}", city_name=f'"{n}}},\\', population=n) for n in range(300)]
CITY = json.dumps(CITIES[0])


def write_files(folder, bodies):
    """Write a file for each language, and return the same bodies as rows of a documents table."""
    folder.mkdir(exist_ok=True)
    for language, body in bodies.items():
        (folder / f"{language}_cities.json").write_bytes(body.encode())
    return [
        {"document_id": 0, "language": lang, "body": body}
        for lang, body in bodies.items()
    ]


def assert_matches_whole_body_parsing(files, documents):
    columns = "language", "verdict", "record_count", "bad_records"
    checks = brute_force.document_checks(documents)
    actual = [
        {key: getattr(result, key) for key in columns} for result in files.verdicts
    ]
    assert_same_rows(actual, [{key: check[key] for key in columns} for check in checks])
    records_df = files.records().withColumn("document_id", lit(0))
    assert_same_rows(collect_rows(records_df), brute_force.document_records(documents))


@pytest.mark.parametrize("chunk_bytes", [1, 300])
def test_parsing_matches_json_module_at_any_split_boundary(
    spark, tmp_path, chunk_bytes
):
    generator = JsonBodyGenerator(chunk_bytes)
    bodies = [generator.document(records=6) for _ in range(120)]
    bodies += [generator.damaged(body) for body in bodies]
    bodies += [
        body
        for cases in BODIES_BY_VERDICT.values()
        for body in cases
        if body is not None
    ]
    bodies += [
        f'{{"cities":[{CITY},]}}',
        f'{{"cities":[,{CITY}]}}',
        '{,"a":{}}',
        '{"a":{},,"b":1}',
    ]
    bodies += ["\ufeff{}", "\ufeff{} ", f'{{"cities":[{CITY},{CITY}}}]', "{}}", "{} \\"]
    documents = write_files(tmp_path, {f"l{n}": body for n, body in enumerate(bodies)})
    with DocumentFolder(spark, str(tmp_path), chunk_bytes) as files:
        assert_matches_whole_body_parsing(files, documents)
        assert len({result.verdict for result in files.verdicts}) == 4
