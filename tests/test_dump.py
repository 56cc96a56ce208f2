"""Tests for loading N-Triples dumps. The malformed lines are synthetic."""

import pyarrow as pa
import pytest

from placebook.errors import EmptyRunError
from placebook.jobs import build
from placebook.plans import extraction
from placebook.plans.extraction_sql import GAZETTEER
from placebook.sources.ntriples import (
    Namespaces,
    select_malformed_lines,
    parse_dump,
    select_triples,
)
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    read_stored_rows,
    table,
    collect_unique_tuples,
)

CITY = "<http://graph.example/entity/Q1>"
LABEL = "<http://schema.example/rdf-schema#label>"
COUNTRY = "<http://graph.example/prop/direct/P17>"


def dump(spark, lines):
    return table(spark, "dump_lines", enumerate(lines))


@pytest.fixture
def stored_triples(tables_dir):
    return brute_force.parse_triples(
        row["line"] for row in read_stored_rows(tables_dir, "dump_lines")
    )


def test_loads_stored_dump(spark, tables_dir, stored_triples):
    assert (
        collect_unique_tuples(extraction.load_graph_dump(spark, tables_dir))
        == stored_triples
    )


def test_gazetteer_from_stored_dump_matches_reference_sql(
    spark, tables_dir, stored_triples
):
    triples = pa.table(
        list(zip(*stored_triples)), ["subject", "predicate", "object", "lang"]
    )
    gazetteer_df = extraction.build_gazetteer_from_dump(spark, tables_dir)
    assert_matches_sql(gazetteer_df, GAZETTEER, tables_dir, triples=triples)


def test_decodes_escape_sequences(spark):
    literals = {
        r"\t\b\n\r\f\"\'\\": "\t\b\n\r\f\"'\\",
        r"\\u0041\\n": r"\u0041\n",
        r"K\u00f6ln \U00020BB7\U00000041": "Köln 𠮷A",
        r"\uD842\uDFB7\u0021": "𠮷!",
        r"\uFEFF\U0000FEFF\uFFFE": "\ufeff\ufeff\ufffe",
        " $1 <a> . # ": " $1 <a> . # ",
        r"\u00e9x" * 100_000: "éx" * 100_000,
        "": "",
    }
    lines_df = dump(
        spark, [f'{CITY} {LABEL} "{literal}"@de-CH .' for literal in literals]
    )
    expected = {("Q1", "label", text, "de-CH") for text in literals.values()}
    assert collect_unique_tuples(select_triples(parse_dump(lines_df))) == expected


def test_keeps_only_facts_and_labels_of_named_subjects(spark):
    lines_df = dump(
        spark,
        [
            f"\t{CITY}\t{COUNTRY}  <http://graph.example/entity/Q2>. ",
            f"{CITY} {COUNTRY} _:unknown.",
            f'{CITY} {COUNTRY} "5"^^<http://schema.example/xsd#decimal> .',
            f"_:someone {COUNTRY} {CITY} .",
            f"{CITY} <http://graph.example/prop/P17> {COUNTRY} .",
            f'{CITY} <http://schema.example/vocab#label> "Other" .',
            f'# {CITY} {LABEL} "Comment" .',
            "  ",
        ],
    )
    assert collect_unique_tuples(
        select_triples(parse_dump(lines_df)), "predicate", "object"
    ) == {
        ("P17", "Q2"),
        ("P17", None),
        ("P17", "5"),
    }
    assert select_malformed_lines(parse_dump(lines_df)).isEmpty()
    custom_namespaces = Namespaces(
        "http://elsewhere.example/", "http://schema.example/vocab#label"
    )
    assert collect_unique_tuples(
        select_triples(parse_dump(lines_df, custom_namespaces))
    ) == {("Q1", "label", "Other", None)}


def test_quarantines_malformed_lines(spark, tmp_path):
    objects = [r'"\q" .', r'"\u12G4" .', r'"\uD842" .', r'"\U00110000" .']
    objects += ['"cut', '"no dot"', '"a"@ .']
    malformed = [f"{CITY} {LABEL} {text}" for text in objects] + [
        f'"a" {LABEL} "b" .',
        CITY,
    ]
    triples_df = build.load_dump(
        dump(spark, [*malformed, f'{CITY} {LABEL} "Fine" .']), str(tmp_path)
    )
    assert collect_unique_tuples(triples_df) == {("Q1", "label", "Fine", None)}
    assert (tmp_path / "triples" / "predicate=label").is_dir()
    quarantined_df = spark.read.parquet(str(tmp_path / "malformed"))
    assert collect_unique_tuples(quarantined_df) == set(enumerate(malformed))


def test_dump_without_cities_raises_empty_run_error(spark, tmp_path):
    with pytest.raises(EmptyRunError):
        build.write_gazetteer_from_dump(
            dump(spark, ["# nothing"]), str(tmp_path), ["en"]
        )
    assert not (tmp_path / "gazetteer").exists()
