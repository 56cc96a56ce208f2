import logging

from placebook.jobs import build
from placebook.operators import enrichment, graph_quality
from placebook.sources.tables import Tables
from placebook.vocabulary import DEFAULT_LANGUAGES
from tests.helpers import (
    assert_same_rows,
    city,
    record,
    records,
    collect_rows,
    table,
    collect_unique_tuples,
)

LINKED_ENTITY_TRIPLES = [
    ("France", "label", "France", "en"),
    ("France", "label", " Frankreich ", "de"),
    ("Zambia", "label", "Zambia", "en"),
    ("Zambia", "label", "\xa0", "de"),
    ("Suisse", "label", "Suisse", "fr"),
]


def test_default_languages_match_languages_table(spark, data_dir):
    assert Tables(spark, data_dir).languages() == list(DEFAULT_LANGUAGES)


def test_extracts_optional_fields_and_logs_coverage(spark, caplog):
    triples = [
        *LINKED_ENTITY_TRIPLES,
        *city("Q1", en="One"),
        ("Q1", "P625", "Point(-200 95)"),
        ("Q1", "P17", "France"),
        ("Q1", "P17", "Zambia"),
        *(("Q1", "P1082", text) for text in ("99", "+100.9", "1e30", "n/a")),
        *city("Q2", en="Two"),
        ("Q2", "P17", "Zambia"),
        ("Q2", "P131", "Q1"),
        *city("Q3", en="Three"),
        ("Q3", "P17", "Suisse"),
        ("Q3", "P131", None),
        ("Q3", "P1082", "0"),
    ]
    with caplog.at_level(logging.INFO, "placebook"):
        gazetteer_df = build.build_from_graph(table(spark, "triples", triples), ["de"])
    q1_fields = {
        "latitude": 95.0,
        "longitude": -200.0,
        "country": "Frankreich",
        "population": 100,
    }
    assert_same_rows(
        collect_rows(gazetteer_df),
        [
            record("Q1", "de", city_name="One", **q1_fields),
            record("Q2", "de", city_name="Two", country="Zambia", admin_region="One"),
            record("Q3", "de", city_name="Three", population=0),
        ],
    )
    expected_log = (
        "de: 3 cities, 66% with a country, 33% with a population, 33% with a region"
    )
    assert caplog.messages == [expected_log]


def test_backfill_updates_only_missing_values_available_in_graph(spark):
    triples = [
        *LINKED_ENTITY_TRIPLES,
        ("Q1", "P17", "France"),
        ("Q1", "P1082", "7"),
        ("Q2", "P1082", "0.5"),
    ]
    stored_df = records(
        spark,
        record("Q1", "de", country="", population=0),
        record("Q1", "xx", population=-1),
        record("Q1", "en", country="Kept", admin_region="", population=3),
        record("Q2"),
    )
    backfilled_df = enrichment.backfill(stored_df, table(spark, "triples", triples))
    assert collect_unique_tuples(
        backfilled_df, "country", "admin_region", "population", "filled_fields"
    ) == {
        ("Frankreich", None, 7, 2),
        ("France", None, -1, 1),
        ("Kept", "", 3, 0),
        (None, None, None, 0),
    }


def test_merged_city_is_stale_only_when_no_longer_extracted_from_graph(spark):
    triples = [
        *city("current", en="A"),
        ("current", "sameAs", "Q9"),
        ("merged", "sameAs", "Q9"),
        ("not_a_city", "sameAs", None),
        *city("no_point", "Point(1)", en="A"),
        *city("no_label", de="A"),
    ]
    reasons = ["absent", "merged", "not_a_city", "no_point", "no_label"]
    stored_df = records(spark, *map(record, ["current", *reasons]))
    stale_df = graph_quality.find_stale_records(
        stored_df, table(spark, "triples", triples)
    )
    assert collect_unique_tuples(stale_df, "city_id", "reason") == set(
        zip(reasons, reasons)
    )
