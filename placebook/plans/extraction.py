"""Queries that extract the gazetteer from the graph or a graph dump."""

from pyspark.sql import DataFrame, SparkSession

from placebook.jobs import build
from placebook.operators import enrichment, extraction
from placebook.plans.inputs import read_latest_snapshots
from placebook.scratch import new_scratch_path
from placebook.sinks.tables import read_gazetteer, read_triples, write_triples
from placebook.sources.tables import Tables


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's name, coordinates, country, region and population per listed language."""
    tables = Tables(spark, data_dir)
    return build.build_from_graph(tables.read("triples"), tables.languages())


def star_join_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate labels and coordinates per city and language, before deduplication."""
    tables = Tables(spark, data_dir)
    return extraction.core_rows(tables.read("triples"), tables.languages())


def extract_city_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the triples needed for extraction, so that reruns are cheap."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "subgraph")
    write_triples(
        extraction.city_subgraph(tables.read("triples"), tables.languages()), path
    )
    return read_triples(spark, path)


def load_graph_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an N-Triples dump into a triples table, quarantining malformed lines."""
    return build.load_dump(
        Tables(spark, data_dir).read("dump_lines"), new_scratch_path(spark, "dump")
    )


def build_gazetteer_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the gazetteer table from an N-Triples dump in one run."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "dump")
    path = build.write_gazetteer_from_dump(
        tables.read("dump_lines"), output_dir, tables.languages()
    )
    return read_gazetteer(spark, path)


def enrich_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each city's country code, which extraction leaves null."""
    return enrichment.get_country_codes(Tables(spark, data_dir).read("triples"))


def backfill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshots with missing countries, regions and populations backfilled."""
    tables = Tables(spark, data_dir)
    return enrichment.backfill(read_latest_snapshots(tables), tables.read("triples"))
