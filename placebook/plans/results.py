"""Queries over raw query service responses and parsed result rows."""

from pyspark.sql import DataFrame, SparkSession

from placebook.jobs import build
from placebook.operators import requests, results
from placebook.scratch import new_scratch_path
from placebook.sources.answer_parts import split_and_deduplicate_responses
from placebook.sources.answers import parse_response_cells
from placebook.sources.tables import Tables


def build_gazetteer_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gazetteer from saved result rows, keeping the last valid row for each city."""
    return build.build_from_results(*_read_result_tables(spark, data_dir))


def build_gazetteer_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gazetteer from raw CSV, handling failed batches, retries and irregular layouts."""
    return build.build_from_responses(Tables(spark, data_dir).read("responses"))


def result_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful CSV responses into ordered rows, resolving columns by header name."""
    return parse_response_cells(
        split_and_deduplicate_responses(Tables(spark, data_dir).read("responses"))
    )


def result_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid result rows and return them with their rejection reasons."""
    path = new_scratch_path(spark, "quarantine")
    rejected_df = build.quarantine_results(*_read_result_tables(spark, data_dir), path)
    return rejected_df.select("origin", "ord", "language", "city", "reason")


def last_valid_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's last valid value by row order, with the number of candidates."""
    return results.get_last_valid_values(Tables(spark, data_dir).read("lookup_results"))


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cities with missing, blank or populated lookup results per language and pass."""
    return results.count_lookup_gaps(*_read_result_tables(spark, data_dir))


def failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches that returned no rows and the affected cities, per language and pass."""
    return requests.summarize_batch_failures(Tables(spark, data_dir).read("responses"))


def _read_result_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read("core_results"), tables.read("lookup_results")
