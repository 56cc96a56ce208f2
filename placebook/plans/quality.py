"""Data quality queries for the graph, fetch runs and published snapshots."""

from pyspark.sql import DataFrame, SparkSession

from placebook.operators import fetches, graph_quality, places, reports
from placebook.plans.inputs import read_latest_snapshots
from placebook.sources.tables import Tables


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country, population and region coverage per run and language."""
    return fetches.compute_run_coverage(Tables(spark, data_dir).read("fetched_cities"))


def fetch_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect skipped fetches and drops in record count or coverage per run and language."""
    tables = Tables(spark, data_dir)
    return fetches.detect_run_drift(tables.read("fetched_cities"), tables.languages())


def population_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched populations that rose or fell at least tenfold since the previous run."""
    return fetches.detect_population_jumps(
        Tables(spark, data_dir).read("fetched_cities")
    )


def field_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values from the latest fetch versus carried-over values, per language and field."""
    tables = Tables(spark, data_dir)
    return fetches.compute_field_freshness(
        tables.read("fetched_cities"), read_latest_snapshots(tables)
    )


def cross_language_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published cities whose coordinates or population differ between languages."""
    return reports.find_language_conflicts(
        read_latest_snapshots(Tables(spark, data_dir))
    )


def stale_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published cities that can no longer be extracted from the graph, with the reason."""
    tables = Tables(spark, data_dir)
    return graph_quality.find_stale_records(
        read_latest_snapshots(tables), tables.read("triples")
    )


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cities per language by extraction outcome, including drops and English fallbacks."""
    tables = Tables(spark, data_dir)
    return graph_quality.compute_extraction_funnel(
        tables.read("triples"), tables.languages()
    )


def missing_translations_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most populous cities per language whose names fall back to English."""
    tables = Tables(spark, data_dir)
    return graph_quality.find_largest_untranslated(
        tables.read("triples"), tables.languages()
    )


def ambiguous_city_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with multiple candidate values for an extracted predicate."""
    return graph_quality.find_ambiguous_facts(Tables(spark, data_dir).read("triples"))


def unlabelled_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries and regions without an English label and count the affected cities."""
    tables = Tables(spark, data_dir)
    return graph_quality.find_unlabelled_targets(
        tables.read("triples"), tables.languages()
    )


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with coordinates out of range, at (0, 0) or far from their country's centroid."""
    return places.find_suspicious_coordinates(Tables(spark, data_dir).read("triples"))
