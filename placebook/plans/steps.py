"""Individual pipeline steps, each run over a full table, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline

from placebook import vocabulary as terms
from placebook.algorithms.ordering import add_row_numbers
from placebook.functions import geo, naming, numbers, text
from placebook.functions.values import coalesce_known
from placebook.operators import (
    enrichment,
    extraction,
    facts,
    fetches,
    merge,
    results,
    snapshots,
)
from placebook.operators.coverage import coverage
from placebook.plans.inputs import (
    read_latest_snapshots,
    read_latest_fetch,
    read_snapshot_tables,
)
from placebook.schemas import FETCH_KEY, KEY, LOOKUP_FIELDS, VALUE_FIELDS
from placebook.sinks.documents import record_json
from placebook.sources.tables import Tables
from placebook.summaries import collect_languages

_COORDINATES = ["latitude", "longitude"]


def triple_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read triples that have a value for one of the six predicates used in extraction."""
    core_predicates = (terms.INSTANCE_OF, terms.COORDINATE, terms.LABEL)
    lookup_predicates = (terms.POPULATION, *terms.LINKED_FIELDS.values())
    return facts.stated(
        Tables(spark, data_dir).read("triples"), *core_predicates, *lookup_predicates
    )


def language_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language dimension with each target language's position and label count."""
    tables = Tables(spark, data_dir)
    labels_df = facts.stated(tables.read("triples"), terms.LABEL)
    counts_df = labels_df.groupBy(col("lang").alias("language")).agg(
        count("*").alias("labels")
    )
    return (
        tables.read("languages")
        .join(counts_df, "language", "left")
        .fillna({"labels": 0})
    )


def filter_instance_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of direct instances of the city class."""
    return facts.get_city_ids(Tables(spark, data_dir).read("triples"))


def filter_label_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep labels whose language tag exactly matches a target language or the fallback."""
    tables = Tables(spark, data_dir)
    return facts.filter_label_triples(
        tables.read("triples"), facts.with_fallback(tables.languages())
    )


def language_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each city label into one row per applicable target language."""
    tables = Tables(spark, data_dir)
    labels_df = (
        filter_label_language(spark, data_dir)
        .select("subject", "object", "lang")
        .distinct()
    )
    labels_df = facts.of_cities(
        labels_df.toDF("city_id", "label", "label_lang"), tables.read("triples")
    )
    return labels_df.select(
        extraction.served_languages("label_lang", tables.languages()), "*"
    )


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the country and region links whose subject is a city."""
    return facts.get_city_links(
        Tables(spark, data_dir).read("triples"), *terms.LINKED_FIELDS.values()
    )


def point_lat_lon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coordinate literal with its parsed latitude and longitude."""
    literals_df = facts.stated(
        Tables(spark, data_dir).read("triples"), terms.COORDINATE
    )
    return literals_df.select(
        "subject", "object", inline(array(geo.parse_point("object")))
    )


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch's countries, backfilling failed lookups from the graph."""
    return _enrich_field(Tables(spark, data_dir), "country")


def enrich_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch's populations, backfilling failed lookups from the graph."""
    return _enrich_field(Tables(spark, data_dir), "population")


def enrich_admin_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch's regions, backfilling failed lookups from the graph."""
    return _enrich_field(Tables(spark, data_dir), "admin_region")


def normalize_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize line endings in each response body to LF."""
    responses_df = Tables(spark, data_dir).read("responses")
    return responses_df.select(
        "response_id", text.normalize_newlines("body").alias("body")
    )


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each core row's label."""
    return _read_core_results(spark, data_dir).select(
        "ord", text.strip("label").alias("label")
    )


def uri_local_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city ID from the end of each core row's entity URI."""
    return _read_core_results(spark, data_dir).select(
        "ord", results.core_city_id().alias("city_id")
    )


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each core row's coordinates as doubles, returning null for invalid values."""
    parsed_df = _read_core_results(spark, data_dir).select(
        "ord", *map(numbers.parse_double, ("lat", "lon"))
    )
    return parsed_df.toDF("ord", *_COORDINATES)


def parse_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse population lookup results as integers, returning null for invalid values."""
    lookups_df = Tables(spark, data_dir).read("lookup_results")
    population = numbers.parse_population("raw_value").alias("population")
    return lookups_df.filter(col("pass_name") == "population").select("ord", population)


def filter_blank_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop core rows with a blank entity key."""
    return _read_core_results(spark, data_dir).filter(~text.is_blank("city"))


def filter_bad_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep core rows with a non-blank entity key and numeric latitude and longitude."""
    return _read_core_results(spark, data_dir).filter(
        results.core_reject_reason().isNull()
    )


def filter_blank_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lookup rows with a blank value."""
    return (
        Tables(spark, data_dir)
        .read("lookup_results")
        .filter(~text.is_blank("raw_value"))
    )


def project_core_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid core rows into typed records with optional fields set to null."""
    return results.parse_core_records(_read_core_results(spark, data_dir))


def dedup_last_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid core rows by language and city, keeping the last row."""
    return results.deduplicate_keep_last(project_core_record(spark, data_dir))


def skip_empty_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest snapshots to the languages present in the latest fetch."""
    snapshot_df, fetched_df = _read_merge_inputs(spark, data_dir)
    return snapshot_df.filter(col("language").isin(collect_languages(fetched_df)))


def keys_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of keys from the latest snapshots and the latest fetch."""
    return _keys(spark, data_dir, "matched", "added", "retained")


def keys_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present in both the latest snapshots and the latest fetch."""
    return _keys(spark, data_dir, "matched")


def keys_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present in the latest fetch but not in the latest snapshots."""
    return _keys(spark, data_dir, "added")


def keys_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present in the latest snapshots but not in the latest fetch."""
    return _keys(spark, data_dir, "retained")


def coalesce_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged labels, country code and population for each matched key."""
    return _merge_matched_fields(
        Tables(spark, data_dir), [f for f in VALUE_FIELDS if f not in _COORDINATES]
    )


def coalesce_non_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged coordinates for each matched key."""
    return _merge_matched_fields(Tables(spark, data_dir), _COORDINATES)


def project_export_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot records with only the nine export fields, in schema order."""
    return read_latest_snapshots(Tables(spark, data_dir))


def order_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to published cities within each language, ordered by city ID."""
    keys_df = read_latest_snapshots(Tables(spark, data_dir)).select(*KEY)
    return add_row_numbers(keys_df, ["language"], ["city_id"], "record_no")


def record_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each published record to JSON as it appears in the exported document."""
    return read_latest_snapshots(Tables(spark, data_dir)).select(
        *KEY, record_json().alias("json")
    )


def count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, record count and earliest fetch timestamp per run and language."""
    fetched_df = Tables(spark, data_dir).read("fetched_cities")
    return fetched_df.groupBy("run_id", "language").agg(
        naming.document_name("language").alias("file"),
        count_distinct("city_id").alias("record_count"),
        naming.utc_stamp(F.min("fetched_at")).alias("fetched_at"),
    )


def manifest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count languages and records per run. A city counts once per language."""
    grouped_by_run = count_by_language(spark, data_dir).groupBy("run_id")
    return grouped_by_run.agg(
        count("*").alias("total_languages"),
        F.sum("record_count").alias("total_records"),
    )


def floor_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field coverage percentages for each latest snapshot, rounded down."""
    coverage_df = coverage(read_latest_snapshots(Tables(spark, data_dir)), "language")
    return coverage_df.select("language", *(f"{field}_pct" for field in LOOKUP_FIELDS))


def utc_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record's fetch time as the UTC timestamp string used in exported documents."""
    fetched_df = Tables(spark, data_dir).read("fetched_cities")
    return fetched_df.select(
        *FETCH_KEY, naming.utc_stamp("fetched_at").alias("fetched_at")
    ).distinct()


def output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and address of each non-empty latest and previous snapshot."""
    tagged_df = snapshots.get_tagged_records(
        *read_snapshot_tables(Tables(spark, data_dir))
    )
    output_columns = {
        "file": naming.document_name("language"),
        "address": naming.snapshot_address("language", "tag"),
    }
    return tagged_df.select("language", "tag").distinct().withColumns(output_columns)


def _read_core_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("core_results")


def _enrich_field(tables: Tables, field: str) -> DataFrame:
    enriched_df = enrichment.backfill(
        read_latest_fetch(tables), tables.read("triples"), [field]
    )
    return enriched_df.select(*KEY, field)


def _read_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return read_latest_snapshots(tables), fetches.get_raw_run_records(
        tables.read("fetched_cities")
    )


def _keys(spark: SparkSession, data_dir: str, *statuses: str) -> DataFrame:
    diff_df = merge.diff_keys(*_read_merge_inputs(spark, data_dir))
    return diff_df.filter(col("status").isin(*statuses)).select(*KEY)


def _merge_matched_fields(tables: Tables, fields: list[str]) -> DataFrame:
    old, new = col("old"), col("new")
    joined_df = merge.outer_join_records(
        read_latest_snapshots(tables), read_latest_fetch(tables)
    )
    merged_columns = (coalesce_known(field, new, old).alias(field) for field in fields)
    return joined_df.filter(old.isNotNull() & new.isNotNull()).select(
        *KEY, *merged_columns
    )
