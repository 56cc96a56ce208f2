"""Read versioned snapshots using their publish log, and compare versions.

`records` has one row per version, language and city. `log` has `language`, `version` and
`published_at`, and may contain duplicates. A version is published for a language only if logged.
The log grows with runs and languages but not with cities, so windows over it stay small.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from placebook.algorithms.skew import join_skewed
from placebook.functions.naming import document_name
from placebook.functions.values import known_counts
from placebook.operators.merge import outer_join_records
from placebook.schemas import FIELDS, KEY, LOOKUP_FIELDS, VALUE_FIELDS
from placebook.summaries import collect_summary

LATEST = "latest"
PREVIOUS = "previous"

SNAPSHOT_KEY = ["language", "version"]


def get_logged_versions(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each logged language and version with its first publish time and tag, if any."""
    rank = row_number().over(Window.partitionBy("language").orderBy(desc("version")))
    return (
        log.groupBy(*SNAPSHOT_KEY)
        .agg(F.min("published_at").alias("published_at"), *extra_aggs)
        .withColumn("tag", when(rank == 1, LATEST).when(rank == 2, PREVIOUS))
    )


def get_tagged_versions(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest and previous version of each language, with any extra aggregates."""
    return get_logged_versions(log, *extra_aggs).filter(col("tag").isNotNull())


def get_latest_versions(log: DataFrame) -> DataFrame:
    return log.groupBy("language").agg(F.max("version").alias("version"))


def is_in_snapshots(snapshots: Iterable[Row]) -> Column:
    """Build a predicate matching the `language` and `version` of any of `snapshots`.

    Unlike a join with the log, it is pushed down to the scan, so other versions are not read.
    """
    languages_by_version = defaultdict(list)
    for snapshot in snapshots:
        languages_by_version[snapshot.version].append(snapshot.language)
    conditions = (
        (col("version") == version) & col("language").isin(languages)
        for version, languages in languages_by_version.items()
    )
    return reduce(or_, conditions, lit(False))


def get_latest_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """Return the records in each language's latest snapshot."""
    return records.filter(
        is_in_snapshots(collect_summary(get_latest_versions(log)))
    ).select(*FIELDS)


def get_tagged_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """Return each language's latest and previous snapshot records, with `tag` and `version`."""
    return join_snapshot_tags(records, collect_summary(get_tagged_versions(log)))


def join_snapshot_tags(records: DataFrame, snapshots: Sequence[Row]) -> DataFrame:
    """Return the records for the given `get_tagged_versions` rows, with `tag` and `version`."""
    is_previous = is_in_snapshots(
        snapshot for snapshot in snapshots if snapshot.tag == PREVIOUS
    )
    is_latest = is_in_snapshots(
        snapshot for snapshot in snapshots if snapshot.tag == LATEST
    )
    tag = when(is_previous, PREVIOUS).otherwise(LATEST)
    return records.filter(is_previous | is_latest).select(
        tag.alias("tag"), "version", *FIELDS
    )


def diff_latest_snapshots(records: DataFrame, log: DataFrame) -> DataFrame:
    """Return the cities added, removed or changed between each language's two latest snapshots."""
    snapshots = collect_summary(get_tagged_versions(log))
    previous = {row.language: row for row in snapshots if row.tag == PREVIOUS}
    latest = [
        row for row in snapshots if row.tag == LATEST and row.language in previous
    ]
    joined = outer_join_records(
        records.filter(is_in_snapshots(previous.values())).select(*FIELDS),
        records.filter(is_in_snapshots(latest)).select(*FIELDS),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = concat_ws(
        ",",
        *(when(~old[field].eqNullSafe(new[field]), field) for field in VALUE_FIELDS),
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .withColumns({field: coalesce(new, old)[field] for field in VALUE_FIELDS})
        .select(
            change_type.alias("change"),
            when(change_type == "changed", changed_fields).alias("changed_fields"),
            *FIELDS,
        )
    )


def build_record_history(records: DataFrame, log: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per range of versions in which a city is present and unchanged.

    `to_version` is the first version after the range, or null if the range includes the latest.
    """
    language_window = Window.partitionBy("language").orderBy("version")
    version_intervals = get_logged_versions(log).select(
        *SNAPSHOT_KEY,
        "published_at",
        lead("version").over(language_window).alias("to_version"),
        lead("published_at").over(language_window).alias("valid_to"),
    )

    city_window = Window.partitionBy(*KEY).orderBy("version")
    state = struct("version", *VALUE_FIELDS)
    expected_next_state = struct(col("to_version").alias("version"), *VALUE_FIELDS)
    range_start = when(col("starts"), struct("version", "published_at"))
    return (
        join_skewed(records, version_intervals, SNAPSHOT_KEY)
        .withColumns(
            {
                "starts": ~lag(expected_next_state).over(city_window).eqNullSafe(state),
                "ends": ~lead(state).over(city_window).eqNullSafe(expected_next_state),
            }
        )
        .withColumn("start", last(range_start, ignorenulls=True).over(city_window))
        .filter("ends")
        .select(
            *FIELDS,
            col("start.version").alias("from_version"),
            "to_version",
            col("start.published_at").alias("valid_from"),
            "valid_to",
        )
    )


def count_records_by_version(
    records: DataFrame, count_column: str = "record_count"
) -> DataFrame:
    return records.groupBy(*SNAPSHOT_KEY).agg(count("*").alias(count_column))


def summarize_tags(records: DataFrame, log: DataFrame) -> DataFrame:
    """Return the version, record count and known-value counts for each language and tag."""
    counts = records.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("record_count"), *known_counts(LOOKUP_FIELDS)
    )
    return get_tagged_versions(log).join(counts, SNAPSHOT_KEY, "left").fillna(0)


def summarize_versions(records: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize each stored version as a manifest of files, counts, totals and publish status."""
    entries = log.select(*SNAPSHOT_KEY, lit(True).alias("is_logged")).distinct()
    version_window = Window.partitionBy("version")
    return (
        count_records_by_version(records)
        .join(entries, SNAPSHOT_KEY, "left")
        .select(
            "version",
            "language",
            document_name("language").alias("file"),
            "record_count",
            col("is_logged").isNotNull().alias("published"),
            count("*").over(version_window).alias("total_languages"),
            F.sum("record_count").over(version_window).alias("total_records"),
            count("is_logged").over(version_window).alias("published_languages"),
        )
    )


def build_retention_report(
    records: DataFrame, log: DataFrame, retained: DataFrame
) -> DataFrame:
    """Report each stored or logged version's status and row counts before and after retention."""
    statuses = get_logged_versions(log).select(
        *SNAPSHOT_KEY, coalesce("tag", lit("expired")).alias("fate")
    )
    return (
        statuses.join(
            count_records_by_version(records, "rows_before"), SNAPSHOT_KEY, "full"
        )
        .join(count_records_by_version(retained, "rows_after"), SNAPSHOT_KEY, "left")
        .fillna({"fate": "unlogged", "rows_before": 0, "rows_after": 0})
    )
