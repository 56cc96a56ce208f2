"""Streaming tables built from the weekly fetches, tolerating late and duplicate records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from placebook.functions.naming import utc_hour
from placebook.functions.values import known, known_counts
from placebook.operators.fetches import is_late
from placebook.schemas import FETCH_KEY, FIELDS, KEY, LOOKUP_FIELDS, RECORD_SCHEMA
from placebook.streaming import runtime
from placebook.streaming.live_table import LiveTable

# Fields included in the change feed.
_TRACKED_FIELDS = ("city_name", "country", "admin_region", "population")


class FetchArchive:
    """Archive that stores each fetched record exactly once, partitioned by run."""

    _SCHEMA = f"run_id bigint, fetched_at timestamp, is_late boolean, {RECORD_SCHEMA}"
    _COLUMNS = ("run_id", "fetched_at", "is_late", *FIELDS)

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._table = f"{folder}/table"

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        records_df = stream_df.withColumn("is_late", is_late()).select(*self._COLUMNS)
        writer = runtime.deduplicate_stream(
            records_df, FETCH_KEY
        ).writeStream.partitionBy("run_id")
        writer = writer.format("parquet").option("path", self._table)
        return runtime.start(self._spark, writer, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(self._SCHEMA)
            .parquet(self._table)
            .select(*self._COLUMNS)
        )


class HourlyCoverage(LiveTable):
    """Counts of records, known field values and late arrivals per language and fetch hour."""

    schema = (
        "language string, hour_start timestamp, records bigint, with_country bigint, "
        "with_population bigint, with_admin_region bigint, late_records bigint"
    )
    key = ("language", "hour_start")

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        records_df = stream_df.select(
            *FETCH_KEY,
            *LOOKUP_FIELDS,
            utc_hour("fetched_at").alias("hour_start"),
            is_late().alias("is_late"),
        )
        return (
            runtime.deduplicate_stream(records_df, FETCH_KEY)
            .groupBy(*self.key)
            .agg(
                count("*").alias("records"),
                *known_counts(LOOKUP_FIELDS),
                count_if("is_late").alias("late_records"),
            )
        )


class NewCities(LiveTable):
    """Fetched cities that do not appear in `published_df` in any language."""

    schema = (
        "city_id string, city_name string, first_fetched_at timestamp, first_run_id bigint, "
        "first_language string, language_count bigint, run_count bigint"
    )
    key = ("city_id",)

    def __init__(self, spark: SparkSession, folder: str, published_df: DataFrame):
        super().__init__(spark, folder)
        self._published_ids = published_df.select("city_id").distinct()

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        sort_cols = (
            col(key).alias(f"first_{key}")
            for key in ("fetched_at", "run_id", "language")
        )
        unpublished_df = stream_df.join(self._published_ids, "city_id", "left_anti")
        # The sets collected per city are bounded by the number of languages and weekly runs.
        city_stats_df = unpublished_df.groupBy("city_id").agg(
            F.min(struct(*sort_cols, "city_name")).alias("first"),
            size(collect_set("language")).cast("bigint").alias("language_count"),
            size(collect_set("run_id")).cast("bigint").alias("run_count"),
        )
        return city_stats_df.select("*", "first.*")


class CityChanges(LiveTable):
    """Change feed of field values that differ from the previous run, skipping unknown values.

    A late record can add, update or retract changes anywhere in a city's history, so the state
    keeps one entry per city and run, and a city's changes are stored and replaced together.
    """

    schema = """
        language string, city_id string,
        changes array<struct<
            field: string, run_id: bigint, new_value: string,
            old_run_id: bigint, old_value: string>>
    """
    key = KEY

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        run_entry = struct(
            "run_id",
            *(known(field).cast("string").alias(field) for field in _TRACKED_FIELDS),
        )
        history_df = stream_df.groupBy(*KEY).agg(
            sort_array(collect_set(run_entry)).alias("runs")
        )
        changes = concat(
            *(_detect_field_changes(col("runs"), field) for field in _TRACKED_FIELDS)
        )
        return history_df.withColumn("changes", changes)

    def read(self) -> DataFrame:
        return super().read().select(*KEY, inline("changes"))


def _detect_field_changes(runs: Column, field: str) -> Column:
    non_null_runs = F.filter(runs, lambda run: run[field].isNotNull())
    consecutive_pairs = zip_with(
        non_null_runs,
        F.slice(non_null_runs, 2, size(runs)),
        lambda old, new: struct(
            lit(field).alias("field"),
            new["run_id"].alias("run_id"),
            new[field].alias("new_value"),
            old["run_id"].alias("old_run_id"),
            old[field].alias("old_value"),
        ),
    )
    return F.filter(
        consecutive_pairs, lambda pair: pair["new_value"] != pair["old_value"]
    )
