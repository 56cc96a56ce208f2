"""Select weekly fetch runs and validate them before merging.

A fetched record may be delivered any number of times. Deduplication uses aggregation, so even
heavily duplicated keys are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from placebook.functions.numbers import floor_divide
from placebook.functions.text import text_array
from placebook.functions.values import is_known
from placebook.operators.coverage import coverage
from placebook.schemas import FETCH_KEY, FIELDS, KEY, LOOKUP_FIELDS, VALUE_FIELDS

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"


def get_latest_run_id(fetched: DataFrame) -> int | None:
    return fetched.agg(F.max("run_id")).first()[0]


def get_raw_run_records(fetched: DataFrame, run_id: int | None = None) -> DataFrame:
    """Return a run's records, including duplicates. Defaults to the latest run."""
    target_run_id = (
        fetched.select(F.max("run_id")).scalar() if run_id is None else lit(run_id)
    )
    return fetched.filter(col("run_id") == target_run_id).select(*FIELDS)


def get_distinct_run_records(
    fetched: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Return a run's records, deduplicated by key. Defaults to the latest run."""
    return get_raw_run_records(fetched, run_id).dropDuplicates(KEY)


def is_late() -> Column:
    """Check whether a record first arrived more than an hour after it was fetched."""
    return col("arrived_at") > col("fetched_at") + expr(LATE_ARRIVAL_THRESHOLD)


def compute_run_coverage(fetched: DataFrame) -> DataFrame:
    """Compute country, population and region coverage per run and language."""
    return coverage(
        fetched.select(*FETCH_KEY, *LOOKUP_FIELDS).distinct(), "run_id", "language"
    )


def detect_run_drift(
    fetched: DataFrame,
    languages: Sequence[str],
    min_size_pct: int = 80,
    max_drop: int = 20,
) -> DataFrame:
    """Compare each run and language with its baseline, the language's previous non-empty run.

    The verdict is `skipped` if there are no records, `shrunk` below `min_size_pct` of the baseline
    size, `coverage_drop` if a field's coverage fell by at least `max_drop` points, otherwise `ok`.
    """
    pct_cols = [f"{field}_pct" for field in LOOKUP_FIELDS]
    language = col("language")
    metrics = struct("run_id", "cities", *pct_cols)
    language_entry = when(language.isin(list(languages)), struct(language, metrics))
    run_metrics = (
        compute_run_coverage(fetched)
        .groupBy("run_id")
        .agg(map_from_entries(collect_list(language_entry)).alias("by_language"))
        .withColumn("language", explode(text_array(languages)))
        .select("run_id", language, col("by_language")[language].alias("run"))
    )

    language_window = Window.partitionBy(language).orderBy("run_id")
    prior_runs_window = language_window.rowsBetween(Window.unboundedPreceding, -1)
    run, baseline = col("run"), col("baseline")
    worst_drop = greatest(*(baseline[column] - run[column] for column in pct_cols))
    verdict = (
        when(run.isNull(), "skipped")
        .when(run.cities * 100 < baseline.cities * min_size_pct, "shrunk")
        .when(worst_drop >= max_drop, "coverage_drop")
        .otherwise("ok")
    )
    return run_metrics.withColumn(
        "baseline", last(run, ignorenulls=True).over(prior_runs_window)
    ).select(
        "run_id",
        language,
        coalesce(run.cities, lit(0)).alias("cities"),
        baseline.run_id.alias("baseline_run_id"),
        baseline.cities.alias("baseline_cities"),
        worst_drop.alias("worst_drop"),
        verdict.alias("verdict"),
    )


def detect_population_jumps(fetched: DataFrame, factor: int = 10) -> DataFrame:
    """Find records whose population grew or shrank at least `factor`-fold from its prior value."""
    city_window = Window.partitionBy(*KEY).orderBy("run_id")
    population = col("population")
    previous = col("previous_population")
    # Dividing the larger value is exact for integers and, unlike multiplying, cannot overflow.
    scaled_max = floor_divide(greatest(population, previous), lit(factor))
    return (
        fetched.filter(population > 0)
        .select(*KEY, "run_id", population)
        .distinct()
        .withColumn("previous_run_id", lag("run_id").over(city_window))
        .withColumn("previous_population", lag(population).over(city_window))
        .filter(previous.isNotNull() & (scaled_max >= least(population, previous)))
        .withColumn("ratio", population / previous)
    )


def compute_field_freshness(fetched: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count values by source per language and field, as if all runs were merged into `snapshot`."""
    run_id = col("run_id")

    def aggregate_provenance(field: str) -> Column:
        return struct(
            F.max(when(is_known(field), run_id)).alias("known_in_run"),
            bool_or(is_known(field)).alias("is_known"),
        ).alias(field)

    provenance_counts = (
        fetched.select(run_id, *FIELDS)
        .unionByName(snapshot, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(F.max(run_id).alias("run_id"), *map(aggregate_provenance, VALUE_FIELDS))
        .unpivot(["language", "run_id"], VALUE_FIELDS, "field", "knowledge")
        .select("language", "run_id", "field", "knowledge.*")
        .groupBy("language", "field", "known_in_run", "is_known")
        .agg(count("*").alias("cities"), F.max(run_id).alias("run_id"))
        .withColumn("newest_run", F.max(run_id).over(Window.partitionBy("language")))
    )

    value_source = (
        when(col("known_in_run") == col("newest_run"), "from_newest_run")
        .when(col("known_in_run").isNotNull(), "from_older_run")
        .when(col("is_known"), "from_snapshot")
        .otherwise("missing")
    )
    return provenance_counts.groupBy("language", "field").agg(
        *(
            F.sum(when(value_source == source, col("cities")).otherwise(0)).alias(
                source
            )
            for source in (
                "from_newest_run",
                "from_older_run",
                "from_snapshot",
                "missing",
            )
        )
    )
