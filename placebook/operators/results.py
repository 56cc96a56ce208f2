"""Clean the query service's result rows and assemble them into the gazetteer.

Result rows contain strings and a sequence number, `ord`, used for deduplication. Core rows have
`city`, `label`, `lat` and `lon`; rows from the lookup passes have `city` and `raw_value`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from placebook.algorithms.skew import join_skewed
from placebook.functions.numbers import parse_double, parse_population
from placebook.functions.text import is_blank, local_name, non_blank, strip
from placebook.functions.values import null_field
from placebook.schemas import CORE_PASS, FIELDS, KEY, LOOKUP_PASSES, REQUIRED_FIELDS


def combine_results(core: DataFrame, lookups: DataFrame) -> DataFrame:
    """Union core and lookup rows, with `pass_name` identifying the source of each row."""
    core_rows = core.withColumn("pass_name", lit(CORE_PASS))
    return core_rows.unionByName(lookups, allowMissingColumns=True)


def assemble_gazetteer(results: DataFrame) -> DataFrame:
    """Build one record per language and city that has a valid core row.

    All core fields come from the last valid core row; each lookup field takes its last valid value.
    This is a single aggregation with no join, so duplicates and arrival order do not affect the
    output and `results` may be a streaming DataFrame.
    """
    pass_name = col("pass_name")
    is_core = pass_name == CORE_PASS
    lookup_columns = {
        field: when(pass_name == name, _get_parser(field)("raw_value"))
        for name, field in LOOKUP_PASSES.items()
    }
    parsed = results.withColumns(lookup_columns).select(
        "ord",
        "language",
        is_core.alias("is_core"),
        when(is_core, strip("city")).otherwise(col("city")).alias("city"),
        *_parse_core_values(),
        *lookup_columns,
    )
    has_point = col("latitude").isNotNull() & col("longitude").isNotNull()
    is_valid = col("is_core") & (col("city") != "") & has_point
    core = when(is_valid, struct("city_name", "latitude", "longitude"))
    return (
        parsed.groupBy(local_name("city").alias("city_id"), "language")
        .agg(
            _last_non_null(core).alias("core"),
            *(_last_non_null(col(field)).alias(field) for field in lookup_columns),
        )
        .filter(col("core").isNotNull())
        .select("*", "core.*", null_field("country_code"))
        .select(*FIELDS)
    )


def core_city_id() -> Column:
    """Extract the city id from a core row."""
    return local_name(strip("city"))


def core_reject_reason() -> Column:
    """Return a core row's rejection reason, or null if it is valid."""
    return (
        when(is_blank("city"), "blank_key")
        .when(parse_double("lat").isNull(), "bad_latitude")
        .when(parse_double("lon").isNull(), "bad_longitude")
    )


def parse_core_records(core: DataFrame) -> DataFrame:
    """Parse valid core rows into typed records, keeping `ord`. Optional fields are set to null."""
    null_columns = (
        null_field(field) for field in FIELDS if field not in REQUIRED_FIELDS
    )
    return (
        core.filter(core_reject_reason().isNull())
        .select(
            "ord",
            "language",
            core_city_id().alias("city_id"),
            *_parse_core_values(),
            *null_columns,
        )
        .select("ord", *FIELDS)
    )


def deduplicate_keep_last(records: DataFrame) -> DataFrame:
    """Deduplicate by language and city, keeping the entire record with the highest `ord`."""
    value_fields = [field for field in FIELDS if field not in KEY]
    latest = records.groupBy(*KEY).agg(
        _last_non_null(struct(*value_fields)).alias("last")
    )
    return latest.select(*KEY, "last.*").select(*FIELDS)


def get_last_valid_values(lookups: DataFrame) -> DataFrame:
    """Return each lookup's last valid value, with counts of valid rows and distinct values."""
    lookup_key = ["language", "pass_name", "city_id"]
    value_stats = (
        lookups.filter(~is_blank("city"))
        .withColumns({"city_id": _lookup_city_id(), "value": _clean_lookup_value()})
        .groupBy(*lookup_key, "value")
        .agg(F.max("ord").alias("ord"), count("value").alias("usable_rows"))
        .filter(col("usable_rows") > 0)
    )
    return value_stats.groupBy(*lookup_key).agg(
        max_by("value", "ord").alias("kept_value"),
        F.max("ord").alias("kept_ord"),
        F.sum("usable_rows").alias("usable_rows"),
        count("*").alias("distinct_values"),
    )


def get_rejected_rows(core: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return rows rejected during cleaning, with all their columns plus `origin` and `reason`."""
    known_cities = (
        parse_core_records(core)
        .select(*KEY)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    reject_reason = (
        when(col("is_known").isNull(), "unknown_city")
        .when(is_blank("raw_value"), "blank_value")
        .when(_clean_lookup_value().isNull(), "bad_population")
    )
    checked_core = core.select(
        lit("core").alias("origin"), "*", core_reject_reason().alias("reason")
    )
    checked_lookups = join_skewed(
        lookups.withColumn("city_id", _lookup_city_id()), known_cities, KEY, "left"
    ).select(
        lit("lookup").alias("origin"), *lookups.columns, reject_reason.alias("reason")
    )
    return checked_core.unionByName(checked_lookups, allowMissingColumns=True).filter(
        col("reason").isNotNull()
    )


def count_lookup_gaps(core: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count cities with missing, blank-only and non-blank lookup results per language and pass."""
    valid_core = parse_core_records(core).select(
        *KEY, lit(CORE_PASS).alias("pass_name"), lit(True)
    )
    lookup_results = lookups.filter(col("pass_name").isin(*LOOKUP_PASSES)).select(
        "language", _lookup_city_id(), "pass_name", ~is_blank("raw_value")
    )
    # Per city and pass: null if there are no rows, false if all values are blank, otherwise true.
    lookup_status = (
        valid_core.union(lookup_results)
        .toDF(*KEY, "pass_name", "has_value")
        .groupBy(*KEY)
        .agg(
            *(
                bool_or(when(col("pass_name") == name, col("has_value"))).alias(name)
                for name in (CORE_PASS, *LOOKUP_PASSES)
            )
        )
        .filter(CORE_PASS)
        .unpivot("language", list(LOOKUP_PASSES), "pass_name", "has_value")
    )
    has_value = col("has_value")
    return lookup_status.groupBy("language", "pass_name").agg(
        count("*").alias("cities"),
        count_if(has_value.isNull()).alias("unanswered"),
        count_if(~has_value).alias("answered_blank"),
        count_if(has_value).alias("answered_value"),
    )


def _lookup_city_id() -> Column:
    """Extract the city id from a lookup row. Unlike in core rows, whitespace is not stripped."""
    return local_name("city")


def _parse_core_values() -> list[Column]:
    return [
        coalesce(strip("label"), lit("")).alias("city_name"),
        parse_double("lat").alias("latitude"),
        parse_double("lon").alias("longitude"),
    ]


def _get_parser(field: str) -> Callable[[str], Column]:
    return parse_population if field == "population" else non_blank


def _clean_lookup_value() -> Column:
    """Return the lookup value as a string, or null if it is blank or an invalid population."""
    population = parse_population("raw_value").cast("string")
    return when(col("pass_name") == "population", population).otherwise(
        non_blank("raw_value")
    )


def _last_non_null(value: Column) -> Column:
    """Return the non-null `value` with the highest `ord` in a group."""
    return max_by(value, when(value.isNotNull(), col("ord")))
