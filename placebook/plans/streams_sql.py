"""Expected output tables of the streaming jobs, in DuckDB SQL."""

from placebook.plans.fragments_sql import (
    FETCHES,
    LATEST,
    RECORD_COLUMNS_SQL,
    VALUE_COLUMNS,
    known,
)

_IS_LATE = "epoch_us(arrived_at) - epoch_us(fetched_at) > 3600e6"

_UPSERT_AGGREGATES = ", ".join(
    f"""coalesce(last({field} ORDER BY run_id NULLS FIRST) FILTER ({known(field)} IS NOT NULL),
        first({field} ORDER BY run_id NULLS FIRST)) AS {field}"""
    for field in VALUE_COLUMNS
)

UPSERTED_RECORDS = f"""
    SELECT {RECORD_COLUMNS_SQL} FROM (
        SELECT language, city_id, {_UPSERT_AGGREGATES}
        FROM (FROM fetched_cities UNION ALL BY NAME FROM {LATEST}) GROUP BY language, city_id)
"""

FETCH_ARCHIVE = f"SELECT run_id, fetched_at, {_IS_LATE} AS is_late, {RECORD_COLUMNS_SQL} FROM {FETCHES}"

HOURLY_COVERAGE = f"""
    SELECT language, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
        count(*) AS records, count({known("country")}) AS with_country,
        count({known("population")}) AS with_population,
        count({known("admin_region")}) AS with_admin_region,
        count(*) FILTER ({_IS_LATE}) AS late_records
    FROM {FETCHES} GROUP BY ALL
"""

NEW_CITIES = f"""
    SELECT city_id, city_name, fetched_at AS first_fetched_at, run_id AS first_run_id,
        language AS first_language, count(DISTINCT language) OVER city AS language_count,
        count(DISTINCT run_id) OVER city AS run_count
    FROM {FETCHES} WHERE city_id NOT IN (SELECT city_id FROM {LATEST})
    WINDOW city AS (PARTITION BY city_id)
    QUALIFY row_number() OVER (city ORDER BY fetched_at, run_id, language) = 1
"""

_TRACKED_VALUES = " UNION ALL ".join(
    f"""SELECT language, city_id, '{field}' AS field, run_id, {known(field)}::VARCHAR AS new_value
        FROM {FETCHES}"""
    for field in ("city_name", "country", "admin_region", "population")
)

CITY_CHANGES = f"""
    SELECT *, lag(run_id) OVER history AS old_run_id, lag(new_value) OVER history AS old_value
    FROM ({_TRACKED_VALUES}) WHERE new_value IS NOT NULL
    WINDOW history AS (PARTITION BY language, city_id, field ORDER BY run_id)
    QUALIFY old_value <> new_value
"""
