"""Expected results of the individual pipeline steps, in DuckDB SQL."""

from placebook.plans import fragments_sql as sql
from placebook.plans.extraction_sql import backfill_sql
from placebook.plans.fragments_sql import (
    CITIES,
    FETCHES,
    LABELS,
    LATEST,
    LATEST_FETCH,
    TAGGED,
)

EXTRACTED_PREDICATES = """
    SELECT * FROM triples
    WHERE predicate IN ('P31', 'P625', 'label', 'P17', 'P1082', 'P131') AND object IS NOT NULL
"""

LABELS_PER_LANGUAGE = """
    SELECT language, position, count(object) AS labels
    FROM languages LEFT JOIN triples ON lang = language AND predicate = 'label' GROUP BY ALL
"""

CITY_IDS = f"SELECT * FROM {CITIES}"

LISTED_LABELS = """
    SELECT * FROM triples WHERE predicate = 'label' AND object IS NOT NULL
        AND (lang = 'en' OR lang IN (SELECT language FROM languages))
"""

LABEL_LANGUAGE_FANOUT = f"""
    SELECT language, entity_id AS city_id, label, lang AS label_lang
    FROM {LABELS} JOIN languages ON lang IN (language, 'en') WHERE entity_id IN {CITIES}
"""

CITY_LINKS = f"""
    SELECT DISTINCT subject AS city_id, predicate, object AS target_id FROM triples
    WHERE predicate IN ('P17', 'P131') AND object IS NOT NULL AND subject IN {CITIES}
"""

PARSED_POINTS = f"""
    SELECT subject, object, if(x IS NULL, NULL, y) AS latitude, if(y IS NULL, NULL, x) AS longitude
    FROM (
        SELECT *, {sql.point_coordinate("object", 1)} AS x, {sql.point_coordinate("object", 2)} AS y
        FROM triples WHERE predicate = 'P625' AND object IS NOT NULL)
"""

ENRICHED_COUNTRIES = (
    f"SELECT language, city_id, country FROM ({backfill_sql(LATEST_FETCH)})"
)
ENRICHED_POPULATIONS = (
    f"SELECT language, city_id, population FROM ({backfill_sql(LATEST_FETCH)})"
)
ENRICHED_REGIONS = (
    f"SELECT language, city_id, admin_region FROM ({backfill_sql(LATEST_FETCH)})"
)

NORMALIZED_BODIES = """
    SELECT response_id,
        replace(replace(body, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS body
    FROM responses
"""

STRIPPED_LABELS = f"SELECT ord, {sql.strip('label')} AS label FROM core_results"

CORE_IDS = (
    f"SELECT ord, {sql.local_name(sql.strip('city'))} AS city_id FROM core_results"
)

PARSED_COORDINATES = f"""
    SELECT ord, {sql.number("lat")} AS latitude, {sql.number("lon")} AS longitude FROM core_results
"""

PARSED_POPULATIONS = f"""
    SELECT ord, {sql.whole("raw_value")} AS population
    FROM lookup_results WHERE pass_name = 'population'
"""

KEYED_CORE_ROWS = f"SELECT * FROM core_results WHERE {sql.strip('city')} <> ''"

VALID_CORE_ROWS = f"""
    {KEYED_CORE_ROWS} AND {sql.number("lat")} IS NOT NULL AND {sql.number("lon")} IS NOT NULL
"""

NON_BLANK_LOOKUP_ROWS = (
    f"SELECT * FROM lookup_results WHERE {sql.strip('raw_value')} <> ''"
)

LATEST_RECORDS = f"SELECT * FROM {LATEST}"

AFFECTED_SNAPSHOTS = (
    f"{LATEST_RECORDS} WHERE language IN (SELECT language FROM {LATEST_FETCH})"
)

_OLD_KEYS = f"SELECT language, city_id FROM {LATEST}"
_NEW_KEYS = f"SELECT language, city_id FROM {LATEST_FETCH}"

ALL_KEYS = f"{_OLD_KEYS} UNION {_NEW_KEYS}"
MATCHED_KEYS = f"{_OLD_KEYS} INTERSECT {_NEW_KEYS}"
ADDED_KEYS = f"{_NEW_KEYS} EXCEPT {_OLD_KEYS}"
RETAINED_KEYS = f"{_OLD_KEYS} EXCEPT {_NEW_KEYS}"

_MATCHED = f"{sql.merged(LATEST, LATEST_FETCH)} SEMI JOIN ({MATCHED_KEYS}) USING (language, city_id)"

MERGED_VALUES = f"""
    SELECT language, city_id, city_name, country, country_code, admin_region, population
    FROM {_MATCHED}
"""

MERGED_COORDINATES = f"SELECT language, city_id, latitude, longitude FROM {_MATCHED}"

RECORD_NUMBERS = f"""
    SELECT language, city_id,
        row_number() OVER (PARTITION BY language ORDER BY city_id) AS record_no
    FROM {LATEST}
"""

RUN_LANGUAGES = f"""
    SELECT run_id, language, language || '_cities.json' AS file, count(*) AS record_count,
        {sql.format_timestamp("min(fetched_at)")} AS fetched_at
    FROM {FETCHES} GROUP BY run_id, language
"""

RUN_TOTALS = f"""
    SELECT run_id, count(DISTINCT language) AS total_languages, count(*) AS total_records
    FROM {FETCHES} GROUP BY run_id
"""

SNAPSHOT_PERCENTAGES = f"""
    SELECT language, 100 * count({sql.known("country")}) // count(*) AS country_pct,
        100 * count({sql.known("population")}) // count(*) AS population_pct,
        100 * count({sql.known("admin_region")}) // count(*) AS admin_region_pct
    FROM {LATEST} GROUP BY language
"""

FETCH_TIMESTAMPS = f"""
    SELECT run_id, language, city_id, {sql.format_timestamp("fetched_at")} AS fetched_at FROM {FETCHES}
"""

SNAPSHOT_NAMES = f"""
    SELECT DISTINCT language, tag, language || '_cities.json' AS file,
        'gazetteer/' || language || ':' || tag AS address
    FROM {TAGGED}
"""
