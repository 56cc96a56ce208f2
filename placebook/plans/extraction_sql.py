"""DuckDB reference SQL for the extraction queries."""

from placebook.plans.fragments_sql import (
    CITIES,
    LABELS,
    LATEST,
    LOCATIONS,
    POINTS,
    POPULATIONS,
    known,
    linked_labels,
    links,
    non_blank,
    strip,
)

GAZETTEER = f"""
    WITH named AS (
        SELECT language, city_id, {strip("label")} AS city_name, latitude, longitude
        FROM {CITIES} JOIN {LOCATIONS} USING (city_id)
        JOIN {LABELS} ON entity_id = city_id
        JOIN languages ON lang IN (language, 'en')
        QUALIFY row_number() OVER (
            PARTITION BY language, city_id ORDER BY lang = language DESC, city_name DESC) = 1)
    SELECT city_id, city_name, language, latitude, longitude, country.name AS country,
        NULL::VARCHAR AS country_code, admin.name AS admin_region, population
    FROM named
    LEFT JOIN {linked_labels("named", "P17")} country USING (language, city_id)
    LEFT JOIN {linked_labels("named", "P131")} admin USING (language, city_id)
    LEFT JOIN {POPULATIONS} USING (city_id)
"""

CORE_ROWS = f"""
    SELECT language, city_id, label, lang AS label_lang, latitude, longitude
    FROM {CITIES} JOIN {POINTS} USING (city_id)
    JOIN {LABELS} ON entity_id = city_id
    JOIN languages ON lang IN (language, 'en')
"""

CITY_SUBGRAPH = f"""
    WITH own AS (FROM triples WHERE subject IN {CITIES} AND object IS NOT NULL)
    FROM own
    WHERE predicate IN ('P625', 'P17', 'P1082', 'P131') OR (predicate = 'P31' AND object = 'Q515')
    UNION
    FROM triples
    WHERE predicate = 'label' AND object IS NOT NULL
        AND (lang = 'en' OR lang IN (SELECT language FROM languages))
        AND (subject IN {CITIES}
            OR subject IN (SELECT object FROM own WHERE predicate IN ('P17', 'P131')))
"""

COUNTRY_CODES = f"""
    SELECT city_id, target AS country_id, {non_blank("code.object")} AS country_code
    FROM {CITIES}
    LEFT JOIN {links("P17")} ON source = city_id
    LEFT JOIN (FROM triples WHERE predicate = 'P297') code ON code.subject = target
    QUALIFY row_number() OVER (
        PARTITION BY city_id ORDER BY country_code DESC NULLS LAST, country_id DESC) = 1
"""


def backfill_sql(relation: str) -> str:
    return f"""
        SELECT city_id, city_name, language, latitude, longitude,
            coalesce({known("country", "r.")}, c.name, r.country) AS country, country_code,
            coalesce({known("admin_region", "r.")}, a.name, r.admin_region) AS admin_region,
            coalesce({known("population", "r.")}, p.population, r.population) AS population,
            ({known("country", "r.")} IS NULL AND c.name IS NOT NULL)::INT
            + ({known("admin_region", "r.")} IS NULL AND a.name IS NOT NULL)::INT
            + ({known("population", "r.")} IS NULL AND p.population IS NOT NULL)::INT
            AS filled_fields
        FROM {relation} r
        LEFT JOIN {linked_labels(relation, "P17")} c USING (language, city_id)
        LEFT JOIN {linked_labels(relation, "P131")} a USING (language, city_id)
        LEFT JOIN (FROM {POPULATIONS} WHERE population <> 0) p USING (city_id)
    """


BACKFILLED_SNAPSHOTS = backfill_sql(LATEST)
