"""DuckDB reference SQL for the data quality queries."""

from placebook.plans.fragments_sql import (
    CITIES,
    ENGLISH_NAMES,
    FETCHES,
    LABELS,
    LATEST,
    LOCATIONS,
    NAMES,
    RECORD_COLUMNS_SQL,
    POINTS,
    POPULATIONS,
    VALUE_COLUMNS,
    distance_km,
    known,
    links,
    whole,
)

RUN_COVERAGE = f"""
    SELECT run_id, language, count(*) AS cities, count({known("country")}) AS with_country,
        count({known("population")}) AS with_population,
        count({known("admin_region")}) AS with_admin_region,
        100 * with_country // cities AS country_pct,
        100 * with_population // cities AS population_pct,
        100 * with_admin_region // cities AS admin_region_pct
    FROM {FETCHES} GROUP BY run_id, language
"""

RUN_DRIFT = f"""
    WITH coverage AS ({RUN_COVERAGE}),
    grid AS (
        SELECT run_id, unnest((SELECT list(language) FROM languages)) AS language
        FROM (SELECT DISTINCT run_id FROM fetched_cities))
    SELECT g.run_id, g.language, coalesce(r.cities, 0) AS cities, b.run_id AS baseline_run_id,
        b.cities AS baseline_cities,
        greatest(b.country_pct - r.country_pct, b.population_pct - r.population_pct,
            b.admin_region_pct - r.admin_region_pct) AS worst_drop,
        CASE WHEN r.cities IS NULL THEN 'skipped' WHEN r.cities < 0.8 * b.cities THEN 'shrunk'
            WHEN worst_drop >= 20 THEN 'coverage_drop' ELSE 'ok' END AS verdict
    FROM grid g
    LEFT JOIN coverage r ON r.language = g.language AND r.run_id = g.run_id
    ASOF LEFT JOIN coverage b ON b.language = g.language AND b.run_id < g.run_id
"""

POPULATION_JUMPS = f"""
    SELECT *, population / previous_population AS ratio
    FROM (
        SELECT language, city_id, run_id, population, lag(run_id) OVER city AS previous_run_id,
            lag(population) OVER city AS previous_population
        FROM {FETCHES} WHERE population > 0
        WINDOW city AS (PARTITION BY language, city_id ORDER BY run_id))
    WHERE population >= 10::HUGEINT * previous_population
        OR 10::HUGEINT * population <= previous_population
"""

_BEST_TIERS = " UNION ALL ".join(
    f"""SELECT language, '{field}' AS field, min(tier) FILTER ({known(field)} IS NOT NULL) AS best
        FROM tiers GROUP BY language, city_id"""
    for field in VALUE_COLUMNS
)

FIELD_FRESHNESS = f"""
    WITH tiers AS (
        SELECT {RECORD_COLUMNS_SQL}, if(run_id = max(run_id) OVER (PARTITION BY language), 1, 2) AS tier
        FROM fetched_cities
        UNION ALL SELECT *, 3 FROM {LATEST})
    SELECT language, field, count(*) FILTER (best = 1) AS from_newest_run,
        count(*) FILTER (best = 2) AS from_older_run, count(*) FILTER (best = 3) AS from_snapshot,
        count(*) FILTER (best IS NULL) AS missing
    FROM ({_BEST_TIERS}) GROUP BY ALL
"""

LANGUAGE_CONFLICTS = f"""
    WITH held AS (
        SELECT *, count(*) OVER (PARTITION BY city_id, field, value) AS votes
        FROM (
            SELECT language, city_id, unnest(['latitude', 'longitude', 'population']) AS field,
                unnest([latitude, longitude, population::DOUBLE]) AS value
            FROM {LATEST})
        WHERE value <> 0)
    SELECT city_id, field, count(*) AS language_count, count(DISTINCT value) AS value_count,
        min(value) AS min_value, max(value) AS max_value, majority_value,
        string_agg(language, ',' ORDER BY language) FILTER (value <> majority_value) AS dissenting
    FROM (
        SELECT *, first(value) OVER (PARTITION BY city_id, field ORDER BY votes DESC, value DESC)
            AS majority_value
        FROM held)
    GROUP BY city_id, field, majority_value HAVING value_count > 1
"""

STALE_RECORDS = f"""
    SELECT language, city_id, city_name,
        CASE WHEN city_id NOT IN (SELECT subject FROM triples) THEN 'absent'
            WHEN city_id IN (SELECT source FROM {links("sameAs")}) THEN 'merged'
            WHEN city_id NOT IN {CITIES} THEN 'not_a_city'
            WHEN city_id NOT IN (SELECT city_id FROM {POINTS}) THEN 'no_point'
            ELSE 'no_label' END AS reason
    FROM {LATEST}
    WHERE NOT (city_id IN {CITIES} AND city_id IN (SELECT city_id FROM {POINTS})
        AND EXISTS (FROM {LABELS} WHERE entity_id = city_id AND lang IN (language, 'en')))
"""

_UNNEST_LANGUAGES = "unnest((SELECT list(language) FROM languages)) AS language"

EXTRACTION_FUNNEL = f"""
    WITH outcomes AS (
        SELECT language,
            CASE WHEN city_id NOT IN (SELECT city_id FROM {POINTS}) THEN 1
                WHEN EXISTS (FROM {LABELS} WHERE entity_id = city_id AND lang = language) THEN 2
                WHEN EXISTS (FROM {LABELS} WHERE entity_id = city_id AND lang = 'en') THEN 3
                ELSE 4 END AS outcome
        FROM (SELECT city_id, {_UNNEST_LANGUAGES} FROM {CITIES}))
    SELECT language, count(outcome) AS cities, count(*) FILTER (outcome = 1) AS no_point,
        count(*) FILTER (outcome = 2) AS own_label,
        count(*) FILTER (outcome = 3) AS english_fallback,
        count(*) FILTER (outcome = 4) AS no_label,
        100 * own_label // nullif(own_label + english_fallback, 0) AS own_pct
    FROM languages LEFT JOIN outcomes USING (language) GROUP BY language
"""

LARGEST_UNTRANSLATED = f"""
    SELECT language,
        (row_number() OVER (PARTITION BY language ORDER BY population DESC, city_id))::INT AS place,
        city_id, english_name, population
    FROM (
        SELECT city_id, name AS english_name, population, {_UNNEST_LANGUAGES}
        FROM {CITIES} JOIN {POPULATIONS} USING (city_id) JOIN {ENGLISH_NAMES} ON entity_id = city_id
        WHERE population > 0)
    ANTI JOIN {NAMES} ON entity_id = city_id AND lang = language
    QUALIFY place <= 100
"""

AMBIGUOUS_FACTS = f"""
    SELECT city_id, predicate, count(*) AS value_count, min(population) AS min_population,
        max(population) AS max_population
    FROM (
        SELECT DISTINCT subject AS city_id, predicate, {whole("object")} AS population
        FROM triples WHERE predicate = 'P1082' AND population IS NOT NULL
        UNION ALL SELECT city_id, 'P625', NULL FROM {POINTS}
        UNION ALL SELECT source, 'P17', NULL FROM {links("P17")}
        UNION ALL SELECT source, 'P131', NULL FROM {links("P131")})
    WHERE city_id IN {CITIES} GROUP BY city_id, predicate HAVING value_count > 1
"""

UNLABELLED_TARGETS = f"""
    SELECT predicate, target_id, cities,
        (SELECT count(*) FROM languages) - (
            SELECT count(DISTINCT lang) FROM {NAMES} JOIN languages ON lang = language
            WHERE entity_id = target_id) AS languages_missing,
        target_id IN (SELECT subject FROM triples) AS in_graph
    FROM (
        SELECT predicate, object AS target_id, count(DISTINCT subject) AS cities FROM triples
        WHERE predicate IN ('P17', 'P131') AND object IS NOT NULL AND subject IN {CITIES}
        GROUP BY ALL)
    WHERE target_id NOT IN (SELECT entity_id FROM {ENGLISH_NAMES})
"""

SUSPICIOUS_COORDINATES = f"""
    WITH placed AS (
        SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS usable,
            latitude = 0 AND longitude = 0 AS origin,
            {{'latitude': longitude, 'longitude': latitude}} AS swapped,
            (SELECT min(target) FROM {links("P17")} WHERE source = city_id) AS country_id
        FROM {CITIES} JOIN {LOCATIONS} USING (city_id)),
    centres AS (
        SELECT country_id, degrees(atan2(z, sqrt(x * x + y * y))) AS latitude,
            degrees(atan2(y, x)) AS longitude
        FROM (
            SELECT country_id, sum(cos(radians(latitude)) * cos(radians(longitude))) AS x,
                sum(cos(radians(latitude)) * sin(radians(longitude))) AS y,
                sum(sin(radians(latitude))) AS z
            FROM placed WHERE usable AND NOT origin GROUP BY ALL))
    SELECT city_id, p.country_id, p.latitude, p.longitude,
        CASE WHEN NOT usable THEN 'out_of_range' WHEN origin THEN 'origin'
            WHEN c.latitude IS NOT NULL AND {distance_km("p", "c")} > 3000 THEN 'far_from_country'
            END AS problem,
        c.latitude IS NOT NULL AND abs(p.longitude) <= 90 AND abs(p.latitude) <= 180 AND NOT origin
            AND {distance_km("swapped", "c")} <= 3000 AS swap_fixes
    FROM placed p LEFT JOIN centres c ON c.country_id = p.country_id
    WHERE problem IS NOT NULL
"""
