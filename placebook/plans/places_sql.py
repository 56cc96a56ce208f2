"""Brute-force DuckDB reference SQL for the place queries. Only suitable for small tables."""

from placebook.plans.fragments_sql import (
    CITIES,
    NAMES,
    POPULATIONS,
    VALID_LOCATIONS,
    distance_km,
    links,
    lower,
)

_CITY_LOCATIONS = f"(FROM {VALID_LOCATIONS} WHERE city_id IN {CITIES})"

_NORMALIZED_NAMES = f"""(SELECT DISTINCT entity_id AS city_id, {lower("name")} AS name
    FROM {NAMES} WHERE lang = 'en' AND entity_id IN {CITIES})"""


def _connected_components(points: str) -> str:
    """Build SQL that maps each city to the minimum city ID in its connected component.

    Edges connect cities that share a name and are within 5 km of each other.
    """
    return f"""(
        WITH RECURSIVE points AS MATERIALIZED (FROM {points}),
        near AS MATERIALIZED (
            SELECT a.city_id AS source, b.city_id AS target
            FROM points a
            JOIN points b ON b.latitude BETWEEN a.latitude - 0.05 AND a.latitude + 0.05
            WHERE a.name = b.name AND {distance_km("a", "b")} <= 5),
        reach AS (
            SELECT city_id, city_id AS root FROM points
            UNION
            SELECT target, root FROM reach JOIN near ON source = city_id WHERE root < target)
        SELECT city_id, min(root) AS root FROM reach GROUP BY ALL)"""


NEAREST_CITIES = f"""
    SELECT e.city_id AS entity_id, near.city_id, distance_km
    FROM (FROM {VALID_LOCATIONS} WHERE city_id NOT IN {CITIES}) e
    LEFT JOIN (
        SELECT e.city_id AS entity_id, c.city_id, {distance_km("e", "c")} AS distance_km
        FROM {VALID_LOCATIONS} e
        JOIN {_CITY_LOCATIONS} c ON c.latitude BETWEEN e.latitude - 0.5 AND e.latitude + 0.5
        WHERE distance_km <= 50
        QUALIFY row_number() OVER (PARTITION BY e.city_id ORDER BY distance_km, c.city_id) = 1
    ) near ON near.entity_id = e.city_id
"""

DUPLICATE_CLUSTERS = f"""
    SELECT city_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size
    FROM {_connected_components(f"(FROM {_CITY_LOCATIONS} JOIN {_NORMALIZED_NAMES} USING (city_id))")}
    QUALIFY cluster_size > 1
"""

_NONZERO_LOCATIONS = f"(SELECT *, '' AS name FROM {_CITY_LOCATIONS} WHERE latitude <> 0 OR longitude <> 0)"

AGGLOMERATIONS = f"""
    SELECT city_id, root AS agglomeration_id, count(*) OVER whole AS cities,
        coalesce(sum(population) OVER whole, 0)::BIGINT AS total_population
    FROM {_connected_components(_NONZERO_LOCATIONS)}
    LEFT JOIN (FROM {POPULATIONS} WHERE population > 0) USING (city_id)
    WINDOW whole AS (PARTITION BY root)
"""

SIMILAR_NAMES = f"""
    WITH tokens AS (
        SELECT *, count(*) OVER (PARTITION BY country_id, name) AS size
        FROM (
            SELECT DISTINCT country_id, name, substring(name, place, 3) AS trigram
            FROM (
                SELECT target AS country_id, name, unnest(range(1, length(name) - 1)) AS place
                FROM {_NORMALIZED_NAMES} JOIN {links("P17")} ON source = city_id)))
    SELECT country_id, a.name AS name_a, b.name AS name_b,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM tokens a JOIN tokens b USING (country_id, trigram) WHERE a.name < b.name
    GROUP BY country_id, a.name, b.name, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
