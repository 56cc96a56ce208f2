"""DuckDB reference SQL for the hierarchy queries, traversing every path one edge at a time."""

from placebook.plans.fragments_sql import (
    CITIES,
    ENGLISH_NAMES,
    LATEST,
    POPULATIONS,
    links,
)


def _transitive_closure(edges: str) -> str:
    """Select all source-target pairs connected by one or more `edges`, with minimum hop counts."""
    return f"""(
        WITH RECURSIVE edges AS MATERIALIZED (FROM {edges}),
        paths AS (
            SELECT source, target, [target] AS visited FROM edges
            UNION ALL
            SELECT p.source, e.target, list_append(visited, e.target)
            FROM paths p JOIN edges e ON e.source = p.target
            WHERE NOT list_contains(visited, e.target))
        SELECT source, target, min(len(visited))::INT AS hops FROM paths GROUP BY ALL)"""


_CONTAINMENT = _transitive_closure(links("P131"))

CITIES_WITH_SUBCLASSES = f"""
    WITH classes AS (
        SELECT source AS class_id, hops AS depth
        FROM {_transitive_closure(links("P279"))} WHERE target = 'Q515'
        UNION ALL SELECT 'Q515', 0)
    SELECT source AS city_id, class_id, depth, name AS english_name
    FROM {links("P31")} JOIN classes ON class_id = target
    LEFT JOIN {ENGLISH_NAMES} ON entity_id = source
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY depth, class_id) = 1
"""

CITY_ANCESTORS = f"""
    SELECT source AS city_id, target AS ancestor_id, hops, name AS ancestor_name,
        target NOT IN (SELECT source FROM {links("P131")}) AS is_top
    FROM {_CONTAINMENT} LEFT JOIN {ENGLISH_NAMES} ON entity_id = target
    WHERE source IN {CITIES} AND source <> target
"""

COUNTRIES_FROM_REGIONS = f"""
    WITH nearest AS (
        SELECT up.source AS city_id, hops, stated.target AS country_id
        FROM {_CONTAINMENT} up JOIN {links("P17")} stated ON stated.source = up.target
        QUALIFY hops = min(hops) OVER (PARTITION BY up.source))
    SELECT city_id, min(country_id) AS country_id, min(hops) AS hops,
        count(DISTINCT country_id) AS candidates
    FROM {CITIES} LEFT JOIN nearest USING (city_id)
    WHERE city_id NOT IN (SELECT source FROM {links("P17")}) GROUP BY city_id
"""

REGION_TOTALS = f"""
    SELECT ancestor_id AS region_id, count(*) AS cities,
        count(*) FILTER (hops = 1) AS direct_cities,
        count(population) AS with_population,
        coalesce(sum(population), 0)::BIGINT AS total_population
    FROM ({CITY_ANCESTORS}) LEFT JOIN (FROM {POPULATIONS} WHERE population > 0) USING (city_id)
    GROUP BY ancestor_id
"""

REGION_CYCLES = f"""
    WITH reach AS MATERIALIZED (FROM {_CONTAINMENT})
    SELECT there.source AS entity_id, min(there.target) AS group_id, count(*) AS group_size
    FROM reach there JOIN reach back ON back.source = there.target AND back.target = there.source
    GROUP BY there.source
"""

_SUCCESSORS = (
    f"(SELECT source, min(target) AS target FROM {links('sameAs')} GROUP BY ALL)"
)

MERGED_IDS = f"""
    SELECT source AS city_id, final.target AS final_id, hops,
        coalesce(final.target IN {CITIES}, false) AS final_is_city,
        coalesce(final.target IN (SELECT city_id FROM {LATEST}), false) AS final_is_published
    FROM {_SUCCESSORS}
    LEFT JOIN (
        FROM {_transitive_closure(_SUCCESSORS)} WHERE target NOT IN (SELECT source FROM {_SUCCESSORS})
    ) final USING (source)
    WHERE source IN (SELECT city_id FROM {LATEST})
"""
