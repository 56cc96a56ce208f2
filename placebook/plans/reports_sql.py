"""DuckDB reference SQL for the report queries."""

from placebook.plans.fragments_sql import LATEST, lower, strip

_FIRST_POINT = """ORDER BY position) FILTER (
    latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)"""

MULTILINGUAL_CITIES = f"""
    SELECT city_id, count(*) AS language_count,
        coalesce(
            list({{'language': language, 'name': city_name}} ORDER BY position)
                FILTER (city_name <> ''),
            []) AS names,
        count(DISTINCT nullif(city_name, '')) AS distinct_names,
        first(latitude {_FIRST_POINT}) AS latitude, first(longitude {_FIRST_POINT}) AS longitude,
        first(population ORDER BY position) FILTER (population <> 0) AS population
    FROM {LATEST} JOIN languages USING (language) GROUP BY city_id
"""

POPULATION_ROLLUP = f"""
    SELECT language,
        CASE grouping(country, admin_region) WHEN 0 THEN 'region' WHEN 1 THEN 'country'
            ELSE 'language' END AS level,
        country, admin_region, count(*) AS cities, count(population) AS with_population,
        sum(population)::BIGINT AS total_population, max(population) AS max_population
    FROM (
        SELECT language, nullif(country, '') AS country, nullif(admin_region, '') AS admin_region,
            if(population > 0, population, NULL) AS population
        FROM {LATEST})
    GROUP BY language, ROLLUP (country, admin_region)
"""

LARGEST_CITIES = f"""
    SELECT language, country,
        (row_number() OVER (nation ORDER BY population DESC, city_id))::INT AS place,
        city_id, city_name, population, population / sum(population) OVER nation AS share
    FROM {LATEST} WHERE country <> '' AND population > 0
    WINDOW nation AS (PARTITION BY language, country)
    QUALIFY place <= 10
"""

DISPLAY_NAMES = f"""
    SELECT language, city_id, city_name,
        count(*) OVER (PARTITION BY language, city_name) AS namesakes,
        city_name || CASE WHEN namesakes = 1 THEN ''
            WHEN country <> '' AND count(*) OVER (PARTITION BY language, city_name, country) = 1
                THEN ', ' || country
            WHEN admin_region <> ''
                AND count(*) OVER (PARTITION BY language, city_name, admin_region) = 1
                THEN ', ' || admin_region
            ELSE ' (' || city_id || ')' END AS display_name
    FROM {LATEST} WHERE city_name <> ''
"""

PREFIX_INDEX = f"""
    SELECT language, prefix,
        (row_number() OVER (typed ORDER BY population DESC NULLS LAST, city_id))::INT AS place,
        city_id, city_name, count(*) OVER typed AS matches
    FROM (
        SELECT *, form[:width] AS prefix
        FROM (
            SELECT *, {lower(strip("city_name"))} AS form, unnest([1, 2, 3]) AS width
            FROM {LATEST})
        WHERE length(form) >= width)
    WINDOW typed AS (PARTITION BY language, prefix)
    QUALIFY place <= 5
"""
