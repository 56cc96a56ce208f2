"""DuckDB reference SQL for the queries over result rows and responses."""

from placebook.plans.fragments_sql import local_name, non_blank, number, strip, whole

CORE_RECORDS = f"""
    FROM (
        SELECT ord, {local_name(non_blank("city"))} AS city_id,
            coalesce({strip("label")}, '') AS city_name, language,
            {number("lat")} AS latitude, {number("lon")} AS longitude,
            NULL::VARCHAR AS country, NULL::VARCHAR AS country_code,
            NULL::VARCHAR AS admin_region, NULL::BIGINT AS population
        FROM core_results)
    WHERE city_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

LAST_CORE_RECORDS = f"""
    SELECT * EXCLUDE (ord) FROM ({CORE_RECORDS})
    QUALIFY ord = max(ord) OVER (PARTITION BY language, city_id)
"""

_LOOKUPS = f"""(
    SELECT *, {local_name("city")} AS city_id,
        if(pass_name = 'population', {whole("raw_value")}::VARCHAR, {non_blank("raw_value")})
        AS value
    FROM lookup_results)"""

GAZETTEER_FROM_RESULTS = f"""
    SELECT city_id, city_name, language, latitude, longitude,
        found.country, country_code, found.admin_region, found.population
    FROM ({LAST_CORE_RECORDS})
    LEFT JOIN (
        SELECT language, city_id,
            arg_max(value, ord) FILTER (pass_name = 'country') AS country,
            arg_max(value, ord) FILTER (pass_name = 'admin') AS admin_region,
            (arg_max(value, ord) FILTER (pass_name = 'population'))::BIGINT AS population
        FROM {_LOOKUPS} WHERE value IS NOT NULL GROUP BY ALL) found USING (language, city_id)
"""

REJECTED_ROWS = f"""
    SELECT * FROM (
        SELECT 'core' AS origin, ord, language, city,
            CASE WHEN {non_blank("city")} IS NULL THEN 'blank_key'
                WHEN {number("lat")} IS NULL THEN 'bad_latitude'
                WHEN {number("lon")} IS NULL THEN 'bad_longitude' END AS reason
        FROM core_results
        UNION ALL
        SELECT 'lookup', ord, language, city,
            CASE WHEN latitude IS NULL THEN 'unknown_city'
                WHEN {non_blank("raw_value")} IS NULL THEN 'blank_value'
                WHEN value IS NULL THEN 'bad_population' END
        FROM {_LOOKUPS} LEFT JOIN ({LAST_CORE_RECORDS}) USING (language, city_id))
    WHERE reason IS NOT NULL
"""

LAST_VALID_VALUES = f"""
    SELECT language, pass_name, city_id, arg_max(value, ord) AS kept_value, max(ord) AS kept_ord,
        count(*) AS usable_rows, count(DISTINCT value) AS distinct_values
    FROM {_LOOKUPS} WHERE value IS NOT NULL AND {strip("city")} <> '' GROUP BY ALL
"""

LOOKUP_GAPS = f"""
    SELECT language, pass_name, count(*) AS cities,
        count(*) FILTER (filled IS NULL) AS unanswered,
        count(*) FILTER (filled = 0) AS answered_blank,
        count(*) FILTER (filled > 0) AS answered_value
    FROM (
        SELECT language, city_id, unnest(['country', 'population', 'admin']) AS pass_name
        FROM ({LAST_CORE_RECORDS}))
    LEFT JOIN (
        SELECT language, city_id, pass_name, count({non_blank("raw_value")}) AS filled
        FROM {_LOOKUPS} GROUP BY ALL) USING (language, city_id, pass_name)
    GROUP BY ALL
"""

BATCH_FAILURES = r"""
    SELECT language, pass_name, sum(tries)::BIGINT AS attempts, count(*) AS batches,
        count(*) FILTER (tries > 1) AS retried_batches,
        count(*) FILTER (successes = 0) AS failed_batches,
        coalesce(len(list_distinct(flatten(list(ids) FILTER (successes = 0)))), 0) AS lost_ids
    FROM (
        SELECT language, pass_name, batch_id, count(*) AS tries,
            flatten(list(requested_ids)) AS ids,
            count(*) FILTER (
                status BETWEEN 200 AND 299
                AND array_to_string(regexp_split_to_array(body, '\r\n|\r|\n')[2:], '') <> ''
            ) AS successes
        FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL)
    GROUP BY language, pass_name
"""
