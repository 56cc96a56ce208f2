"""Expected results of the merge and refresh queries, in DuckDB SQL."""

from placebook.plans.extraction_sql import GAZETTEER
from placebook.plans.fragments_sql import (
    LATEST,
    LATEST_FETCH,
    LATEST_FETCH_RAW,
    known,
    merged,
)
from placebook.plans.results_sql import GAZETTEER_FROM_RESULTS

MERGED_RECORDS = f"SELECT * FROM {merged(LATEST, LATEST_FETCH)}"

KEY_DIFF = f"""
    WITH o AS (SELECT language, city_id FROM {LATEST}),
    n AS (SELECT language, city_id FROM {LATEST_FETCH})
    SELECT *, 'matched' AS status FROM (FROM o INTERSECT FROM n)
    UNION ALL SELECT *, 'added' FROM (FROM n EXCEPT FROM o)
    UNION ALL SELECT *, 'retained' FROM (FROM o EXCEPT FROM n)
"""

MERGE_COUNTS = f"""
    SELECT language, count(*) FILTER (status <> 'added') AS existing_count, new_count,
        count(*) AS merged_count, count(*) FILTER (status = 'added') AS added_count,
        count(*) FILTER (status = 'matched') AS updated_count,
        count(*) FILTER (status = 'matched' AND differs) AS changed_count
    FROM ({KEY_DIFF})
    JOIN (SELECT language, count(*) AS new_count FROM {LATEST_FETCH_RAW} GROUP BY ALL)
        USING (language)
    LEFT JOIN (SELECT *, true AS differs FROM ({MERGED_RECORDS} EXCEPT FROM {LATEST}))
        USING (language, city_id)
    GROUP BY language, new_count
"""

REFRESHED_RECORDS = f"""
    WITH fresh AS (FROM ({GAZETTEER_FROM_RESULTS}) SEMI JOIN languages USING (language))
    SELECT *, language IN (SELECT language FROM fresh) AS refreshed FROM {merged(LATEST, "fresh")}
"""

UNPUBLISHED_EXPORT_AUDIT = f"""
    WITH fresh AS ({GAZETTEER})
    SELECT language, language || '_cities.json' AS file, count(*) AS record_count,
        false AS published, count({known("country")}) AS with_country,
        count({known("country_code")}) AS with_country_code,
        count({known("admin_region")}) AS with_admin_region,
        count({known("population")}) AS with_population,
        (SELECT max(version) FROM publish_log p WHERE p.language = m.language) AS latest_version
    FROM {merged(LATEST, "fresh")} m
    WHERE language IN (SELECT language FROM fresh) GROUP BY language
"""

OVERWRITTEN_RECORDS = f"""
    SELECT *, true AS replaced FROM {LATEST_FETCH}
    UNION ALL SELECT *, false FROM {LATEST} WHERE language NOT IN (SELECT language FROM {LATEST_FETCH})
"""
