"""DuckDB reference SQL for the queries that write documents and read them back."""

from placebook.plans.extraction_sql import GAZETTEER
from placebook.plans.fragments_sql import (
    LATEST,
    RECORD_COLUMNS_SQL,
    TAGGED,
    format_timestamp,
)

_FILE = "language || '_cities.json' AS file"
_FETCHED_AT = "'2025-03-16T02:00:00Z' AS fetched_at"
_TOTALS = "count(*) OVER () AS total_languages, (sum(count(*)) OVER ())::BIGINT AS total_records"

EXPORT_AUDIT = f"""
    SELECT language, {_FILE}, count(*) AS record_count, {_FETCHED_AT},
        count(*) AS records_in_file, {_TOTALS}
    FROM ({GAZETTEER}) GROUP BY language
"""

MANIFEST_ENTRIES = f"""
    SELECT (row_number() OVER (ORDER BY languages.position))::INT AS position, language, {_FILE},
        count(*) AS record_count, {_FETCHED_AT}, {_TOTALS}
    FROM {LATEST} JOIN languages USING (language) GROUP BY language, languages.position
"""

DOCUMENT_RECORDS = f"""
    SELECT {_FILE}, row_number() OVER (PARTITION BY language ORDER BY city_id) AS record_no,
        {_FETCHED_AT}, count(*) OVER (PARTITION BY language) AS total_records, {RECORD_COLUMNS_SQL}
    FROM {LATEST}
"""

PUBLISHED_DOCUMENTS = f"""
    SELECT language, tag, 'gazetteer/' || language || ':' || tag AS address, {_FILE},
        {format_timestamp("min(published_at)")} AS generated_at,
        'language,generated_at,source,tool,total_records' AS metadata_keys,
        count(*) AS total_records, min(city_id) AS first_city_id, max(city_id) AS last_city_id
    FROM {TAGGED} GROUP BY language, tag
"""

PULLED_RECORDS = f"""
    WITH requests (language, tag) AS (
        VALUES ('en', 'latest'), ('de', 'latest'), ('de', 'previous'), ('es', 'latest'),
            ('pt', 'previous'))
    SELECT tag, city_id IS NOT NULL AS found, version, if(found, 'graph.example', NULL) AS source,
        if(found, row_number() OVER (PARTITION BY language, tag ORDER BY city_id), NULL)
        AS record_no, {RECORD_COLUMNS_SQL}
    FROM requests LEFT JOIN {TAGGED} USING (language, tag)
"""
