"""DuckDB reference SQL for the snapshot queries."""

from placebook.plans.fragments_sql import (
    FETCHES,
    RECORD_COLUMNS_SQL,
    TAGGED,
    VALUE_COLUMNS,
    VERSIONS,
)

TAGGED_RECORDS = f"SELECT tag, version, {RECORD_COLUMNS_SQL} FROM {TAGGED}"

PUBLISHED_RUNS = f"""
    SELECT ['latest', 'previous'][dense_rank() OVER (PARTITION BY language ORDER BY run_id DESC)]
        AS tag, run_id, {RECORD_COLUMNS_SQL}
    FROM {FETCHES} QUALIFY tag IS NOT NULL
"""

ROLLED_BACK_RECORDS = f"""
    WITH choice AS (
        SELECT language,
            count(*) = 2 AND max(version) = (SELECT max(version) FROM publish_log) AS rolled_back,
            min(version) AS older, max(version) AS newer
        FROM {VERSIONS} WHERE tag IS NOT NULL GROUP BY language)
    SELECT version AS source_version, rolled_back, {RECORD_COLUMNS_SQL}
    FROM snapshot_cities JOIN choice USING (language)
    WHERE version = if(rolled_back, older, newer)
"""

_VERSION_COUNTS = (
    "(SELECT language, version, count(*) AS size FROM snapshot_cities GROUP BY ALL)"
)

RETENTION_REPORT = f"""
    SELECT language, version,
        coalesce(tag, if(published_at IS NULL, 'unlogged', 'expired')) AS fate,
        coalesce(size, 0) AS rows_before, if(tag IS NULL, 0, coalesce(size, 0)) AS rows_after
    FROM {VERSIONS} FULL JOIN {_VERSION_COUNTS} USING (language, version)
"""

_DIFFERENCES = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)" for name in VALUE_COLUMNS
)

FIELD_CHANGES = f"""
    WITH o AS (SELECT {RECORD_COLUMNS_SQL} FROM {TAGGED} WHERE tag = 'previous'),
    n AS (
        SELECT {RECORD_COLUMNS_SQL} FROM {TAGGED}
        WHERE tag = 'latest'
            AND language IN (SELECT language FROM {VERSIONS} WHERE tag = 'previous'))
    SELECT 'changed' AS change, concat_ws(',', {_DIFFERENCES}) AS changed_fields, n.*
    FROM o JOIN n ON o.language = n.language AND o.city_id = n.city_id WHERE changed_fields <> ''
    UNION ALL SELECT 'added', NULL, {RECORD_COLUMNS_SQL} FROM n ANTI JOIN o USING (language, city_id)
    UNION ALL SELECT 'removed', NULL, {RECORD_COLUMNS_SQL} FROM o ANTI JOIN n USING (language, city_id)
"""

RECORD_HISTORY = f"""
    WITH steps AS (
        SELECT *, row_number() OVER (PARTITION BY language ORDER BY version) AS step
        FROM {VERSIONS}),
    stretches AS (
        SELECT {RECORD_COLUMNS_SQL}, min(step) AS first_step, max(step) + 1 AS next_step
        FROM (
            SELECT *, step - row_number() OVER (PARTITION BY {RECORD_COLUMNS_SQL} ORDER BY step) AS stretch
            FROM snapshot_cities JOIN steps USING (language, version))
        GROUP BY {RECORD_COLUMNS_SQL}, stretch)
    SELECT s.* EXCLUDE (first_step, next_step), f.version AS from_version, t.version AS to_version,
        f.published_at AS valid_from, t.published_at AS valid_to
    FROM stretches s
    JOIN steps f ON f.language = s.language AND f.step = first_step
    LEFT JOIN steps t ON t.language = s.language AND t.step = next_step
"""

VERSION_SUMMARIES = f"""
    SELECT version, language, language || '_cities.json' AS file, size AS record_count,
        published_at IS NOT NULL AS published, count(*) OVER run AS total_languages,
        (sum(size) OVER run)::BIGINT AS total_records,
        count(published_at) OVER run AS published_languages
    FROM {_VERSION_COUNTS} LEFT JOIN {VERSIONS} USING (language, version)
    WINDOW run AS (PARTITION BY version)
"""
