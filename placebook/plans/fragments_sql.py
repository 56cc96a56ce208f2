"""DuckDB SQL expressions and subqueries shared by the `*_sql` modules.

They implement the rules directly and independently of the Spark code, so the two implementations
can be validated against each other.
"""

VALUE_COLUMNS = (
    "city_name",
    "latitude",
    "longitude",
    "country",
    "country_code",
    "admin_region",
    "population",
)
RECORD_COLUMNS_SQL = f"city_id, city_name, language, {', '.join(VALUE_COLUMNS[1:])}"

_SPACE = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}]"
_POINT = r"'(?i)^point\s*\(\s*(\S+)\s+([^\s)]+)\s*\)$'"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def non_blank(text: str) -> str:
    return f"nullif({strip(text)}, '')"


def local_name(text: str) -> str:
    return f"string_split({text}, '/')[-1]"


def lower(text: str) -> str:
    """Lowercase using full Unicode rules; DuckDB's `lower` mishandles dotted I and final sigma."""
    dotted = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({strip(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({strip(text)} AS DOUBLE))
        THEN try_cast({strip(text)} AS DOUBLE) END"""


def whole(text: str) -> str:
    return f"try_cast(trunc({number(text)}) AS BIGINT)"


def point_coordinate(text: str, position: int) -> str:
    """Extract the first or second coordinate of a WKT point."""
    return number(f"regexp_extract({strip(text)}, {_POINT}, {position})")


def known(field: str, table_prefix: str = "") -> str:
    sentinel = "0" if field in ("latitude", "longitude", "population") else "''"
    return f"nullif({table_prefix}{field}, {sentinel})"


def format_timestamp(timestamp: str) -> str:
    return f"strftime(make_timestamp(epoch_us({timestamp})), '%Y-%m-%dT%H:%M:%SZ')"


def distance_km(a: str, b: str) -> str:
    """Compute the haversine distance between two rows with latitude and longitude columns."""
    return f"""2 * 6371 * asin(least(1, sqrt(abs(
        pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2)))))"""


def merged(old: str, new: str) -> str:
    fields = ", ".join(
        f"coalesce({known(field, 'n.')}, o.{field}) AS {field}"
        for field in VALUE_COLUMNS
    )
    return f"""(
        WITH o AS (FROM {old}), n AS (FROM {new})
        SELECT {RECORD_COLUMNS_SQL} FROM (
            SELECT language, city_id, {fields} FROM o JOIN n USING (language, city_id))
        UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM o ANTI JOIN n USING (language, city_id)
        UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM n ANTI JOIN o USING (language, city_id))"""


def links(predicate: str) -> str:
    return f"""(SELECT DISTINCT subject AS source, object AS target FROM triples
        WHERE predicate = '{predicate}' AND object IS NOT NULL)"""


def linked_labels(relation: str, predicate: str) -> str:
    """Select the preferred link target label for each language and city in `relation`."""
    return f"""(
        SELECT r.language, r.city_id, n.name
        FROM {relation} r
        JOIN {links(predicate)} l ON l.source = r.city_id
        JOIN {NAMES} n ON n.entity_id = l.target AND n.lang IN (r.language, 'en')
        QUALIFY row_number() OVER (
            PARTITION BY r.language, r.city_id
            ORDER BY n.lang = r.language DESC, n.name DESC) = 1)"""


CITIES = """(SELECT DISTINCT subject AS city_id
    FROM triples WHERE predicate = 'P31' AND object = 'Q515')"""

POINTS = f"""(
    SELECT DISTINCT * FROM (
        SELECT subject AS city_id, {point_coordinate("object", 2)} AS latitude, {point_coordinate("object", 1)} AS longitude
        FROM triples WHERE predicate = 'P625')
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

LOCATIONS = f"""(FROM {POINTS}
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY latitude DESC, longitude DESC) = 1)"""

VALID_LOCATIONS = (
    f"(FROM {LOCATIONS} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)"
)

POPULATIONS = f"""(SELECT subject AS city_id, max({whole("object")}) AS population
    FROM triples WHERE predicate = 'P1082' GROUP BY ALL)"""

LABELS = """(SELECT DISTINCT subject AS entity_id, lang, object AS label
    FROM triples WHERE predicate = 'label' AND object IS NOT NULL)"""

NAMES = f"""(SELECT DISTINCT entity_id, lang, {strip("label")} AS name
    FROM {LABELS} WHERE {strip("label")} <> '')"""

ENGLISH_NAMES = (
    f"(SELECT entity_id, max(name) AS name FROM {NAMES} WHERE lang = 'en' GROUP BY ALL)"
)

VERSIONS = """(
    SELECT language, version, min(published_at) AS published_at,
        ['latest', 'previous'][row_number() OVER (PARTITION BY language ORDER BY version DESC)]
        AS tag
    FROM publish_log GROUP BY language, version)"""

TAGGED = f"(FROM snapshot_cities JOIN {VERSIONS} USING (language, version) WHERE tag IS NOT NULL)"

LATEST = f"(SELECT {RECORD_COLUMNS_SQL} FROM {TAGGED} WHERE tag = 'latest')"

FETCHES = "(SELECT DISTINCT * FROM fetched_cities)"

LATEST_FETCH_RAW = f"""(SELECT {RECORD_COLUMNS_SQL} FROM fetched_cities
    WHERE run_id = (SELECT max(run_id) FROM fetched_cities))"""

LATEST_FETCH = f"(SELECT DISTINCT * FROM {LATEST_FETCH_RAW})"
