"""Schemas of the city record and the input tables."""

# The nine fields of a city record, in the column order used by every output.
FIELD_TYPES = {
    "city_id": "string",
    "city_name": "string",
    "language": "string",
    "latitude": "double",
    "longitude": "double",
    "country": "string",
    "country_code": "string",
    "admin_region": "string",
    "population": "bigint",
}
FIELDS = list(FIELD_TYPES)
KEY = ["language", "city_id"]
VALUE_FIELDS = [field for field in FIELDS if field not in KEY]
REQUIRED_FIELDS = ["city_id", "city_name", "language", "latitude", "longitude"]

# A fetched record is identified by its run and key. Rows that match on these are duplicates.
FETCH_KEY = ["run_id", *KEY]

# The passes of a run against the query service, and the field that each lookup pass populates.
CORE_PASS = "core"
LOOKUP_PASSES = {
    "country": "country",
    "population": "population",
    "admin": "admin_region",
}
LOOKUP_FIELDS = list(LOOKUP_PASSES.values())

RECORD_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in FIELD_TYPES.items()
)

# An output document has its metadata on the first line, one record per line, and a closing line.
METADATA_PREFIX = '{"metadata":'
CITIES_PREFIX = ',"cities":['
CITIES_SUFFIX = "]}"

TABLE_SCHEMAS = {
    "triples": "subject string, predicate string, object string, lang string",
    "dump_lines": "line_no bigint, line string",
    "languages": "language string, position bigint",
    "responses": (
        "response_id bigint, batch_id bigint, language string, pass_name string, "
        "requested_ids array<string>, attempt int, status int, received_at timestamp, body string"
    ),
    "core_results": (
        "ord bigint, language string, city string, label string, lat string, lon string"
    ),
    "lookup_results": (
        "ord bigint, language string, pass_name string, city string, raw_value string"
    ),
    "city_documents": "document_id bigint, language string, body string",
    "snapshot_cities": f"version bigint, {RECORD_SCHEMA}",
    "publish_log": "language string, version bigint, published_at timestamp",
    "fetched_cities": f"run_id bigint, fetched_at timestamp, arrived_at timestamp, {RECORD_SCHEMA}",
}
