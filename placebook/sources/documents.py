"""Parse and validate stored JSON language documents, which may be arbitrarily malformed.

Records are parsed as VARIANT because a typed JSON schema loses distinctions that validation needs:
it reads a missing key as null, and the number 7 as the string "7". Each record is a separate
VARIANT, so Spark's VARIANT size limit does not restrict the size of a document.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    lit,
    ltrim,
    map_entries,
    max_by,
    parse_json,
    posexplode,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
)

from placebook.algorithms.skew import join_skewed
from placebook.functions.evaluation import let, evaluate_once
from placebook.functions.numbers import finite_or_null
from placebook.functions.text import text_array
from placebook.schemas import FIELD_TYPES, FIELDS, KEY, REQUIRED_FIELDS, VALUE_FIELDS

NOT_JSON = "not_json"
BAD_SHAPE = "bad_shape"
MISSING_KEY = "missing_key"
VALID = "valid"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_MARKER = "'"

# Options that make Spark's JSON parser follow the JSON standard.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Casting to these schemas gives SQL null for a non-object or a missing key, but keeps JSON null.
_METADATA_SCHEMA = "struct<total_records: variant>"
_VARIANT_RECORD_SCHEMA = f"struct<{', '.join(f'{field}: variant' for field in FIELDS)}>"


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with its verdict: not_json, bad_shape, missing_key or valid."""
    return validate_bodies(documents.select("document_id", "language", "body")).drop(
        "has_cities"
    )


def validate_bodies(documents: DataFrame) -> DataFrame:
    """Replace `body` with its verdict, counts and a `has_cities` flag for the `cities` key."""
    record_count = array_size("cities").cast("bigint")
    declared_total = _cast_variant(col("document.metadata.total_records"), "bigint")
    findings = struct(
        "verdict",
        record_count.alias("record_count"),
        "bad_records",
        (declared_total == record_count).alias("total_matches"),
        "document.has_cities",
    )
    validated = _parse_and_validate(documents).withColumn(
        "findings", evaluate_once(findings)
    )
    return validated.select(*documents.drop("body").columns, "findings.*")


def with_language_validity(checks: DataFrame) -> DataFrame:
    """Add `language_ok` to validation results: true if all of the language's documents are valid."""
    languages = checks.groupBy("language").agg(
        bool_and(col("verdict") == VALID).alias("language_ok")
    )
    return join_skewed(checks, languages, ["language"]).select(
        *checks.columns, "language_ok"
    )


def explode_document_records(documents: DataFrame) -> DataFrame:
    """Return one row per record of each valid document, numbered from 1 in array order.

    A field is null if its optional key is missing or its value has the wrong JSON type.
    """
    cities = when(col("verdict") == VALID, col("cities"))
    records = _parse_and_validate(documents).select(
        "document_id", "language", posexplode(cities).alias("index", "record")
    )
    return records.select(
        "document_id",
        (col("index") + 1).cast("bigint").alias("record_no"),
        col("language").alias("document_language"),
        *(
            _cast_variant(col("record")[field], dtype).alias(field)
            for field, dtype in FIELD_TYPES.items()
        ),
    )


def get_latest_cities(documents: DataFrame) -> DataFrame:
    """Return the last record per language and city from the newest valid document containing it.

    Records are keyed by their document's language, regardless of their own `language` field.
    """
    return get_latest_records(
        explode_document_records(documents), ["document_id", "record_no"]
    ).select(*FIELDS)


def get_latest_records(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record by `order_by` per document language and non-null `city_id`."""
    latest = max_by(struct(*order_by, *VALUE_FIELDS), struct(*order_by))
    return (
        records.filter(col("city_id").isNotNull())
        .groupBy(col("document_language").alias("language"), "city_id")
        .agg(latest.alias("last"))
        .select(*KEY, "last.*")
    )


def _parse_and_validate(documents: DataFrame) -> DataFrame:
    parsed = documents.withColumn(
        "document", coalesce(_parse_content_fast(), _parse_content_fallback())
    )
    bad_records = array_size(F.filter("cities", _lacks_required_key)).cast("bigint")
    verdict = (
        when(col("document").isNull(), NOT_JSON)
        .when(col("cities").isNull(), BAD_SHAPE)
        .when(col("bad_records") > 0, MISSING_KEY)
        .otherwise(VALID)
    )
    return (
        parsed.withColumn("cities", col("document.cities"))
        .withColumn("bad_records", bad_records)
        .withColumn("verdict", verdict)
    )


def _parse_content_fast() -> Column:
    """Parse `metadata` and `cities` from `body` in one pass, or return null for irregular input.

    A random sentinel key before and after the body verifies that it is one complete JSON value.
    """
    sentinel_key = f"key_{uuid.uuid4().hex}"
    wrapped = concat(
        lit(f'{{"{sentinel_key}":['), "body", lit(f',{{"{sentinel_key}":true}}]}}')
    )
    schema = (
        f"struct<metadata: variant, cities: array<variant>, {sentinel_key}: boolean>"
    )
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"}

    def unwrap(parsed: Column) -> Column:
        body = get(parsed[sentinel_key], 0)
        sentinel = get(parsed[sentinel_key], 1)
        is_well_formed = (
            parsed.fault.isNull() & sentinel[sentinel_key] & body.cities.isNotNull()
        )
        records = transform(
            body.cities, lambda record: record.try_cast(_VARIANT_RECORD_SCHEMA)
        )
        return when(
            is_well_formed,
            _build_content_struct(
                body.metadata.try_cast(_METADATA_SCHEMA), records, lit(True)
            ),
        )

    return let(
        from_json(wrapped, f"{sentinel_key} array<{schema}>, fault string", options),
        unwrap,
    )


def _parse_content_fallback() -> Column:
    """Multi-pass `_parse_content_fast` for any JSON. `cities` is null if the structure is wrong.

    JSON allows duplicate keys, and parsers keep the last one. VARIANT rejects them, so the body is
    parsed as text, one nesting level at a time. As text, strings are indistinguishable from other
    values, so every string is first prefixed with a marker.
    """

    def parse_content(entries: Column) -> Column:
        metadata, cities = (
            _get_last_entry(entries, lit(_MARKER + key))
            for key in ("metadata", "cities")
        )
        elements = from_json(cities.value, "array<string>", _STRICT_JSON_OPTIONS)
        parsed = transform(
            elements, lambda element: _parse_marked_object(element, FIELDS)
        )
        records = when(cities.value.startswith("["), parsed)
        records = records.when(entries.isNotNull() & cities.isNull(), array())
        parsed_metadata = _parse_marked_object(metadata.value, ["total_records"])
        return _build_content_struct(parsed_metadata, records, cities.isNotNull())

    marked_json = regexp_replace("body", _STRING_PATTERN, f'"{_MARKER}$1"')
    return when(
        _is_json(col("body")), let(_parse_object_entries(marked_json), parse_content)
    )


def _parse_object_entries(marked_json: Column) -> Column:
    """Return an object's entries as strings, including duplicate keys, or null for a non-object."""
    entries = map_entries(
        from_json(marked_json, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    return when(ltrim(marked_json, lit(" \t\r\n")).startswith("{"), entries)


def _get_last_entry(entries: Column, key: Column) -> Column:
    return try_element_at(F.filter(entries, lambda entry: entry.key == key), lit(-1))


def _parse_marked_object(marked_json: Column, keys: Sequence[str]) -> Column:
    """Parse an object into a struct with a VARIANT for each of `keys`. Missing keys are null."""

    def get_variant(entries: Column, key: Column) -> Column:
        entry = _get_last_entry(entries, key)
        string = when(entry.value.startswith(_MARKER), substr(entry.value, lit(2)))
        # Use JSON null for values that VARIANT cannot represent: neither matches any field's type.
        fallbacks = try_parse_json(entry.value), parse_json(lit("null"))
        return when(entry.isNotNull(), coalesce(string.try_cast("variant"), *fallbacks))

    def extract_values(entries: Column) -> Column:
        marked_keys = text_array(_MARKER + key for key in keys)
        return transform(marked_keys, lambda key: get_variant(entries, key))

    def to_struct(values: Column) -> Column:
        return struct(*(values[index].alias(key) for index, key in enumerate(keys)))

    return let(let(_parse_object_entries(marked_json), extract_values), to_struct)


def _build_content_struct(
    metadata: Column, cities: Column, has_cities: Column
) -> Column:
    fields = {"metadata": metadata, "cities": cities, "has_cities": has_cities}
    return struct(*(column.alias(name) for name, column in fields.items()))


def _is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value.

    The parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1).eqNullSafe(
        sentinel
    )


def _lacks_required_key(record: Column) -> Column:
    return greatest(*(record[field].isNull() for field in REQUIRED_FIELDS))


def _cast_variant(value: Column, dtype: str) -> Column:
    """Cast a VARIANT to the Spark type `dtype`, or return null if its JSON type does not match."""
    json_type = schema_of_variant(value)
    if dtype == "double":
        is_number = substring_index(json_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
        return when(is_number, finite_or_null(value.cast(dtype)))
    return when(json_type == dtype.upper(), value.cast(dtype))
