"""Brute-force Python reference implementations for verifying job logic that SQL cannot express."""

import csv
import io
import json
import math
import re
from collections import defaultdict

from placebook.schemas import FIELD_TYPES, FIELDS, REQUIRED_FIELDS

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TERM_PATTERN = re.compile(
    r'[ \t]*(<[^<>"\s]*>|_:\w+|"(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^<>]*>)?)'
)
SIMPLE_ESCAPES = dict(zip("tbnrf\"'\\", "\t\b\n\r\f\"'\\"))
LOOKUPS = {
    "country": ("countryLabel", "country"),
    "population": ("pop", "population"),
    "admin": ("adminLabel", "admin_region"),
}


def number(text):
    if (
        text is not None
        and NUMBER_PATTERN.fullmatch(text.strip())
        and math.isfinite(float(text.strip()))
    ):
        return float(text.strip())
    return None


def whole(text):
    value = number(text)
    return int(value) if value is not None and -(2**63) <= int(value) < 2**63 else None


def parse_response_rows(responses):
    """Yield (response, row number, cells by header name, is_complete) for each CSV data row."""
    for _, response in sorted({row["response_id"]: row for row in responses}.items()):
        if response["body"] and 200 <= (response["status"] or 0) < 300:
            header, *rows = csv.reader(
                io.StringIO(re.sub("\r\n?", "\n", response["body"]))
            )
            for row_no, row in enumerate(filter(None, rows), 1):
                padded = row + [None] * len(header)
                yield response, row_no, dict(zip(header, padded)), len(row) >= len(
                    header
                )


def answer_cells(responses):
    return [
        {key: response[key] for key in ("response_id", "language", "pass_name")}
        | {key: cells.get(key) for key in ("city", "label", "lat", "lon")}
        | {"row_no": row_no}
        | {
            "raw_value": next(
                (cells[name] for name, _ in LOOKUPS.values() if name in cells), None
            )
        }
        for response, row_no, cells, _ in parse_response_rows(responses)
    ]


def gazetteer_from_responses(responses):
    cities, lookup_values = {}, defaultdict(dict)
    for response, _, cells, is_complete in parse_response_rows(responses):
        language = response["language"]
        city_uri = cells.get("city", "")
        if is_complete and response["pass_name"] == "core":
            point = number(cells.get("lat", "0")), number(cells.get("lon", "0"))
            if city_uri.strip() and None not in point:
                city_id = city_uri.strip().split("/")[-1]
                values = city_id, cells.get("label", "").strip(), language, *point
                cities[language, city_id] = dict.fromkeys(FIELDS) | dict(
                    zip(FIELDS, values)
                )
        elif is_complete:
            column, field = LOOKUPS[response["pass_name"]]
            text = cells.get(column, "").strip()
            if (
                value := whole(text) if field == "population" else text or None
            ) is not None:
                lookup_values[language, city_uri.split("/")[-1]][field] = value
    return [city | lookup_values[key] for key, city in cities.items()]


def unanswered_lookups(responses):
    answered_keys = {
        (response["language"], response["pass_name"], cells["city"].split("/")[-1])
        for response, _, cells, _ in parse_response_rows(responses)
        if cells.get("city") is not None
    }
    attempts_by_key = defaultdict(dict)
    for response in responses:
        for city_id in set(response["requested_ids"] or ()) - {None}:
            lookup_key = response["language"], response["pass_name"], city_id
            attempts_by_key[lookup_key][response["response_id"]] = response[
                "received_at"
            ]
    columns = "language", "pass_name", "city_id", "attempts", "last_attempt_at"
    return [
        dict(zip(columns, (*lookup_key, len(timestamps), max(timestamps.values()))))
        for lookup_key, timestamps in attempts_by_key.items()
        if lookup_key not in answered_keys
    ]


def parse_triples(lines):
    triples = set()
    for line in lines:
        terms, rest = [], line
        while len(terms) < 3 and (match := TERM_PATTERN.match(rest)):
            terms.append(match[1])
            rest = rest[match.end() :]
        if len(terms) < 3 or rest.strip(" \t") != "." or not terms[0].startswith("<"):
            continue
        subject, predicate, value = (term[1:-1].split("/")[-1] for term in terms)
        if terms[1] == "<http://schema.example/rdf-schema#label>":
            predicate = "label"
        elif not terms[1].startswith("<http://graph.example/prop/direct/"):
            continue
        text, _, suffix = terms[2][1:].rpartition('"')
        if not terms[2].startswith('"'):
            triples.add(
                (subject, predicate, value if terms[2].startswith("<") else None, None)
            )
        elif (decoded := _unescape(text)) is not None:
            triples.add(
                (subject, predicate, decoded, suffix[1:] if suffix[:1] == "@" else None)
            )
    return triples


def _unescape(text):
    def decode(match):
        return (
            chr(int(match[1][1:], 16))
            if len(match[1]) > 1
            else SIMPLE_ESCAPES[match[1]]
        )

    try:
        return re.sub(r"\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)", decode, text)
    except KeyError:
        return None


def validate_document(body):
    """Return a document's validation status, records, invalid record count and declared total."""
    try:
        document = json.loads(body or "", parse_constant=int)
    except ValueError:
        return "not_json", None, None, None
    if not isinstance(document, dict) or not isinstance(
        document.get("cities", []), list
    ):
        return "bad_shape", None, None, None
    cities = document.get("cities", [])
    metadata = document.get("metadata")
    required = set(REQUIRED_FIELDS)
    invalid_count = sum(
        not (isinstance(city, dict) and required <= city.keys()) for city in cities
    )
    total = metadata.get("total_records") if isinstance(metadata, dict) else None
    return (
        "missing_key" if invalid_count else "valid",
        cities,
        invalid_count,
        total if type(total) is int else None,
    )


def document_checks(documents):
    checks = []
    for document in documents:
        verdict, cities, invalid_count, total = validate_document(document["body"])
        checks.append(
            {
                "document_id": document["document_id"],
                "language": document["language"],
                "verdict": verdict,
                "record_count": None if cities is None else len(cities),
                "bad_records": invalid_count,
                "total_matches": None if total is None else total == len(cities),
            }
        )
    failed_languages = {
        check["language"] for check in checks if check["verdict"] != "valid"
    }
    return [
        check | {"language_ok": check["language"] not in failed_languages}
        for check in checks
    ]


def document_records(documents):
    def coerce_value(value, data_type):
        if data_type == "double":
            return (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            )
        if data_type == "bigint":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        return value if type(value) is str else None

    rows = []
    for document in sorted(documents, key=lambda document: document["document_id"]):
        verdict, cities, _, _ = validate_document(document["body"])
        source = {
            "document_id": document["document_id"],
            "document_language": document["language"],
        }
        for record_no, city in enumerate(cities if verdict == "valid" else (), 1):
            fields = {
                field: coerce_value(city.get(field), data_type)
                for field, data_type in FIELD_TYPES.items()
            }
            rows.append(source | {"record_no": record_no} | fields)
    return rows


def get_latest_cities(documents):
    rows = (
        row | {"language": row["document_language"]}
        for row in document_records(documents)
    )
    rows_with_id = (row for row in rows if row["city_id"] is not None)
    return [
        {field: row[field] for field in FIELDS}
        for row in index_by_key(rows_with_id).values()
    ]


def index_by_key(records):
    return {(record["language"], record["city_id"]): record for record in records}


def upsert(old, new):
    merged = index_by_key(old)
    for key, record in index_by_key(new).items():
        existing = merged.get(key, record)
        merged[key] = {field: record[field] or existing[field] for field in FIELDS}
    return list(merged.values())


def shortest_path_lengths(start, edges):
    """Return the minimum hop count to each node reachable from `start` via at least one edge."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    hops, frontier, distance = {}, {start}, 0
    while (
        frontier := {target for node in frontier for target in adjacency[node]}
        - hops.keys()
    ):
        distance += 1
        hops |= dict.fromkeys(frontier, distance)
    return hops


def find_connected_components(edges):
    """Return the connected components as sets of nodes, excluding singletons."""
    components = {}
    for source, target in edges:
        first = components.setdefault(source, {source})
        second = components.setdefault(target, {target})
        if first is not second:
            first |= second
            components |= dict.fromkeys(second, first)
    return {
        frozenset(component) for component in components.values() if len(component) > 1
    }


def distance_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )
