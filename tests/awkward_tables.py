"""Small synthetic tables with frequent ties, key collisions, cycles and null values."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from placebook.schemas import FIELDS
from tests.helpers import city, table

LANGUAGES = ["de", "en", "la", "no"]
IDS = [f"Q{number}" for number in range(90, 230)]
TEXTS = [
    "",
    " ",
    "Aa",
    "aa",
    " Aa\n",
    "Abcdefghijk",
    "abcdefghijkl",
    'a,"b"',
    "İz",
    "ΟΣ",
    "𠮷",
    "ｚ",
]
NUMBERS = ["0", "-0", "5", "+5.9", "50", "-3", "1e3", " 7 ", "1e30", "NaN", "", "x"]
START = datetime(2025, 3, 9, tzinfo=UTC)


def write_edge_case_tables(spark, output_dir, seed):
    chance = random.Random(seed)
    generators = {
        "triples": _generate_triples,
        "dump_lines": _generate_dump_lines,
        "languages": lambda _: [
            (language, position) for position, language in enumerate(LANGUAGES, 1)
        ],
        "responses": _generate_responses,
        "core_results": _generate_core_results,
        "lookup_results": _generate_lookup_results,
        "city_documents": _generate_documents,
        "snapshot_cities": _snapshots,
        "publish_log": _generate_publish_log,
        "fetched_cities": _generate_fetches,
    }
    for name, generate_rows in generators.items():
        rows = list(generate_rows(chance))
        chance.shuffle(rows)
        pq.write_table(
            table(spark, name, rows).toArrow(), f"{output_dir}/{name}.parquet"
        )


def _with_duplicates(chance, rows):
    return rows + chance.choices(rows, k=len(rows) // 3)


def _generate_triples(chance):
    def generate_point():
        latitude = chance.choice([0, 0, 10, 10, 10, 89.99, 100])
        longitude = chance.choice([0, 10, 10, 100, 179.99, -180])
        offset = chance.choice([0, chance.uniform(0, 0.2)])
        return chance.choice(
            [f"Point({longitude} {latitude - offset})"] * 9 + ["Point(1)"]
        )

    value_generators = {
        "P31": lambda: chance.choice(["Q515", "Q515", "Q515", *IDS[:4]]),
        "P625": generate_point,
        "P17": lambda: chance.choice(IDS[:4]),
        "P131": lambda: chance.choice([*IDS, *IDS[:20], "unknown"]),
        "P1082": lambda: chance.choice(NUMBERS),
        "P297": lambda: chance.choice(TEXTS[:5]),
        "P279": lambda: chance.choice(["Q515", *IDS[:6]]),
        "sameAs": lambda: chance.choice(IDS),
    }
    rows = []
    for subject in [*IDS, "Q515"]:
        for predicate, generate in value_generators.items():
            for _ in range(chance.choice([0, 0, 1, 1, 1, 1, 1, 2, 3])):
                rows.append(
                    (subject, predicate, generate() if chance.random() < 0.85 else None)
                )
        tags = [*LANGUAGES, "en", "en", "EN", "xx", None]
        for tag in chance.choices(tags, k=chance.randrange(7)):
            rows.append((subject, "label", chance.choice([*TEXTS, None]), tag))
    for i in range(25):
        # Cities with identical or similar names, at one latitude on both sides of the antimeridian.
        subject, longitude = f"Q7{i}", (chance.uniform(179.8, 180.2) + 180) % 360 - 180
        rows += [*city(subject, f"Point({longitude} -17)"), (subject, "P17", IDS[0])]
        rows += [
            (subject, "label", name, "en") for name in chance.choices(TEXTS[2:9], k=2)
        ]
    return _with_duplicates(chance, rows)


def _generate_dump_lines(chance):
    for line_no, (subject, predicate, value, *tag) in enumerate(
        _generate_triples(chance)
    ):
        prefix = (
            "http://schema.example/rdf-schema#"
            if tag
            else "http://graph.example/prop/direct/"
        )
        literal = json.dumps(value, ensure_ascii=False) + (
            f"@{tag[0]}" if any(tag) else ""
        )
        term = "_:unknown" if value is None else literal
        line = f"<http://graph.example/entity/{subject}> <{prefix}{predicate}> {term} ."
        yield line_no, line[: chance.choice([None] * 20 + [0, 50, -1])]


def _generate_entity_uri(chance):
    uris = [f"{prefix}{entity_id}" for prefix in ("e/", " ") for entity_id in IDS[:6]]
    return chance.choice([None, "", " ", "e/", *uris])


def _generate_core_results(chance):
    for i in range(150):
        label = chance.choice([*TEXTS, None])
        point = chance.choices([*NUMBERS, None], k=2)
        yield i, chance.choice([*LANGUAGES[:3], "xx"]), _generate_entity_uri(
            chance
        ), label, *point


def _generate_lookup_results(chance):
    for i in range(500):
        lookup = chance.choice(LANGUAGES), chance.choice(
            ["country", "population", "admin"]
        )
        yield i, *lookup, _generate_entity_uri(chance), chance.choice(
            [*TEXTS[:4], *NUMBERS, None]
        )


def _generate_responses(chance):
    headers = {
        "core": "city,label,lat,lon",
        "population": "city,pop",
        "admin": "city,adminLabel",
    }
    rows = []
    for response_id in range(120):
        pass_name = chance.choice(list(headers))
        lines = [
            ",".join(
                [_generate_entity_uri(chance) or "", *chance.choices(NUMBERS, k=width)]
            )
            for width in chance.choices([0, 1, 3, 3], k=chance.randrange(4))
        ]
        request = chance.randrange(6), chance.choice(LANGUAGES), pass_name
        requested_ids = chance.choice([None, chance.choices([*IDS[:9], None], k=4)])
        status = chance.choice([200, 200, 200, 299, 300, None])
        body = chance.choice(["\n", "\r"]).join([headers[pass_name], *lines])
        received_at = START + timedelta(minutes=chance.randrange(9))
        rows.append(
            (response_id, *request, requested_ids, 1, status, received_at, body)
        )
    return _with_duplicates(chance, rows)


def _generate_record(chance, language, city_id, nulls=(None,)):
    coordinates = [0.0, -0.0, 1.5, 1.5, 2.5, *nulls]
    labels = chance.choices(["", "A", "A", "a", " ", None], k=3)
    population = chance.choice([None, 0, -1, 5, 5, 49, 50, 500])
    values = (
        city_id,
        chance.choice([*TEXTS, *nulls]),
        language,
        *chance.choices(coordinates, k=2),
    )
    return dict(zip(FIELDS, (*values, *labels, population)))


def _generate_record_history(chance, version_column, versions, nulls):
    """Yield records across versions or runs. About half are unchanged from the previous one."""
    for language in [*LANGUAGES, "xx", "a +=%"]:
        present = chance.sample(
            versions, len(versions) - (language != "en") * chance.randrange(3)
        )
        for city_id in chance.sample(IDS[:45], 25):
            record = _generate_record(chance, language, city_id, nulls)
            for version in sorted(
                chance.sample(present, len(present) - chance.randrange(2))
            ):
                record = chance.choice(
                    [record, _generate_record(chance, language, city_id, nulls)]
                )
                yield record | {version_column: version}


def _generate_documents(chance):
    for i, language in enumerate([*LANGUAGES * 3, "la"]):
        cities = [
            _generate_record(chance, "xx", chance.choice([*IDS[:9], None]))
            for _ in range(i)
        ]
        yield i, language, json.dumps({"cities": cities})[: -1 if i == 12 else None]


def _snapshots(chance):
    return _generate_record_history(chance, "version", [1, 2, 3, 5, 8], nulls=(None,))


def _generate_publish_log(chance):
    # Version 4 is logged but has no rows, and version 8 has rows but is not logged.
    logged = {
        "la": [2],
        "xx": [3, 4],
        "a +=%": [1, 2, 3],
        "de": [1, 3, 5],
        "en": [1, 2, 3, 4, 5],
    }
    for language, versions in logged.items():
        for version in versions * 2:
            yield language, version, START + timedelta(seconds=chance.uniform(0, 9999))


def _generate_fetches(chance):
    rows = []
    for row in _generate_record_history(chance, "run_id", [6, 7, 9, 10], nulls=()):
        fetched_at = START + timedelta(minutes=chance.choice([0, 59, 60, 125]))
        delay = timedelta(hours=1, microseconds=chance.choice([-1, 0, 1]))
        rows.append(row | {"fetched_at": fetched_at, "arrived_at": fetched_at + delay})
    return _with_duplicates(chance, rows)
