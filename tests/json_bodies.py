"""Synthetic JSON test bodies with duplicate keys, wrong types and random corruption."""

import json
import random

from placebook.schemas import FIELDS, REQUIRED_FIELDS

_EDGE_CASE_STRINGS = [*"\"\\{}[],:'\n é𠮷", "\\\\", '\\"', '"cities":[', "},{"]
_SCALARS = [
    "null",
    "true",
    "7",
    "-0",
    "7.0",
    "1e2",
    "1e400",
    "0.30000000000000004",
    str(2**63),
]


class JsonBodyGenerator:
    def __init__(self, seed):
        self._chance = random.Random(seed)

    def document(self, records=3):
        """Generate a body: nearly always JSON, usually with one array of up to `records` cities."""
        rng = self._chance
        if rng.random() < 0.05:
            return self._cities(records) if rng.random() < 0.5 else self._value(2)
        members = [("cities", self._cities(records))] * (rng.random() < 0.95)
        while rng.random() < 0.6:
            key = rng.choice(
                ["metadata", "metadata", "cities", "Cities", "'cities", "o}ther"]
            )
            totals = [("total_records", str(rng.randint(0, 2))) for _ in range(3)]
            values = [self._value(3), self._cities(records), self._object(totals)]
            members.insert(rng.randint(0, len(members)), (key, rng.choice(values)))
        return self._space() + self._object(members) + self._space()

    def damaged(self, body):
        """Corrupt `body` at a random delimiter: truncate it, or delete or insert a character."""
        rng = self._chance
        delimiter_positions = [
            pos for pos, char in enumerate(body) if char in '"{}[],'
        ] or [0]
        pos = rng.choice(delimiter_positions)
        extra = rng.choice([*',,,"{}[]\\x', "{}"])
        insert_pos = pos + rng.randint(0, 1)
        return rng.choice(
            [
                body[:pos],
                body[:pos] + body[pos + 1 :],
                *[body[:insert_pos] + extra + body[insert_pos:]] * 2,
            ]
        )

    def _cities(self, max_count):
        return self._listed(
            "[]", [self._city() for _ in range(self._chance.randint(0, max_count))]
        )

    def _city(self):
        rng = self._chance
        keys = [key for key in REQUIRED_FIELDS if rng.random() < 0.995]
        keys += rng.choices([*FIELDS, "other"], k=rng.choice([0, 0, 1, 3]))
        record = self._object([(key, self._value(2)) for key in keys])
        return rng.choices([record, json.dumps(record), self._value(1)], [60, 1, 1])[0]

    def _value(self, depth):
        rng = self._chance
        kind = rng.choices(
            ["scalar", "text", "[]", "{}"], [6, 6, depth > 0, depth > 0]
        )[0]
        if kind == "scalar":
            return rng.choice(_SCALARS)
        if kind == "text":
            text = "".join(
                rng.choices([*_EDGE_CASE_STRINGS, "7", "null"], k=rng.randint(0, 3))
            )
            return json.dumps(text, ensure_ascii=rng.random() < 0.5)
        items = [self._value(depth - 1) for _ in range(rng.randint(0, 3))]
        return (
            self._listed(kind, items)
            if kind == "[]"
            else self._object(("a", v) for v in items)
        )

    def _object(self, members):
        def maybe_escape(key):
            return key.replace("i", "\\u0069") if self._chance.random() < 0.1 else key

        entries = [
            f'"{maybe_escape(key)}"{self._space()}:{text}' for key, text in members
        ]
        return self._listed("{}", entries)

    def _listed(self, brackets, items):
        content = ",".join(self._space() + item + self._space() for item in items)
        return brackets[0] + content + brackets[1]

    def _space(self):
        return self._chance.choice(["", "", " ", "\n    ", "\r\n\t"])
