import random
import sys
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from placebook.functions import geo, naming, numbers, text
from tests import brute_force
from tests.helpers import collect_rows, settings, table


@pytest.fixture
def apply(spark):
    """Apply a column function to a list of values."""

    def apply_to_values(column_func, values, data_type="string"):
        df = table(spark, f"value {data_type}", [(value,) for value in values])
        return [
            row["result"]
            for row in collect_rows(df.select(column_func("value").alias("result")))
        ]

    return apply_to_values


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_strip_keeps_inner_and_zero_width_space(apply):
    values = ["\u3000 a\n b\xa0\t", "\u200ba\u200b", " ", "", None]
    assert apply(text.strip, values) == ["a\n b", "\u200ba\u200b", "", "", None]
    assert apply(text.is_blank, values) == [False, False, True, True, True]


def test_local_name(apply):
    assert apply(text.local_name, ["http://x/y/Q1", "Q2", "x/", None]) == [
        "Q1",
        "Q2",
        "",
        None,
    ]


def test_search_form_uses_full_unicode_case_mapping(apply):
    names = [" İSTANBUL ", "ΟΔΟΣ", "Éte\u0301", "IĞDIR"]
    expected = [name.strip().lower() for name in names]
    assert apply(text.search_form, [*names, " "]) == [*expected, None]


def test_trigrams_count_code_points(apply):
    values = ["ab", "aaaaa", "a𠮷b\nc"]
    assert apply(text.trigrams, values) == [[], ["aaa"], ["a𠮷b", "𠮷b\n", "b\nc"]]


def test_number_parsing_matches_reference_implementation(apply):
    rng = random.Random(1)
    alphabet = "0123456789+-.eE d"
    values = ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3000)]
    values += [
        "NaN",
        "inf",
        "1e400",
        "12,5",
        "1d",
        "0x1p3",
        "1_000",
        "１２",
        "\u200312.9\n",
        None,
    ]
    values += [str(value) for value in (2**63, 2**63 - 1024, -(2**63), -(2**63) - 4096)]
    assert apply(numbers.parse_double, values) == list(map(brute_force.number, values))
    assert apply(numbers.parse_population, values) == list(
        map(brute_force.whole, values)
    )


def test_very_long_invalid_number_is_rejected_quickly(apply):
    assert apply(numbers.parse_double, ["1" * 1_000_000 + "x"]) == [None]


def test_parse_point_reads_longitude_first(apply):
    valid = ["Point(2 1)", " POINT ( +2.  1e0 )\n", "point(2.0 .1e1)"]
    invalid = [
        "x Point(2 1)",
        *(f"Point({x})" for x in ("2", "NaN 1", "1e400 1", "2,1", "2 1 0")),
    ]
    assert apply(geo.parse_point, valid) == [{"latitude": 1.0, "longitude": 2.0}] * len(
        valid
    )
    assert apply(geo.parse_point, [*invalid, None]) == [None] * (len(invalid) + 1)


def test_percentages_round_down(apply):
    def percent_of(total_col):
        return numbers.floor_percent(lit(2), col(total_col))

    assert apply(percent_of, [3, 2, 201, 0], "bigint") == [66, 100, 0, None]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"])
def test_timestamps_are_independent_of_session_time_zone(spark, apply, zone):
    # This wall-clock time falls in New York's daylight saving time gap.
    timestamps = [datetime(2025, 3, 9, 2, 20, 7, 999_999, tzinfo=UTC)]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(naming.utc_stamp, timestamps, "timestamp") == [
            "2025-03-09T02:20:07Z"
        ]
        hours = apply(naming.utc_hour, timestamps, "timestamp")
        assert hours == [datetime(2025, 3, 9, 2, tzinfo=UTC)]
