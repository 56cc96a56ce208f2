"""Strict numeric parsing. Invalid input returns null instead of raising an error.

Inside a `when` or an aggregate, Spark re-evaluates an expression at every reference, so each
function here references its expensive argument only once.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nanvl, nullif, try_add, when

from placebook.functions.text import match_group

# Spark's cast also accepts NaN, inf, 1d and 0x1p3, so validate against this pattern first.
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null. Modulo infinity leaves finite doubles unchanged."""
    return nanvl(value % math.inf, lit(None))


def parse_double(text: Column | str) -> Column:
    """Parse `text` as a finite double."""
    return finite_or_null(match_group(text, f"({NUMBER_PATTERN})").cast("double"))


def parse_population(text: Column | str) -> Column:
    """Parse `text` as a bigint, truncating (12.9 -> 12, 1e3 -> 1000). Return null on overflow."""
    # The cast clamps 2**63 to the maximum bigint. Adding 1 overflows only that value, nulling it.
    return try_add(parse_double(text).try_cast("bigint"), lit(1)) - 1


def positive_or_null(value: Column) -> Column:
    """Return `value` if it is positive, otherwise null."""
    return when(value > 0, value)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient of two non-negative integers, or null if `divisor` is zero."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def floor_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded down, or null if `total` is zero."""
    return floor_divide(part * 100, total)
