"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for use in a `select` so that downstream filters do not recompute it.

    Predicate pushdown moves a filter below the projection it depends on and inlines the expression
    at every reference. A generator blocks this, even if it yields only one row.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return transform(array(value), lambda x: body(x))[0]
