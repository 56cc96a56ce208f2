"""Missing-value handling for city records.

Null, the empty string and 0 are all treated as missing: the run found no value for the field.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, lit, when

from placebook.schemas import FIELD_TYPES


def known(field: str, record: Column | None = None) -> Column:
    """Return `field` from the current row or the `record` struct, with missing values as null."""
    value = col(field) if record is None else record[field]
    return when(value != ("" if FIELD_TYPES[field] == "string" else 0), value)


def is_known(field: str, record: Column | None = None) -> Column:
    return known(field, record).isNotNull()


def coalesce_known(field: str, new_record: Column, old_record: Column) -> Column:
    """Return `field` from `new_record`, falling back to the unmodified old value if missing."""
    return coalesce(known(field, new_record), old_record[field])


def known_counts(fields: Iterable[str]) -> list[Column]:
    """Return one `with_<field>` aggregate per field, counting its non-missing values."""
    return [count(known(field)).alias(f"with_{field}") for field in fields]


def null_field(field: str) -> Column:
    """Return a typed null column for `field`."""
    return lit(None).cast(FIELD_TYPES[field]).alias(field)
