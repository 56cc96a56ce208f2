"""Merge incoming records into existing ones without replacing known values with missing ones.

Unless documented otherwise, each side has one record per language and city. These joins therefore
have no hot keys, even when the language distribution is skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from placebook.functions.values import is_known, known, coalesce_known
from placebook.schemas import FIELDS, KEY, VALUE_FIELDS


def outer_join_records(
    old: DataFrame, new: DataFrame, join_keys: Sequence[str] = KEY
) -> DataFrame:
    """Full outer join into one row per key, with `old` and `new` structs that are null if absent."""

    def pack_values(records: DataFrame, struct_name: str) -> DataFrame:
        value_cols = [column for column in records.columns if column not in join_keys]
        return records.select(*join_keys, struct(*value_cols).alias(struct_name))

    return pack_values(old, "old").join(
        pack_values(new, "new"), list(join_keys), "full"
    )


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge `new` into `old`. No records are deleted, and unmatched records are kept unchanged.

    For matched records, each field takes the new value if it is known and otherwise keeps the old.
    """
    return (
        outer_join_records(old, new).withColumns(build_upsert_columns()).select(*FIELDS)
    )


def build_upsert_columns() -> dict[str, Column]:
    """Build the per-field expressions `upsert` applies to the output of `outer_join_records`."""
    old_record = col("old")
    new_record = col("new")
    return {
        field: when(old_record.isNull(), new_record[field]).otherwise(
            coalesce_known(field, new_record, old_record)
        )
        for field in VALUE_FIELDS
    }


def merge_records_in_order(records: DataFrame, order_col: str) -> DataFrame:
    """Merge each city's records as if they were upserted sequentially by `order_col`.

    Each field takes its last known value, falling back to the first record's raw value. As a single
    aggregation, this is unaffected by duplicates or arrival order and supports streaming input.
    """

    def merge_field(field: str) -> Column:
        last_known = max_by(field, when(is_known(field), col(order_col)))
        return coalesce(last_known, min_by(field, order_col)).alias(field)

    return records.groupBy(*KEY).agg(*map(merge_field, VALUE_FIELDS)).select(*FIELDS)


def diff_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each key's `status`: matched, added or retained. Inputs may have duplicate keys."""
    all_keys = old.select(*KEY, lit(False).alias("is_new")).union(
        new.select(*KEY, lit(True))
    )
    status = (
        when(bool_and("is_new"), "added")
        .when(bool_or("is_new"), "matched")
        .otherwise("retained")
    )
    return all_keys.groupBy(*KEY).agg(status.alias("status"))


def compute_merge_counts(old: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count existing, added, matched and changed records for each language in `incoming`.

    `incoming` may contain duplicates, which are counted only in `new_count`.
    """
    deduplicated = incoming.groupBy(*KEY).agg(
        count("*").alias("copies"),
        *(any_value(field).alias(field) for field in VALUE_FIELDS)
    )
    old_record = col("old")
    new_record = col("new")
    is_matched = old_record.isNotNull() & new_record.isNotNull()
    has_changes = greatest(
        *(
            is_known(field, new_record)
            & ~known(field, new_record).eqNullSafe(old_record[field])
            for field in VALUE_FIELDS
        )
    )
    return (
        outer_join_records(old, deduplicated)
        .groupBy("language")
        .agg(
            count(old_record).alias("existing_count"),
            F.sum(new_record.copies).alias("new_count"),
            count("*").alias("merged_count"),
            count_if(old_record.isNull()).alias("added_count"),
            count_if(is_matched).alias("updated_count"),
            count_if(is_matched & has_changes).alias("changed_count"),
        )
        .filter(col("new_count") > 0)
    )
