"""Pair each row with the next row by id, using a single shuffle and no global window."""

import json

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from placebook.functions.evaluation import evaluate_once
from placebook.session import get_shuffle_partitions

# Sampled ranges vary in size, so use many per partition to balance the load.
_RANGES_PER_PARTITION = 16
_NULL_ID_SENTINEL = -(2**63)


def with_next_row(
    df: DataFrame, id_column: str, tie_breaker: Column | None = None
) -> DataFrame:
    """Return each row as the struct `this` and its successor as `next`, wrapping around at the end.

    Rows are ordered by integer id, then by the integer `tie_breaker` (nulls first), then by their
    column values. They are range-partitioned on boundaries from a bounded sample, so a tie breaker
    such as a content hash spreads a hot id across many ranges. The first row of each range is
    replicated to the previous range, so every range can resolve its successors locally.
    """
    key_fields = {"id": col(id_column), "tie": lit(tie_breaker)}
    sort_key = struct(
        *(_nulls_first_key(field).alias(name) for name, field in key_fields.items())
    ).alias("key")
    boundaries = _get_range_boundaries(df, sort_key)
    boundaries_json = json.dumps([boundary.asDict() for boundary in boundaries])
    range_starts = from_json(
        lit(boundaries_json), "array<struct<id: bigint, tie: bigint>>"
    )

    # Keys below the first boundary wrap around to the end of the last range.
    ranged_df = df.select(sort_key, struct("*").alias("this")).select(
        "*",
        evaluate_once(
            _binary_search_floor(range_starts, len(boundaries), col("key"))
        ).alias("home"),
    )
    is_boundary = get(range_starts, col("home")) == col("key")
    replica_flags = when(is_boundary, array(lit(0), lit(1))).otherwise(array(lit(0)))
    range_window = Window.partitionBy(
        pmod(col("home") - col("is_guest"), lit(len(boundaries)))
    )
    next_row = lead("this").over(
        range_window.orderBy("is_guest", col("home") < 0, "key", "this")
    )
    return (
        ranged_df.withColumn("is_guest", explode(replica_flags))
        .withColumn("next", next_row)
        .filter("is_guest = 0")
        .select("this", "next")
    )


def _nulls_first_key(value: Column) -> Column:
    return coalesce(value.cast("bigint"), lit(_NULL_ID_SENTINEL))


def _get_range_boundaries(df: DataFrame, sort_key: Column) -> list[Row]:
    """Sample boundary keys in ascending order. They affect partition balance but not the result."""
    target_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    row_count = df.count()
    if not row_count:
        return [Row(id=0, tie=0)]
    sample_df = (
        df.sample(min(target_ranges / row_count, 1.0), seed=0)
        .select(sort_key)
        .distinct()
        .limit(2 * target_ranges)
    )
    return sorted(row.key for row in sample_df.collect() or df.select(sort_key).take(1))


def _binary_search_floor(sorted_array: Column, size: int, key: Column) -> Column:
    """Binary search for the index of the last element <= `key`, or -1 if there is none."""

    def advance(idx: Column, step: Column) -> Column:
        return when(get(sorted_array, idx + step) <= key, idx + step).otherwise(idx)

    steps = [2**power for power in reversed(range(size.bit_length()))]
    return aggregate(lit(steps), lit(-1), advance)
