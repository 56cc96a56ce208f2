"""Sorting and row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from placebook.scratch import materialize
from placebook.session import get_shuffle_partitions

_SOURCE_PARTITION_COLUMN = "_origin"


def range_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition `df` by `columns` into evenly sized partitions."""
    return df.repartitionByRange(get_shuffle_partitions(df.sparkSession), *columns)


def range_partition_sorted(df: DataFrame, *columns: str) -> DataFrame:
    """Apply `range_partition`, then sort within each partition."""
    return range_partition(df, *columns).sortWithinPartitions(*columns)


def range_partition_split_ties(df: DataFrame, *columns: str) -> DataFrame:
    """Like `range_partition_sorted`, but also split hot keys in `columns` across partitions.

    Ties are broken by source partition id. Unlike a random or sequential number, it is stable
    across task retries, so no rows are lost or duplicated.
    """
    tagged = df.withColumn(_SOURCE_PARTITION_COLUMN, spark_partition_id())
    return range_partition_sorted(tagged, *columns, _SOURCE_PARTITION_COLUMN).drop(
        _SOURCE_PARTITION_COLUMN
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute a per-group `row_number` without forcing a whole group or tie into a single task."""
    chunks = range_partition_split_ties(df, *group_cols, *order_cols).withColumn(
        "piece", spark_partition_id()
    )
    return add_presorted_row_numbers(chunks, group_cols, output_col)


def add_presorted_row_numbers(
    df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group to data that is already in sorted chunks.

    A chunk is a contiguous run of rows in one partition, and the `piece` column orders a group's
    chunks. Rows are numbered within each chunk, then offset by the row count of preceding chunks.
    """
    chunk_keys = [*group_cols, "piece"]
    df = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    running_count = F.sum(count("*")).over(
        Window.partitionBy(*group_cols).orderBy("piece")
    )
    offsets = df.groupBy(*chunk_keys).agg(
        (running_count - F.max(output_col)).alias("shift")
    )
    numbered = df.join(offsets, chunk_keys).withColumn(
        output_col, col(output_col) + col("shift")
    )
    return numbered.drop("piece", "shift")
