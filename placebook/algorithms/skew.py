"""Joins and rankings for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

_KEY_HASH = "_key_hash"


def join_skewed(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup`. Join key types must match on both sides.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small at runtime, and otherwise
    splits skewed partitions of `df` across tasks. Splitting only applies when both sides read
    directly from a shuffle and no downstream operator relies on the join's partitioning, so it is
    silently skipped next to an aggregation on the same keys. Adding the key hash as a join key
    forces dedicated shuffles, so skew handling stays available anywhere in the query plan.
    """
    key_hash = xxhash64(*join_keys)
    return (
        df.withColumn(_KEY_HASH, key_hash)
        .join(lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *join_keys], how)
        .drop(_KEY_HASH)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based row number in `place`.

    For limits up to 1,000, Spark keeps only the top rows of each input partition before the
    shuffle, so a skewed group shuffles `limit` rows per task rather than all of its rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= limit)
