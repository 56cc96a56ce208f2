"""Column helpers. Document tables have an integer `doc_id` column and a `text` column."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    rint,
    xxhash64,
)

# The key includes the text hash so that different texts sharing an id remain distinct documents.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the DOCUMENT_KEY columns and text of rows with a non-null `doc_id`."""
    documents_with_id = documents.filter("doc_id IS NOT NULL")
    return documents_with_id.select(
        col("doc_id").cast("bigint"), text_hash(), text_or_empty()
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `id` column. Ids depend on partitioning, so materialize the result before use."""
    return df.withColumn("id", monotonically_increasing_id())


def array_literal(values: Iterable[int], element_type: str) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def whole_part(number: Column) -> Column:
    """Return the floor as a double. Spark's `floor` returns a bigint, which large values exceed."""
    return rint(number) - (rint(number) > number).cast("double")
