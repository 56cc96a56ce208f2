"""Helpers to move size-limited summaries (e.g. one row per language) between Spark and Python."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placebook.errors import PlacebookError

MAX_SUMMARY_ROWS = 10_000


def collect_summary(df: DataFrame) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating above `MAX_SUMMARY_ROWS`."""
    rows = df.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise PlacebookError(
            f"more than {MAX_SUMMARY_ROWS} rows in a summary of {df.columns}"
        )
    return rows


def create_summary_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the query planner."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def to_arrow_table(rows: Iterable[Mapping[str, Any]], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def collect_languages(df: DataFrame) -> list[str]:
    """Return the distinct languages in `df`, sorted."""
    return sorted(
        row.language for row in collect_summary(df.select("language").distinct())
    )
