"""Read and write partitioned Parquet tables and flat files for loading into a database.

Existing output is only overwritten by functions whose names say so.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from placebook.algorithms.ordering import range_partition, range_partition_sorted
from placebook.schemas import FIELDS, KEY, RECORD_SCHEMA, TABLE_SCHEMAS
from placebook.sinks.ranges import RangedRecords, Records

FLAT_FORMATS = ("parquet", "jsonl", "csv")

# RFC 4180 quoting. As in PostgreSQL's COPY, null is an empty cell and the empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_partitioned_writer(
    df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that partitions its output by `partition_cols`.

    Rows are range-partitioned on `partition_cols` and `sort_cols`, so a skewed value is written by
    many tasks, a rare one produces a single file, and readers can skip files using `sort_cols`.
    """
    return range_partition_sorted(df, *partition_cols, *sort_cols).write.partitionBy(
        *partition_cols
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: str, partition_col: str
) -> DataFrame:
    """Read a table partitioned by a string column, restoring the schema's column order."""
    df = spark.read.schema(schema).parquet(path)
    # Partition paths encode the empty string and null identically; `partition_col` is never null.
    return df.withColumn(partition_col, coalesce(partition_col, lit(""))).select(
        StructType.fromDDL(schema).names
    )


def write_triples(triples: DataFrame, path: str) -> None:
    create_partitioned_writer(triples, ["predicate"], ["subject", "object"]).parquet(
        path
    )


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, TABLE_SCHEMAS["triples"], "predicate")


def write_gazetteer(records: Records, path: str) -> None:
    _create_language_writer(records).parquet(path)


def overwrite_language_partitions(records: DataFrame, path: str) -> None:
    """Overwrite only the gazetteer partitions for the languages present in `records`."""
    _create_language_writer(records).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, "overwrite")


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, RECORD_SCHEMA, "language")


def write_flat(records: DataFrame, path: str, file_format: str) -> None:
    """Write city records in one of `FLAT_FORMATS`, distinguishing null from the empty string."""
    writer = records.select(*FIELDS).write
    if file_format == "csv":
        writer.csv(path, **_CSV_OPTIONS)
    elif file_format == "jsonl":
        writer.json(path, ignoreNullFields=False)
    else:
        writer.format(file_format).save(path)


def read_flat(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    reader = spark.read.schema(RECORD_SCHEMA).option("mode", "FAILFAST")
    if file_format == "csv":
        # Set nullValue to a sentinel that matches no cell; otherwise Spark also reads "" as null.
        return reader.csv(
            path, multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
        )
    return reader.format("json" if file_format == "jsonl" else file_format).load(path)


def _create_language_writer(records: Records) -> DataFrameWriter:
    partitioned_df = (
        records.records
        if isinstance(records, RangedRecords)
        else range_partition(records, *KEY)
    )
    return (
        partitioned_df.select(*FIELDS)
        .sortWithinPartitions(*KEY)
        .write.partitionBy("language")
    )
