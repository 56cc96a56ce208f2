"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from placebook.files import FileSystemClient
from placebook.schemas import TABLE_SCHEMAS
from placebook.summaries import collect_summary

# Maximum input size per micro-batch when a stream processes a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    table: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the table as a stream that picks up files as they are added to its directory."""
    if FileSystemClient(spark, path).is_file(path):
        # Spark's file stream source accepts a directory or a glob, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)


class Tables:
    """Reader for a folder of tables, each a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_table(self._spark, self.path(table), table)

    def stream(self, table: str) -> DataFrame:
        return stream_table(self._spark, self.path(table), table)

    def languages(self) -> list[str]:
        """Return the target languages ordered by `position`."""
        rows = collect_summary(self.read("languages").select("position", "language"))
        return [language for _, language in sorted(rows)]
