"""Bucketed record storage, so a merge reads only the files it changes and does not shuffle them.

Each language is hashed into a number of shards based on its size, and shards are hashed into
buckets. A small language therefore takes one file, a large one has a file in every bucket, and the
combined load is spread across all tasks.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from placebook.files import FileSystemClient
from placebook.schemas import FIELDS, TABLE_SCHEMAS
from placebook.session import overridden
from placebook.summaries import collect_summary, create_summary_df

SHARD = "shard"

_WRITE_SETTINGS = {
    # Inputs co-partitioned by shard can be joined on shard, language and city without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.hive.manageFilesourcePartitions": "false",
}
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -3)"


@dataclass(frozen=True)
class BucketLayout:
    """Assigns records to shards and buckets. Languages not in `shards` default to one shard."""

    buckets: int
    shards: Mapping[str, int]

    def shard(self) -> Column:
        multi_shard_counts = {
            language: count for language, count in self.shards.items() if count > 1
        }
        num_shards = coalesce(lookup_by_language(multi_shard_counts), lit(1))
        return F.hash("language", pmod(xxhash64("city_id"), num_shards))

    def bucket(self) -> Column:
        return pmod(F.hash(self.shard()), lit(self.buckets))

    def deal(self, records: DataFrame) -> DataFrame:
        """Add the SHARD column and repartition the records into one partition per bucket."""
        return records.withColumn(SHARD, self.shard()).repartition(self.buckets, SHARD)


class VersionFiles:
    """Reads and writes versioned files, such as `version=7/language=de/*.parquet`, in `folder`.

    Files are identified by percent-encoded relative paths. Spark supports bucketing only through
    its catalog, so each bucketed read or write registers a short-lived external table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = FileSystemClient(spark, folder).qualify(folder)

    def write(
        self, bucketed_df: DataFrame, version: int, num_buckets: int
    ) -> dict[str, dict[str, int]]:
        """Write a new version and return the record counts by language and file path."""
        writer = bucketed_df.select(SHARD, *FIELDS).write.partitionBy("language")
        writer = writer.bucketBy(num_buckets, SHARD).sortBy("city_id")
        with _temp_table_name(self._spark) as table_name, overridden(
            bucketed_df.sparkSession, _WRITE_SETTINGS
        ):
            writer.saveAsTable(
                table_name, "parquet", path=f"{self._folder}/version={version}"
            )

        language = coalesce("language", lit("")).alias("language")
        rows_by_file = self._scan([f"version={version}"]).groupBy(
            language, expr(_RELATIVE_PATH_EXPR).alias("path")
        )
        counts_by_path = map_from_entries(collect_list(struct("path", "count")))
        return dict(
            collect_summary(
                rows_by_file.count().groupBy("language").agg(counts_by_path)
            )
        )

    def read(self, paths: Collection[str]) -> DataFrame:
        """Read the given files or directories. Raise an error if any of them is missing."""
        if not paths:
            return create_summary_df(self._spark, [], TABLE_SCHEMAS["snapshot_cities"])
        return self._scan(paths).fillna({"language": ""})

    def read_dealt(self, paths: Collection[str], layout: BucketLayout) -> DataFrame:
        """Read the given files partitioned by their bucket `layout`, without a shuffle."""
        # The table scan silently skips missing files, so validate the paths with a plain read.
        unbucketed_df = self.read(paths)
        if not paths:
            return layout.deal(unbucketed_df.select(*FIELDS))
        versions = ",".join({path.partition("/")[0] for path in paths})
        with _temp_table_name(self._spark) as table_name:
            self._spark.sql(
                f"""CREATE TABLE {table_name} ({SHARD} int, {TABLE_SCHEMAS["snapshot_cities"]}) USING parquet
                OPTIONS (basePath :folder) CLUSTERED BY ({SHARD}) INTO {layout.buckets} BUCKETS
                LOCATION :versions""",
                {"folder": self._folder, "versions": f"{self._folder}/{{{versions}}}"},
            )
            bucketed_df = self._spark.table(table_name)
        # Spark uses this filter to prune files before opening any of them.
        pruned_df = bucketed_df.filter(
            f"{_RELATIVE_PATH_EXPR} IN ({', '.join(f"'{path}'" for path in paths)})"
        )
        return pruned_df.select(SHARD, *FIELDS).fillna({"language": ""})

    def _scan(self, paths: Collection[str]) -> DataFrame:
        reader = self._spark.read.schema(TABLE_SCHEMAS["snapshot_cities"]).option(
            "basePath", self._folder
        )
        return reader.parquet(*(f"{self._folder}/{unquote(path)}" for path in paths))


def bucket_of(path: str) -> int:
    """Parse the bucket ID that Spark encodes in a file name."""
    return int(re.search(r"_(\d+)\.[^/]*$", path)[1])


def lookup_by_language(values_by_language: Mapping[str, int]) -> Column:
    """Return the value mapped to each row's language, or null if there is none."""
    return from_json(lit(json.dumps(values_by_language)), "map<string, bigint>")[
        col("language")
    ]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"placebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
