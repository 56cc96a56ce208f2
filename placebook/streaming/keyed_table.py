"""A merge-on-read Parquet table for streaming upserts without a rewrite on every micro-batch.

    <root>/batch=17/    delta with the rows changed by batch 17
    <root>/whole=15/    compacted snapshot of the table as of batch 15

Readers combine the latest complete snapshot with later deltas and keep the latest row per key.
Replaying a batch after a restart appends the same rows again, so upserts are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from placebook.files import FileSystemClient
from placebook.summaries import create_summary_df

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class KeyedTable:
    """A table with one row per `key`, compacted every `fold_every` batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        fold_every: int = 16,
    ):
        self._spark = spark
        self._files = FileSystemClient(spark, root)
        self._root = root
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, batch_id bigint, is_deleted boolean"
        self._key = list(key)
        self._fold_every = fold_every

    def upsert(
        self, updates_df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Upsert a batch of rows, deleting the keys of those that match `delete_if`."""
        is_deleted = lit(False) if delete_if is None else delete_if
        updates_df.select(
            *self._columns,
            lit(batch_id).cast("bigint").alias("batch_id"),
            is_deleted.alias("is_deleted"),
        ).write.parquet(f"{self._root}/batch={batch_id}", "append")
        if len(self._current_folders()) > self._fold_every:
            writer = self._current_rows().write.option(_SUCCESS_MARKER_SETTING, True)
            writer.parquet(f"{self._root}/whole={batch_id}", "append")

    def read(self) -> DataFrame:
        return self._current_rows().select(*self._columns)

    def _current_rows(self) -> DataFrame:
        if not (paths := self._current_folders()):
            return create_summary_df(self._spark, [], self._stored_schema)
        stored_df = self._spark.read.schema(self._stored_schema).parquet(*paths)
        value_cols = [column for column in stored_df.columns if column not in self._key]
        return (
            stored_df.groupBy(*self._key)
            .agg(max_by(struct(*value_cols), "batch_id").alias("newest"))
            .select(*self._key, "newest.*")
            .filter(~col("is_deleted"))
        )

    def _current_folders(self) -> list[str]:
        dir_names, last_compacted_id = [], -1
        for batch_id in reversed(self._files.numbers(self._root, "whole")):
            if self._files.exists(f"{self._root}/whole={batch_id}/_SUCCESS"):
                dir_names, last_compacted_id = [f"whole={batch_id}"], batch_id
                break
        batch_ids = self._files.numbers(self._root, "batch")
        dir_names += [
            f"batch={batch_id}"
            for batch_id in batch_ids
            if batch_id > last_compacted_id
        ]
        return [f"{self._root}/{dir_name}" for dir_name in dir_names]
