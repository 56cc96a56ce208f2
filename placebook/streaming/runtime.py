"""Shared utilities for the streaming jobs.

Records may be weeks late and duplicates may arrive at any time, so no job sets a watermark and
state never expires. State holds one row per output key, plus one key per record in jobs that use
`deduplicate_stream`. It is stored in RocksDB rather than on the heap.
"""

import threading
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    The query processes all available data and stops, unless `trigger_interval` is set to keep it
    polling. State store settings already configured on the session take precedence.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config on start, so the config can be restored afterwards.
    with _start_lock:
        missing_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def drop_nearby_duplicates(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle or streaming state."""
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(~batch.select(key_cols).to_pandas().duplicated())
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `key_cols`, keeping the first occurrence.

    A local pass limits skew: `dropDuplicates` alone would shuffle all of a key's rows to one task.
    """
    return drop_nearby_duplicates(stream_df, key_cols).dropDuplicates(list(key_cols))
