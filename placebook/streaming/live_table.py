"""Base class for streaming jobs that incrementally maintain a single table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placebook.streaming import runtime
from placebook.streaming.keyed_table import KeyedTable


class LiveTable(ABC):
    """A streaming aggregation materialized as a table in `folder`.

    Each micro-batch writes only the keys it updated. The checkpoint is stored next to the table, so
    restarting with the same folder resumes where the job stopped.
    """

    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._table = KeyedTable(spark, f"{folder}/table", self.schema, self.key)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate all input received so far into one row per key."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the `aggregate` rows updated by a micro-batch."""
        self._table.upsert(batch_df, batch_id)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        writer = (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        return runtime.start(self._spark, writer, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read()
