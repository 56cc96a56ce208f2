"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table cuts lineage, survives the loss of executors, and tells the planner its true size.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from placebook.files import FileSystemClient
from placebook.session import overridden, get_shared_dir

# Once a table is written, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _get_session_temp_dir(spark: SparkSession, parent: str) -> str:
    return FileSystemClient(spark, parent).make_temporary(parent, "placebook")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents last until the program exits."""
    return f"{_get_session_temp_dir(spark, get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, **options) -> DataFrame:
    """Compute `frame` once into a scratch table that lasts until the program exits."""
    return _write_and_read(
        frame, new_scratch_path(frame.sparkSession, "table"), options
    )


def materialize_with_metric(
    frame: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return a metric observed on write (default: row count)."""
    frame, observation = _attach_observation(frame, metric)
    return materialize(frame), observation.get["measure"]


class Workspace:
    """Context manager for a job's scratch tables. All of them are deleted on exit.

    A result that has to outlive the workspace must not read from it: pass it to `materialize`.
    """

    def __init__(self, spark: SparkSession):
        self._parent = get_shared_dir(spark)
        self._files = FileSystemClient(spark, self._parent)
        self._removals: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard(*self._removals)

    def table(self, frame: DataFrame, **options) -> DataFrame:
        """Materialize `frame` in this workspace. `options` are passed to the Parquet writer."""
        with ExitStack() as cleanup_stack:
            staging_dir = cleanup_stack.enter_context(
                self._files.staging(self._parent, prefix="work")
            )
            table = _write_and_read(frame, f"{staging_dir}/table", options)
            self._removals[table] = cleanup_stack.pop_all()
        return table

    def measured(
        self, frame: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Like `table`, but also return a metric observed on write (default: row count)."""
        frame, observation = _attach_observation(frame, metric)
        return self.table(frame), observation.get["measure"]

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given workspace tables. They must not be read afterwards."""
        for table in tables:
            self._removals.pop(table).close()


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit. Suited to long-running jobs."""
    with Workspace(frame.sparkSession) as workspace:
        yield workspace.table(frame)


def _attach_observation(
    frame: DataFrame, metric: Column | None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric = count("*") if metric is None else metric
    return frame.observe(observation, metric.alias("measure")), observation


def _write_and_read(frame: DataFrame, path: str, options: dict[str, Any]) -> DataFrame:
    with overridden(frame.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
