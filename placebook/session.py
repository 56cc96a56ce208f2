"""Spark session creation and configuration for the gazetteer jobs."""

import logging
import tempfile
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

from placebook.errors import PlacebookError
from placebook.files import FileSystemClient

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    # Adaptive execution handles skewed join keys and picks broadcast joins from runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs repeat the same stages; the default codegen cache is too small for them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_override_lock = threading.Lock()
_previous_values: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` or `settings`."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("placebook")
        .config(map=merged_settings)
        .getOrCreate()
    )


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings: use all cores even for small inputs; list files on the driver."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.ui.showConsoleProgress": "false",
    }


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as `spark.checkpoint.dir` names it.

    A cluster must name one. A session on one machine that names none is given one.
    """
    context = spark.sparkContext
    is_local = context.master.partition("[")[0] == "local"
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local:
            raise PlacebookError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="placebook-"))
        folder = context.getCheckpointDir()
    elif not is_local:
        _warn_if_on_local_disk(spark, folder)
    return folder.rstrip("/")


@cache
def _warn_if_on_local_disk(spark: SparkSession, folder: str) -> None:
    if FileSystemClient(spark, folder).scheme == "file":
        logger.warning(
            "%s must be mounted on every executor: %s", CHECKPOINT_SETTING, folder
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_as_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as `64m`, in bytes."""
    java_utils = spark.sparkContext._gateway.jvm.org.apache.spark.network.util.JavaUtils
    return java_utils.byteStringAsBytes(spark.conf.get(name))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session and restore the previous values on exit.

    Overrides from multiple threads may overlap: the last one to exit restores the original value.
    """
    with _override_lock:
        for name, value in settings.items():
            _previous_values[spark, name].append(spark.conf.get(name, None))
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _override_lock:
            for name in settings:
                if (previous_value := _previous_values[spark, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)
                if not _previous_values[spark, name]:
                    del _previous_values[spark, name]
