"""Package distribution and Arrow batch sizing for the Python workers that run the numpy operators."""

from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from io import BytesIO
from zipfile import ZipFile

from pyspark.sql import SparkSession

from placebook.files import FileSystemClient
from placebook.scratch import new_scratch_path

# Cap the batch size: a worker holds several copies of each batch, and Spark's default allows 64 MB.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, once per session.

    An explicitly configured batch size is left unchanged. Batch size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, resources.files("placebook"), "placebook")
    path = f"{new_scratch_path(spark, 'package')}.zip"
    fs = FileSystemClient(spark, path)
    fs.write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.uri(path))


def _add_sources(archive: ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
