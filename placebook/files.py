"""File system operations not covered by Spark's readers and writers.

These use the Hadoop FileSystem API, so they support any path that Spark can write to.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object store schemes that Python tasks can access directly, mapped to their Arrow equivalents.
OBJECT_STORES = {"s3": "s3", "s3a": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}

# Schemes without atomic rename, and the Hadoop option that requests a conditional write.
_CONDITIONAL_CREATE_SCHEMES = {"s3", "s3a", "gs"}
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


class FileSystemClient:
    """Client for the Hadoop file system that contains `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        if is_instance_of(self._gateway, self._system, self._hadoop.ChecksumFileSystem):
            # Use the raw local file system so hidden checksum files are not moved with the output.
            self._system = self._system.getRawFileSystem()
        self._stagings: set[str] = set()

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    def qualify(self, path: str) -> str:
        """Return the fully qualified `path`, which is interpreted the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified `path`, percent-encoded for non-Hadoop libraries."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def uri_for_tasks(self, path: str) -> str:
        """Return an Arrow-compatible URI for use in Python tasks. `path` must exist."""
        resolved_uri = (
            self._system.resolvePath(self._path(path)).toUri().toASCIIString()
        )
        scheme, _, rest = resolved_uri.partition(":")
        return f"{OBJECT_STORES.get(scheme, scheme)}:{rest}"

    def resolve(self, path: str) -> str:
        """Resolve an existing `path` through any mount table to its physical location."""
        return self._system.resolvePath(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with `prefix`, or [] if `directory` is missing."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, directory: str, column: str) -> list[int]:
        """Return the values of the `column=N` partitions in `directory`, in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(directory, f"{column}=")
        )

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def read_bytes(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create_if_absent(self, path: str, content: bytes) -> bool:
        """Atomically create a small file if absent. Only one concurrent writer succeeds."""
        parent, _, name = path.rpartition("/")
        with self.staging(parent) as staging_dir:
            staging_uri = self._system.resolvePath(self._path(staging_dir)).toUri()
            try:
                if staging_uri.getScheme() in _CONDITIONAL_CREATE_SCHEMES:
                    builder = self._system.createFile(self._path(path)).overwrite(False)
                    with closing(
                        builder.opt(_CONDITIONAL_CREATE_OPTION, True).build()
                    ) as stream:
                        stream.write(content)
                    return True
                self.write_bytes(f"{staging_dir}/draft", content)
                if staging_uri.getScheme() != "file":
                    return self._system.rename(
                        self._path(f"{staging_dir}/draft"), self._path(path)
                    )
                # Use a hard link: on a mounted file system, rename overwrites an existing file.
                os.link(
                    f"{staging_uri.getPath()}/draft",
                    f"{staging_uri.getPath()}/../{name}",
                )
                return True
            except (FileExistsError, Py4JJavaError):
                if self.exists(path):
                    return False
                raise

    def move(self, source: str, target: str) -> None:
        """Move a completed file to `target`, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        if self._system.isDirectory(target_path):
            raise IsADirectoryError(target)
        if self.scheme != "file" and self._system.exists(target_path):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(
                source_path,
                target_path,
                self._array(rename_enum, [rename_enum.OVERWRITE]),
            )
        elif not (
            self._system.mkdirs(target_path.getParent())
            and self._system.rename(source_path, target_path)
        ):
            raise OSError(f"could not move {source} to {target}")

    def append_blocks(self, target: str, sources: Sequence[str]) -> None:
        """Concatenate `sources` onto `target` by moving their blocks. HDFS only."""
        string_utils = self._gateway.jvm.org.apache.hadoop.util.StringUtils
        paths = string_utils.stringToPath(
            string_utils.getStrings("\n".join(sources), "\n")
        )
        self._system.concat(self._path(target), paths)

    @contextmanager
    def staging(self, parent: str, prefix: str = "_staging") -> Iterator[str]:
        """Yield a new staging directory in `parent`, hidden by default and deleted on exit."""
        staging_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(staging_dir))
        self._stagings.add(staging_dir)
        try:
            yield staging_dir
        finally:
            self._stagings.remove(staging_dir)
            self._system.delete(self._path(staging_dir), True)

    def discard(self, staging_dir: str, name: str) -> None:
        """Delete `name` from one of this client's active staging directories ahead of cleanup."""
        if staging_dir not in self._stagings or ".." in name.split("/"):
            raise ValueError(f"{staging_dir}/{name} is not in a staging folder")
        self._system.delete(self._path(f"{staging_dir}/{name}"), True)

    def make_temporary(self, parent: str, prefix: str) -> str:
        """Create a temporary directory in `parent` that is deleted when the driver JVM exits."""
        temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def _array(self, element_class, elements):
        array = self._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array
