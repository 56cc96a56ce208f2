"""A folder of `<language>_cities.json` files, of any size and indentation and possibly damaged."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, left, length, when, zeroifnull

from placebook.files import FileSystemClient
from placebook.functions.naming import DOCUMENT_SUFFIX, file_name
from placebook.scratch import Workspace
from placebook.sources.chunks import CHUNK_BYTES, read_chunks
from placebook.sources.documents import (
    BAD_SHAPE,
    MISSING_KEY,
    NOT_JSON,
    VALID,
    validate_bodies,
    explode_document_records,
)
from placebook.sources.json_pieces import CHUNK_DELIMITER, split_json_files
from placebook.summaries import collect_summary

# Verdict for a file in which one record, or another value at that depth, is too large for a task.
TOO_LARGE = "too_large"

VALIDATION_RESULT_SCHEMA = "file string, language string, verdict string, record_count bigint, bad_records bigint"


@dataclass(frozen=True)
class FileValidationResult:
    """A file's result under the `validate_documents` rules. Counts are None without an array."""

    file: str
    language: str
    verdict: str = NOT_JSON
    record_count: int | None = None
    bad_records: int | None = None


class DocumentFolder:
    """Context manager that reads each file in a folder across tasks and validates it as a whole.

    Entering the context reads the files once and populates `verdicts`. Nothing is written to the
    source folder. The returned DataFrames are only valid until the context exits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
    ):
        self._spark = spark
        self._folder = folder
        self._chunk_bytes = chunk_bytes
        self._work = Workspace(spark)

    def __enter__(self) -> Self:
        try:
            self._read()
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *exc_info) -> None:
        self._work.__exit__(*exc_info)

    def rejected(self) -> list[FileValidationResult]:
        return [result for result in self.verdicts if result.verdict != VALID]

    def documents(self) -> DataFrame:
        """Return the valid files split into small documents, with the documents table's schema.

        `document_id` is the number of records that precede the document in its file.
        """
        valid_files = [
            result.file for result in self.verdicts if result.verdict == VALID
        ]
        count = col("record_count")
        offset = F.sum(count).over(Window.partitionBy("file").orderBy("place")) - count
        offsets = self._checks.filter(
            col("file").isin(valid_files) & col("counts") & (count > 0)
        )
        offsets = offsets.select("file", "place", offset.alias("document_id"))
        language = left("file", length("file") - len(DOCUMENT_SUFFIX)).alias("language")
        pieces = self._pieces.join(offsets, ["file", "place"])
        return pieces.select("document_id", language, "body")

    def records(self) -> DataFrame:
        """Like `explode_document_records`, but `record_no` is the record's position in its file."""
        position = col("document_id") + col("record_no")
        return (
            explode_document_records(self.documents())
            .withColumn("record_no", position)
            .drop("document_id")
        )

    def _read(self) -> None:
        options = {"pathGlobFilter": f"*{DOCUMENT_SUFFIX}"}
        chunks = read_chunks(
            self._spark, self._folder, CHUNK_DELIMITER, self._chunk_bytes, **options
        )
        self._pieces = split_json_files(chunks, self._work).withColumn(
            "file", file_name("path")
        )

        # If the `cities` key is duplicated, use the last one. If the top-level value is not an
        # object, every piece of the file is BAD_SHAPE.
        is_candidate = col("has_cities") | (col("verdict") == BAD_SHAPE)
        last_item = F.max(when(is_candidate, col("item"))).over(
            Window.partitionBy("file")
        )
        checks = validate_bodies(self._pieces)
        self._checks = self._work.table(
            checks.withColumn("counts", col("item") == last_item)
        )

        results_by_file = {
            row.file: row
            for row in collect_summary(_aggregate_checks_by_file(self._checks))
        }
        # Spark skips empty files, so list the folder to report them as NOT_JSON.
        file_names = FileSystemClient(self._spark, self._folder).names(self._folder)
        self.verdicts = [
            FileValidationResult(
                name,
                name.removesuffix(DOCUMENT_SUFFIX),
                *results_by_file.get(name, ())[1:],
            )
            for name in sorted(
                {*results_by_file, *filter(_is_document_name, file_names)}
            )
        ]


def _is_document_name(name: str) -> bool:
    return name.endswith(DOCUMENT_SUFFIX) and not name.startswith((".", "_"))


def _aggregate_checks_by_file(checks: DataFrame) -> DataFrame:
    def null_unless_counted(column: str) -> Column:
        return when(col("counts"), col(column))

    verdict = (
        when(bool_or((col("verdict") == NOT_JSON) & ~col("is_too_large")), NOT_JSON)
        .when(bool_or("is_too_large"), TOO_LARGE)
        .when(bool_or(null_unless_counted("verdict") == BAD_SHAPE), BAD_SHAPE)
        .when(F.sum(null_unless_counted("bad_records")) > 0, MISSING_KEY)
        .otherwise(VALID)
    )
    counts = (
        when(
            verdict.isin(MISSING_KEY, VALID),
            zeroifnull(F.sum(null_unless_counted(name))),
        ).alias(name)
        for name in ("record_count", "bad_records")
    )
    return checks.groupBy("file").agg(verdict.alias("verdict"), *counts)
