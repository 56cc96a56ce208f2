"""Formatting of file names, snapshot addresses and timestamps for documents and manifests."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_seconds,
    translate,
    unix_seconds,
    url_decode,
)

DOCUMENT_SUFFIX = "_cities.json"
ADDRESS_ROOT = "gazetteer"


def document_name(language: Column | str) -> Column:
    """The file name of a language's document, such as `de_cities.json`."""
    return concat(language, lit(DOCUMENT_SUFFIX))


def decoded(path: Column | str) -> Column:
    """Decode a percent-encoded input file path reported by Spark."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def file_name(path_column: str = "_metadata.file_path") -> Column:
    """Extract the decoded file name from `path_column`, by default the row's source file."""
    return decoded(substring_index(path_column, "/", -1))


def snapshot_address(
    language: Column | str, tag: Column | str, root: str = ADDRESS_ROOT
) -> Column:
    """Return the address of a published snapshot, such as `gazetteer/de:latest`."""
    return concat(lit(f"{root}/"), language, lit(":"), tag)


def utc_stamp(instant: Column | str) -> Column:
    """`instant` like `2025-03-16T02:00:00Z`, whatever the session's time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = epoch + unix_seconds(instant) * expr("INTERVAL 1 SECOND")
    return concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate `instant` to the UTC hour, regardless of the session time zone."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))
