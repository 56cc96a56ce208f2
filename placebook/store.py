"""Versioned snapshot store: all published versions of each language, plus the commit log.

    <root>/claims/7                                 marker that reserves version 7 for a run
    <root>/cities/version=7/language=de/*.parquet   bucket files written by that run
    <root>/lists/7.json                             snapshot manifests, including reused files
    <root>/log/*.parquet                            commit log of published versions

Files are written in this order, and readers resolve snapshots through the log, so a partial run is
never visible and never displaces a language's backup snapshot. The store is append-only.

Writers use optimistic concurrency control. Claims and numbered commit files are created atomically,
so each belongs to exactly one run. If the log has a newer snapshot than the one a run started from,
the run retries that language.
"""

import json
import logging
import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import count, groupby
from operator import attrgetter
from typing import Any, Self
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count_if, lit, struct, when

from placebook.errors import PlacebookError
from placebook.files import FileSystemClient
from placebook.operators.merge import outer_join_records, build_upsert_columns
from placebook.operators.snapshots import (
    LATEST,
    PREVIOUS,
    SNAPSHOT_KEY,
    is_in_snapshots,
    get_tagged_versions,
    count_records_by_version,
)
from placebook.schemas import FIELDS, KEY
from placebook.session import get_shuffle_partitions
from placebook.sinks.buckets import (
    SHARD,
    BucketLayout,
    VersionFiles,
    bucket_of,
    lookup_by_language,
)
from placebook.sinks.tables import create_partitioned_writer
from placebook.sources.tables import read_table
from placebook.summaries import (
    to_arrow_table,
    collect_summary,
    collect_languages,
    create_summary_df,
)

logger = logging.getLogger(__name__)

# `run_key` identifies the publishing run. An entry with `withdrawn` set rolls back its version.
# `location` is the path of the external table, if the records are not in the store itself.
LOG_SCHEMA = (
    "language string, version bigint, published_at timestamp, record_count bigint, "
    "run_key string, withdrawn boolean, location string"
)

RECORDS_PER_SHARD = 1_000_000

# Hive-style partition paths percent-encode these characters and use a placeholder for empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class SnapshotManifest:
    """A snapshot's bucket layout and its data `files`, each with its record count.

    If `is_merged`, the snapshot derives from version `base` and can only be committed on top of it.
    """

    buckets: int
    shards: int
    files: Mapping[str, int]
    is_merged: bool = False
    base: int | None = None

    @property
    def record_count(self) -> int:
        return sum(self.files.values())


@dataclass(frozen=True)
class _MergePlan:
    """The bucketed target records of a merge, with their languages, and the files to reuse."""

    layout: BucketLayout
    old_sides: list[tuple[list[str], DataFrame]]
    shared_files: dict[str, dict[str, int]]


class SnapshotStore:
    """A snapshot store at `root`. A missing directory is treated as an empty store.

    Each language gets one shard per `shard_records` records and is resharded once it exceeds twice
    that capacity. The bucket count is the highest shuffle partition count of any writer so far.
    """

    def __init__(
        self, spark: SparkSession, root: str, shard_records: int = RECORDS_PER_SHARD
    ):
        self._spark = spark
        self._root = root
        self._shard_records = shard_records
        self._files = FileSystemClient(spark, root)
        self._cities = f"{root}/cities"
        self._log = f"{root}/log"
        self._versions = VersionFiles(spark, self._cities)

    @classmethod
    def from_tables(cls, versioned_df: DataFrame, log_df: DataFrame, root: str) -> Self:
        """Create a store by copying versioned records and their commit log."""
        store = cls._new(versioned_df.sparkSession, root)
        records_df = versioned_df.select("version", *FIELDS)
        create_partitioned_writer(
            records_df, ["version", "language"], ["city_id"]
        ).parquet(store._cities)
        entries_df = log_df.drop("record_count", "location").join(
            count_records_by_version(versioned_df), SNAPSHOT_KEY, "left"
        )
        entries_df.fillna({"record_count": 0}).coalesce(1).write.parquet(store._log)
        return store

    @classmethod
    def shallow_copy(cls, table_path: str, log_df: DataFrame, root: str) -> Self:
        """Like `from_tables`, but copy only the log and read the records in place.

        Published versions are immutable, so the table at `table_path` is never modified.
        """
        store = cls._new(log_df.sparkSession, root)
        location = FileSystemClient(log_df.sparkSession, table_path).qualify(table_path)
        log_df.withColumn("location", lit(location)).coalesce(1).write.parquet(
            store._log
        )
        return store

    @classmethod
    def _new(
        cls, spark: SparkSession, root: str, shard_records: int = RECORDS_PER_SHARD
    ) -> Self:
        store = cls(spark, root, shard_records)
        if store._files.names(root):
            raise PlacebookError(f"{root} is not empty")
        return store

    def log(self) -> DataFrame:
        """Return the log entries of published versions that have not been rolled back."""
        return self._marked_log().filter(~col("withdrawn")).drop("withdrawn")

    def stored(self) -> DataFrame:
        """Return all rows under the store root, committed or not, with the version that wrote them."""
        return self._versions.read([""] if self._files.exists(self._cities) else [])

    def latest(self, languages: Collection[str] | None = None) -> DataFrame:
        """Return the records of each language's latest snapshot, optionally only for `languages`."""
        heads = self._heads().values()
        selected_heads = (
            head for head in heads if languages is None or head.language in languages
        )
        return self._snapshots(selected_heads).select(*FIELDS)

    def tagged(
        self, tags: Sequence[str] = (LATEST, PREVIOUS), log_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the records that currently have one of `tags`, with their `tag` and `version`.

        Only the matching files are listed, and later commits do not affect the result. If `log_df`
        is a subset of the store's log, tags are resolved against that subset only.
        """
        entries = _get_latest_and_previous_entries(
            self.log() if log_df is None else log_df
        )

        def read_tag(tag: str) -> DataFrame:
            records_df = self._snapshots(
                entry for entry in entries if entry.tag == tag and tag in tags
            )
            return records_df.select(lit(tag).alias("tag"), "*")

        return read_tag(LATEST).union(read_tag(PREVIOUS))

    def published_by(self, run_key: str) -> list[str]:
        """Return the languages published by a run, including any that were later rolled back."""
        return sorted(
            language for language, head in self._heads(run_key).items() if head.is_done
        )

    def publish(self, records_df: DataFrame, run_key: str) -> list[str]:
        """Publish `records_df` as the latest snapshots and return the languages published.

        Languages already published by `run_key` are skipped, so reruns are idempotent. The publish,
        merge and stage methods scan their input more than once, so it should be cheap to read.
        """
        return self._publish_all(self.stage, records_df, run_key)

    def merge(
        self,
        updates_df: DataFrame,
        run_key: str,
        values: Mapping[str, Column] | None = None,
    ) -> list[str]:
        """Like `publish`, but upsert `updates_df` into the latest snapshots as of commit time."""
        return self._publish_all(
            partial(self.stage_merge, values=values), updates_df, run_key
        )

    def stage(self, records_df: DataFrame) -> int:
        """Write `records_df` as a new, uncommitted version and return its number."""
        heads = self._heads()
        records_df = records_df.fillna({"language": ""})
        layout = self._layout_for(records_df, self._lists_of(heads.values()))
        version = self._claim(heads)
        self._write_version(layout.deal(records_df), version, layout, shared={})
        return version

    def stage_merge(
        self, updates_df: DataFrame, values: Mapping[str, Column] | None = None
    ) -> int:
        """Like `stage`, but upsert `updates_df` into the latest snapshots.

        Only buckets with updates are read and rewritten; the new version reuses the other files.
        `values` replaces the default merge expressions from `build_upsert_columns`.
        """
        heads, updates_df = self._heads(), updates_df.fillna({"language": ""})
        plan = self._plan_merge(updates_df, heads)
        layout = plan.layout
        version = self._claim(heads)
        manifests = {}

        def upsert_languages(languages: list[str], target_df: DataFrame) -> DataFrame:
            source_df = layout.deal(updates_df.filter(col("language").isin(languages)))
            joined_df = outer_join_records(target_df, source_df, [SHARD, *KEY])
            return joined_df.withColumns(values or build_upsert_columns()).select(
                SHARD, *FIELDS
            )

        if merged_dfs := [
            upsert_languages(languages, target_df)
            for languages, target_df in plan.old_sides
        ]:
            written_files = self._versions.write(
                reduce(DataFrame.union, merged_dfs), version, layout.buckets
            )
            for language, files in written_files.items():
                manifests[language] = SnapshotManifest(
                    layout.buckets,
                    layout.shards[language],
                    plan.shared_files.get(language, {}) | files,
                    is_merged=True,
                    base=heads[language].version if language in heads else None,
                )
        self._write_lists(version, manifests)
        return version

    def commit(
        self, version: int, run_key: str, languages: Collection[str] | None = None
    ) -> list[str]:
        """Commit a staged version, optionally only for `languages`, and return those committed.

        A language is skipped if this run already published it or if it has a write conflict: another
        run committed a higher version or, for a merge, the base snapshot is no longer the latest.
        """
        staged = sorted(self._read_lists(version).items())
        selected = [
            (language, manifest)
            for language, manifest in staged
            if languages is None or language in languages
        ]

        def can_commit(manifest: SnapshotManifest, head: Row | None) -> bool:
            head_version = head.version if head else None
            if head and head.is_done:
                return False
            return (
                manifest.base == head_version
                if manifest.is_merged
                else head_version is None or head_version < version
            )

        def build_commit_entries() -> list[dict[str, Any]]:
            heads = self._heads(run_key)
            return [
                {
                    "language": language,
                    "record_count": manifest.record_count,
                    "run_key": run_key,
                }
                for language, manifest in selected
                if can_commit(manifest, heads.get(language))
            ]

        committed = self._extend_log(version, build_commit_entries) if selected else []
        for language, manifest in selected:
            if language in committed:
                logger.info(
                    "%s: version %d has %d records",
                    language,
                    version,
                    manifest.record_count,
                )
        return committed

    def roll_back(self, version: int) -> list[str]:
        """Roll back `version` for each language with an older version and return those languages."""

        def build_rollback_entries() -> list[dict[str, Any]]:
            min_version = F.min("version").over(Window.partitionBy("language"))
            entries_df = self.log().withColumn("has_backup", min_version < version)
            rollback_df = entries_df.filter(
                (col("version") == version) & col("has_backup")
            )
            return [
                {"language": language, "withdrawn": True}
                for language in collect_languages(rollback_df)
            ]

        return self._extend_log(version, build_rollback_entries)

    def compact_into(self, root: str) -> Self:
        """Copy each language's latest and previous snapshots and log entries into a new store.

        Buckets are copied without a shuffle, and those shared by both snapshots are copied once.
        Snapshots imported from a table are bucketed, so the next merge rewrites only the affected
        buckets. This store is left intact, so readers can migrate before it is deleted.
        """
        store = self._new(self._spark, root, self._shard_records)
        log_df = self.log()
        retained_entries = sorted(
            _get_latest_and_previous_entries(log_df), key=attrgetter("version")
        )
        source_manifests = {}
        target_manifests = {}
        count_rows = []
        for version, group in groupby(retained_entries, attrgetter("version")):
            entries = list(group)
            if manifests := self._lists_of(entries):
                layout, records_df, shared_files = self._plan_copy(
                    manifests, source_manifests, target_manifests
                )
            else:
                snapshots_df = self._snapshots(entries)
                layout = self._layout_for(snapshots_df, target_manifests)
                shared_files = {}
                records_df = layout.deal(snapshots_df)
            new_manifests = store._write_version(
                records_df, version, layout, shared_files
            )
            source_manifests = source_manifests | manifests
            target_manifests = target_manifests | new_manifests
            for entry in entries:
                record_count = (
                    new_manifests[entry.language].record_count
                    if entry.language in new_manifests
                    else 0
                )
                count_rows.append(
                    {
                        "language": entry.language,
                        "version": version,
                        "record_count": record_count,
                    }
                )

        counts_df = create_summary_df(self._spark, count_rows, LOG_SCHEMA).select(
            *SNAPSHOT_KEY, "record_count"
        )
        entries_df = log_df.drop("record_count", "location").join(
            counts_df, SNAPSHOT_KEY
        )
        entries_df.coalesce(1).write.parquet(store._log)
        return store

    def _publish_all(
        self, stage_fn: Callable[[DataFrame], int], records_df: DataFrame, run_key: str
    ) -> list[str]:
        published = []
        while True:
            version = stage_fn(
                records_df.filter(~col("language").isin(self.published_by(run_key)))
            )
            published += self.commit(version, run_key)
            if not (conflicts := sorted(self._read_lists(version).keys() - published)):
                return sorted(published)
            logger.info(
                "run %s was overtaken, and repeats: %s", run_key, ", ".join(conflicts)
            )

    def _plan_merge(
        self, updates_df: DataFrame, heads: Mapping[str, Row]
    ) -> _MergePlan:
        """Plan a merge that reuses each language's bucket layout unless it is missing or too small."""
        manifests = self._lists_of(heads.values())
        layout = BucketLayout(
            self._buckets(manifests),
            {language: manifest.shards for language, manifest in manifests.items()},
        )
        update_stats_df = updates_df.groupBy("language").agg(
            F.count("*"), collect_set(layout.bucket())
        )
        rewrite_paths = []
        shared_files = {}
        update_counts = {}
        for language, update_count, buckets in collect_summary(update_stats_df):
            manifest, affected_buckets = manifests.get(language), set(buckets)
            if (
                manifest
                and manifest.buckets == layout.buckets
                and self._has_room(manifest, update_count)
            ):
                files = manifest.files.items()
                shared_files[language] = {
                    path: n
                    for path, n in files
                    if bucket_of(path) not in affected_buckets
                }
                rewrite_paths += manifest.files.keys() - shared_files[language].keys()
            else:
                update_counts[language] = update_count

        targets = (
            [([*shared_files], self._versions.read_dealt(rewrite_paths, layout))]
            if shared_files
            else []
        )
        if update_counts:
            rebucket_df = self._snapshots(
                heads[language] for language in update_counts.keys() & heads.keys()
            )
            existing_counts = (
                dict(collect_summary(rebucket_df.groupBy("language").count()))
                if heads
                else {}
            )
            shard_counts = {
                language: self._shards_for(
                    max(update_counts[language], existing_counts.get(language, 0))
                )
                for language in update_counts
            }
            layout = BucketLayout(layout.buckets, {**layout.shards, **shard_counts})
            targets.append(([*update_counts], layout.deal(rebucket_df.select(*FIELDS))))
        return _MergePlan(layout, targets, shared_files)

    def _plan_copy(
        self,
        manifests: Mapping[str, SnapshotManifest],
        source_manifests: Mapping[str, SnapshotManifest],
        target_manifests: Mapping[str, SnapshotManifest],
    ) -> tuple[BucketLayout, DataFrame, dict[str, dict[str, int]]]:
        """Return a version's layout, the records left to copy, and the copied files it can reuse.

        `source_manifests` and `target_manifests` cover older snapshots in this store and the new one.
        """
        paths, shared_files = [], {}
        for language, manifest in manifests.items():
            common_paths = manifest.files.keys() & (
                source_manifests[language].files if language in source_manifests else ()
            )
            paths += manifest.files.keys() - common_paths
            if shared_buckets := set(map(bucket_of, common_paths)):
                files = target_manifests[language].files.items()
                shared_files[language] = {
                    path: n for path, n in files if bucket_of(path) in shared_buckets
                }
        (num_buckets,) = {manifest.buckets for manifest in manifests.values()}
        layout = BucketLayout(
            num_buckets,
            {language: manifest.shards for language, manifest in manifests.items()},
        )
        return (
            layout,
            self._versions.read(paths).withColumn(SHARD, layout.shard()),
            shared_files,
        )

    def _layout_for(
        self, records_df: DataFrame, manifests: Mapping[str, SnapshotManifest]
    ) -> BucketLayout:
        record_counts = collect_summary(records_df.groupBy("language").count())
        return BucketLayout(
            self._buckets(manifests),
            {language: self._shards_for(n) for language, n in record_counts},
        )

    def _shards_for(self, record_count: int) -> int:
        return math.ceil(record_count / self._shard_records)

    def _has_room(self, manifest: SnapshotManifest, update_count: int) -> bool:
        return (
            self._shards_for(max(manifest.record_count, update_count))
            <= 2 * manifest.shards
        )

    def _buckets(self, manifests: Mapping[str, SnapshotManifest]) -> int:
        return max(
            [
                get_shuffle_partitions(self._spark),
                *(manifest.buckets for manifest in manifests.values()),
            ]
        )

    def _claim(self, heads: Mapping[str, Row]) -> int:
        """Atomically reserve a unique version number."""
        for version in count(
            1 + max((head.highest for head in heads.values()), default=0)
        ):
            is_unused = not self._files.exists(f"{self._cities}/version={version}")
            if is_unused and self._files.create_if_absent(
                f"{self._root}/claims/{version}", b""
            ):
                return version

    def _write_version(
        self,
        bucketed_df: DataFrame,
        version: int,
        layout: BucketLayout,
        shared: Mapping[str, dict[str, int]],
    ) -> dict[str, SnapshotManifest]:
        """Write the languages in `layout`, with manifests listing their new and `shared` files."""
        written_files = (
            self._versions.write(bucketed_df, version, layout.buckets)
            if layout.shards
            else {}
        )
        manifests = {
            language: SnapshotManifest(
                layout.buckets,
                num_shards,
                shared.get(language, {}) | written_files.get(language, {}),
            )
            for language, num_shards in layout.shards.items()
        }
        self._write_lists(version, manifests)
        return manifests

    def _write_lists(
        self, version: int, manifests: Mapping[str, SnapshotManifest]
    ) -> None:
        content = json.dumps(manifests, default=vars).encode()
        self._files.write_bytes(f"{self._root}/lists/{version}.json", content)

    def _read_lists(self, version: int) -> dict[str, SnapshotManifest]:
        """Read a version's manifests by language. Versions imported from a table have none."""
        path = f"{self._root}/lists/{version}.json"
        content = (
            json.loads(self._files.read_bytes(path)) if self._files.exists(path) else {}
        )
        return {
            language: SnapshotManifest(**fields) for language, fields in content.items()
        }

    def _lists_of(self, entries: Iterable[Row]) -> dict[str, SnapshotManifest]:
        managed_entries = [
            entry
            for entry in entries
            if entry.version is not None and not entry.location
        ]
        manifests_by_version = {
            version: self._read_lists(version)
            for version in {entry.version for entry in managed_entries}
        }
        manifests = {
            entry.language: manifests_by_version[entry.version].get(entry.language)
            for entry in managed_entries
        }
        return {
            language: manifest for language, manifest in manifests.items() if manifest
        }

    def _snapshots(self, entries: Iterable[Row]) -> DataFrame:
        """Read the records and `version` for the given log entries (at most one per language)."""
        entries_by_location = defaultdict(list)
        for entry in entries:
            if entry.version is not None and entry.record_count != 0:
                entries_by_location[entry.location].append(entry)
        managed_entries = entries_by_location.pop(None, [])
        manifests = self._lists_of(managed_entries)
        paths = []
        for entry in managed_entries:
            paths += (
                manifests[entry.language].files
                if entry.language in manifests
                else [_folder(entry)]
            )
        version_col = lookup_by_language(
            {entry.language: entry.version for entry in managed_entries}
        )
        snapshot_dfs = [self._versions.read(paths).withColumn("version", version_col)]
        for location, external_entries in entries_by_location.items():
            external_df = read_table(self._spark, location, "snapshot_cities")
            snapshot_dfs.append(external_df.filter(is_in_snapshots(external_entries)))
        return reduce(
            DataFrame.union, (df.select("version", *FIELDS) for df in snapshot_dfs)
        )

    def _heads(self, run_key: str = "") -> dict[str, Row]:
        """Return each logged language's latest active entry, if any, and its `highest` version.

        `is_done` indicates whether `run_key` has already published the language.
        """
        if not self._files.exists(self._log):
            return {}
        active_entry = when(
            ~col("withdrawn"), struct("version", "location", "record_count")
        )
        heads_df = (
            self._marked_log()
            .groupBy("language")
            .agg(
                F.max(active_entry).alias("latest"),
                F.max("version").alias("highest"),
                bool_or(col("run_key") == run_key).alias("is_done"),
            )
        )
        return {
            head.language: head
            for head in collect_summary(heads_df.select("*", "latest.*"))
        }

    def _marked_log(self) -> DataFrame:
        """Return all log entries, with `withdrawn` set on those whose version was rolled back.

        The log has one entry per run and language, so it is small enough to query without a shuffle.
        """
        if not self._files.exists(self._log):
            return create_summary_df(self._spark, [], LOG_SCHEMA)
        entries_df = self._spark.read.schema(LOG_SCHEMA).parquet(self._log).coalesce(1)
        rollback_count = count_if("withdrawn").over(Window.partitionBy(*SNAPSHOT_KEY))
        return entries_df.withColumn("withdrawn", rollback_count > 0)

    def _extend_log(
        self, version: int, build_entries: Callable[[], list[dict[str, Any]]]
    ) -> list[str]:
        """Append the entries that `build_entries` derives from the log and return their languages.

        Entries are written to the next numbered commit file. If a concurrent run creates that file
        first, the entries may be stale, so they are rebuilt before retrying.
        """
        while True:
            commit_number = 1 + len(self._files.names(self._log, "commit-"))
            if not (entries := build_entries()):
                return []
            commit_metadata = {"version": version, "published_at": datetime.now(UTC)}
            buffer = pa.BufferOutputStream()
            pq.write_table(
                to_arrow_table(
                    (entry | commit_metadata for entry in entries), LOG_SCHEMA
                ),
                buffer,
            )
            path = f"{self._log}/commit-{commit_number:08}.parquet"
            if self._files.create_if_absent(path, buffer.getvalue().to_pybytes()):
                return [entry["language"] for entry in entries]


def _get_latest_and_previous_entries(log_df: DataFrame) -> list[Row]:
    """Return the latest and previous log entries for each language."""
    agg_exprs = F.max("location").alias("location"), F.max("record_count").alias(
        "record_count"
    )
    return collect_summary(get_tagged_versions(log_df, *agg_exprs))


def _folder(entry: Row) -> str:
    """Return the partition path of a snapshot imported from a table."""
    escaped_language = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", entry.language
    )
    return f"version={entry.version}/language={quote(escaped_language) or _HIVE_DEFAULT_PARTITION}"
