"""Streaming upserts of fetched records into the snapshot store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from placebook.functions.values import is_known, known
from placebook.operators.snapshots import LATEST
from placebook.schemas import KEY, VALUE_FIELDS
from placebook.scratch import Workspace
from placebook.store import SnapshotStore
from placebook.streaming import runtime
from placebook.summaries import collect_summary


def start_refresh(
    fetches_df: DataFrame,
    store: SnapshotStore,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes a new version of the languages updated in each micro-batch.

    Each version rewrites only the affected buckets. Duplicates and late records superseded by newer
    runs produce no updates, so they never displace a language's backup snapshot. A value is merged
    only in the batch where it first arrives, so rolled-back values are not reapplied. The run key
    combines the query ID and batch ID, so replaying a batch after a restart is idempotent. Other
    runs may write to the store concurrently.
    """

    def publish_batch(updates_df: DataFrame, batch_id: int) -> None:
        query_id = updates_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with Workspace(updates_df.sparkSession) as workspace:
            updates_df = workspace.table(updates_df)
            language_stats = collect_summary(
                updates_df.groupBy("language").agg(bool_or("is_backdated"))
            )
            if backdated_languages := [
                language for language, has_backdated in language_stats if has_backdated
            ]:
                updates_df = workspace.table(
                    _apply_snapshot_precedence(
                        updates_df, store, backdated_languages, query_id
                    )
                )
            if language_stats:
                merge_exprs = {field: _merge_field(field) for field in VALUE_FIELDS}
                store.merge(updates_df, f"{query_id}/{batch_id}", merge_exprs)

    writer = (
        _compute_incremental_updates(fetches_df)
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch)
    )
    return runtime.start(
        fetches_df.sparkSession, writer, checkpoint_path, trigger_interval
    )


def _compute_incremental_updates(fetches_df: DataFrame) -> DataFrame:
    """Like `merge_records_in_order` by run, but null out known values from earlier micro-batches.

    The state is one row per city and does not grow with the number of runs. It tracks the city's
    first run and, for each field, the latest run with a known value. Each is stored with the batch
    where it first arrived, so a duplicate never replaces it. `is_backdated` marks a previously seen
    city whose earliest run arrived in the current batch.
    """
    run_id, batch_ts = col("run_id"), col("batch")
    unknown_values = (
        when(~is_known(field), col(field)).alias(field) for field in VALUE_FIELDS
    )
    latest_known_aggs = (
        F.max(when(is_known(field), struct(run_id, -batch_ts, batch_ts, field))).alias(
            field
        )
        for field in VALUE_FIELDS
    )
    # current_timestamp() is the same for all rows of a micro-batch, even when it is replayed.
    timestamped_df = fetches_df.withColumn("batch", unix_micros(current_timestamp()))
    state_df = timestamped_df.groupBy(*KEY).agg(
        F.min(struct(run_id, batch_ts, *unknown_values)).alias("first"),
        F.min(batch_ts).alias("first_batch"),
        F.max(batch_ts).alias("batch"),
        *latest_known_aggs,
    )

    def is_from_current_batch(state_col: str) -> Column:
        return col(state_col).batch == batch_ts

    def build_update_column(field: str) -> Column:
        fallback = when(col(field).isNull(), col("first")[field])
        return fallback.when(is_from_current_batch(field), col(field)[field]).alias(
            field
        )

    is_backdated = (
        is_from_current_batch("first") & (col("first_batch") < batch_ts)
    ).alias("is_backdated")
    changed_df = state_df.filter(
        greatest(*map(is_from_current_batch, ["first", *VALUE_FIELDS]))
    )
    return changed_df.select(
        *KEY, *map(build_update_column, VALUE_FIELDS), is_backdated
    )


def _apply_snapshot_precedence(
    updates_df: DataFrame, store: SnapshotStore, languages: list[str], query_id: str
) -> DataFrame:
    """Clear `is_backdated` for cities this query did not add, as their snapshot takes precedence."""
    is_own_commit = coalesce(col("run_key").startswith(query_id), lit(False))
    baseline_df = store.tagged(
        [LATEST], store.log().filter(~is_own_commit & col("language").isin(languages))
    )
    existing_df = baseline_df.join(
        updates_df.filter("is_backdated"), KEY, "left_semi"
    ).select(*KEY, "version")
    is_backdated = col("is_backdated") & col("version").isNull()
    return (
        updates_df.join(existing_df, KEY, "left")
        .withColumn("is_backdated", is_backdated)
        .drop("version")
    )


def _merge_field(field: str) -> Column:
    """Upsert `field`, falling back to the city's first record if neither side has a known value."""
    old, new = col("old"), col("new")
    first_value = when(old.isNull() | new.is_backdated, new[field]).otherwise(
        old[field]
    )
    return coalesce(known(field, new), known(field, old), first_value)
