"""Hash sharding with a fixed number of virtual slots.

A record's slot is a hash of its key and never changes. A small, versioned shard map assigns slots
to shards. Rebalancing updates the map, so only records in reassigned slots have to move.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, nullifzero, pmod, struct, xxhash64

from placebook.algorithms.ordering import range_partition_split_ties, add_row_numbers
from placebook.files import FileSystemClient
from placebook.llm.rows import array_literal
from placebook.scratch import materialize_with_metric

SLOTS = 8192

_OVERSHOOT_COST = 10


@dataclass(frozen=True)
class ShardMap:
    """A versioned slot-to-shard mapping. `shard_of[slot]` is a shard id from 0 to `shards` - 1."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def virtual_slot(key: Column, slots: int) -> Column:
    """Hash a key to its virtual slot. All null keys map to the same slot."""
    return pmod(xxhash64(key), lit(slots)).cast("int")


def with_salts(
    records: DataFrame, key_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a `salt` column so that hashing (`key_column`, `salt`) spreads a hot key over all slots.

    Each key's first row by `order_by` gets a null salt, so it keeps the unsalted key's slot. Later
    rows, including duplicates, are numbered from 1. Null is treated like any other key. An existing
    `salt` column is replaced.
    """
    rows = records.select(
        struct(key_column).alias("key"),
        struct(*order_by).alias("order"),
        struct("*").alias("row"),
    )
    duplicate_keys, num_duplicate_keys = materialize_with_metric(
        rows.groupBy("key").count().filter("count > 1")
    )
    if not num_duplicate_keys:
        return records.withColumn("salt", lit(None).cast("bigint"))
    numbered = add_row_numbers(
        rows.join(duplicate_keys, "key", "left_semi"), ["key"], ["order"], "number"
    )
    rows = numbered.unionByName(
        rows.join(duplicate_keys, "key", "left_anti"), allowMissingColumns=True
    )
    row = col("row").withField("salt", nullifzero(col("number") - 1))
    return rows.select(row.alias("row")).select("row.*")


def bytes_per_slot(
    records: DataFrame, key: Column, size: Column, slots: int = SLOTS
) -> np.ndarray:
    """Sum `size` per slot, treating null as 0. Collects at most `slots` rows to the driver."""
    totals = np.zeros(slots, np.int64)
    for slot, total in (
        records.groupBy(virtual_slot(key, slots)).agg(F.sum(size)).collect()
    ):
        totals[slot] = total or 0
    return totals


def build_initial_shard_map(slot_bytes: np.ndarray, num_shards: int) -> ShardMap:
    """Build version 1 by greedily assigning slots, largest first, to the least-loaded shard.

    Ties go to the lower id. Empty slots are assigned round-robin to spread future records evenly.
    """
    _check_shard_count(num_shards, len(slot_bytes))
    shard_of = np.where(slot_bytes > 0, -1, np.arange(len(slot_bytes)) % num_shards)
    _place_unassigned_slots(shard_of, slot_bytes, num_shards)
    return ShardMap(1, num_shards, tuple(shard_of.tolist()))


def rebalance(
    current_map: ShardMap,
    slot_bytes: np.ndarray,
    num_shards: int,
    tolerance: float = 0.01,
) -> ShardMap:
    """Build the next map version for new slot sizes or a new shard count, moving few slots.

    Slots from removed shards go to the least-loaded shards. Slots then move from larger shards to
    the smallest until loads differ by at most `tolerance` times the mean or no move improves balance.
    """
    _check_shard_count(num_shards, len(slot_bytes))
    shard_of = np.array(current_map.shard_of)
    orphaned_slots = np.flatnonzero(shard_of >= num_shards)
    shard_of[orphaned_slots] = np.where(
        slot_bytes[orphaned_slots] > 0, -1, np.arange(len(orphaned_slots)) % num_shards
    )
    _place_unassigned_slots(shard_of, slot_bytes, num_shards)

    while True:
        loads = np.bincount(shard_of, slot_bytes, num_shards)
        improves_balance = (slot_bytes > 0) & (
            slot_bytes < loads[shard_of] - loads.min()
        )
        if np.ptp(loads) <= tolerance * loads.mean() or not improves_balance.any():
            return ShardMap(
                current_map.version + 1, num_shards, tuple(shard_of.tolist())
            )
        # Penalize bytes that push either shard past the mean, since correcting that takes more moves.
        target_bytes = np.minimum(
            loads[shard_of] - loads.mean(), loads.mean() - loads.min()
        )
        move_scores = slot_bytes - _OVERSHOOT_COST * np.maximum(
            slot_bytes - target_bytes, 0
        )
        shard_of[np.where(improves_balance, move_scores, -np.inf).argmax()] = (
            loads.argmin()
        )


def assign_shards(records: DataFrame, key: Column, shard_map: ShardMap) -> DataFrame:
    """Add or replace the `virtual_slot` and `shard` columns without a shuffle.

    All rows are preserved. Rows with the same key, including null, share a shard regardless of
    their other columns. Empty input produces an empty result.
    """
    slot = virtual_slot(key, len(shard_map.shard_of))
    shard = get(array_literal(shard_map.shard_of, "int"), slot)
    return records.withColumns({"virtual_slot": slot, "shard": shard})


def get_reassigned_records(
    records: DataFrame, key: Column, old_map: ShardMap, new_map: ShardMap
) -> DataFrame:
    """Return the records whose shard differs between the two maps, with their new assignments."""
    old_shard = get(array_literal(old_map.shard_of, "int"), col("virtual_slot"))
    return assign_shards(records, key, new_map).filter(col("shard") != old_shard)


def with_positions(
    sharded_records: DataFrame, key_column: str, output_column: str = "position"
) -> DataFrame:
    """Number each shard's rows from 0 by slot and key, without shuffling a whole shard to one task."""
    row_struct = struct("*").alias("row")
    rows = sharded_records.select(
        "shard", "virtual_slot", col(key_column).alias("key"), row_struct
    )
    numbered = add_row_numbers(rows, ["shard"], ["virtual_slot", "key"], "number")
    row = col("row").withField(output_column, col("number") - 1)
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded_records: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard and ordered by slot within each shard."""
    range_partition_split_ties(
        sharded_records, "shard", "virtual_slot"
    ).write.partitionBy("shard").parquet(path)


class ShardMapStore:
    """A Parquet-backed store of immutable shard map versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystemClient(spark, path)

    def versions(self) -> list[int]:
        return self._files.numbers(self._path, "version")

    def save(self, shard_map: ShardMap) -> None:
        """Write a new version atomically."""
        target_path = f"{self._path}/version={shard_map.version}"
        if self._files.exists(target_path):
            raise FileExistsError(target_path)
        slots = pa.table(
            {"slot": range(len(shard_map.shard_of)), "shard": shard_map.shard_of}
        )
        df = self._spark.createDataFrame(slots).withColumn(
            "shards", lit(shard_map.shards)
        )
        with self._files.staging(self._path) as staging_dir:
            df.coalesce(1).write.parquet(f"{staging_dir}/map")
            self._files.move(f"{staging_dir}/map", target_path)

    def load(self, version: int) -> ShardMap:
        df = self._spark.read.parquet(f"{self._path}/version={version}")
        rows = sorted(df.select("slot", "shard", "shards").collect())
        return ShardMap(version, rows[0].shards, tuple(row.shard for row in rows))

    def update(
        self,
        records: DataFrame,
        key: Column,
        size: Column,
        num_shards: int,
        slots: int = SLOTS,
    ) -> ShardMap:
        """Compute slot sizes and save the next version. `slots` applies only to the first version."""
        if versions := self.versions():
            current_map = self.load(versions[-1])
            slot_bytes = bytes_per_slot(records, key, size, len(current_map.shard_of))
            shard_map = rebalance(current_map, slot_bytes, num_shards)
        else:
            shard_map = build_initial_shard_map(
                bytes_per_slot(records, key, size, slots), num_shards
            )
        self.save(shard_map)
        return shard_map


def _check_shard_count(num_shards: int, slots: int) -> None:
    if not 1 <= num_shards <= slots:
        raise ValueError(
            f"{slots} slots can serve 1 to {slots} shards, not {num_shards}"
        )


def _place_unassigned_slots(
    shard_of: np.ndarray, slot_bytes: np.ndarray, num_shards: int
) -> None:
    """Assign slots marked -1 in place, largest first, to the currently least-loaded shard."""
    is_assigned = shard_of >= 0
    loads = np.bincount(shard_of[is_assigned], slot_bytes[is_assigned], num_shards)
    load_heap = sorted(zip(loads.tolist(), range(num_shards)))
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        load, shard = load_heap[0]
        shard_of[slot] = shard
        heapq.heapreplace(load_heap, (load + int(slot_bytes[slot]), shard))
