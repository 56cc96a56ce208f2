import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, length, struct

from placebook.llm import queries, sharding
from tests.helpers import collect_rows, read_stored_rows, table, collect_unique_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SLOT_BYTES = np.random.default_rng(0).lognormal(10, 1, 4096).astype(np.int64)


def compute_shard_loads(shard_map, slot_bytes=SLOT_BYTES):
    return np.bincount(shard_map.shard_of, slot_bytes, shard_map.shards)


def moved_bytes_fraction(old, new):
    return SLOT_BYTES[np.not_equal(old.shard_of, new.shard_of)].sum() / SLOT_BYTES.sum()


def assert_sharded(rows, source_rows):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in source_rows}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    actual = [(row["doc_id"], row["size"], row["text_crc32"]) for row in rows]
    assert sorted(actual) == sorted(expected)
    counts = Counter(row["shard"] for row in rows)
    contiguous_slots = {
        (shard, slot) for shard in range(40) for slot in range(counts[shard])
    }
    assert {(row["shard"], row["slot"]) for row in rows} == contiguous_slots


def test_stored_documents_are_balanced_by_size_across_forty_shards(spark, data_dir):
    rows = collect_rows(queries.document_shards(spark, data_dir))
    assert_sharded(rows, read_stored_rows(data_dir, "documents"))
    sizes = np.bincount([row["shard"] for row in rows], [row["size"] for row in rows])
    assert sizes.max() <= max(1.02 * sizes.mean(), *(row["size"] for row in rows))


def test_slots_and_shards_match_reference_hash_and_greedy_assignment(spark, data_dir):
    slot_by_doc, slot_bytes = {}, Counter()
    for row in read_stored_rows(data_dir, "documents"):
        slot = (
            xxhash.xxh64_intdigest(row["doc_id"].to_bytes(8, "little", signed=True), 42)
            % 8192
        )
        slot_by_doc[row["doc_id"]] = slot
        slot_bytes[slot] += len((row["text"] or "").encode()) + 16
    shard_by_slot, sizes = {}, [0] * 40
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        shard_by_slot[slot] = sizes.index(min(sizes))
        sizes[shard_by_slot[slot]] += slot_bytes[slot]
    actual = collect_unique_tuples(
        queries.document_shards(spark, data_dir), "doc_id", "virtual_slot", "shard"
    )
    assert actual == {
        (doc_id, slot, shard_by_slot[slot]) for doc_id, slot in slot_by_doc.items()
    }


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS + ["copy"] * 3000], ids=["empty", "odd"]
)
def test_sharding_handles_empty_and_edge_case_inputs(spark, tmp_path, texts):
    input_df = documents(spark, texts)
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_sharded(
        collect_rows(queries.document_shards(spark, str(tmp_path))),
        collect_rows(input_df),
    )


def test_null_doc_ids_do_not_skew_shards(spark, tmp_path):
    input_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "hex(id) AS text"
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(queries.document_shards(spark, str(tmp_path)))
    sizes = np.bincount([row["shard"] for row in rows], [row["size"] for row in rows])
    assert len({(row["shard"], row["slot"]) for row in rows}) == 6000
    assert sizes.max() <= 1.02 * sizes.mean()


def test_heavily_duplicated_row_does_not_skew_shards(spark, tmp_path):
    input_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(queries.document_shards(spark, str(tmp_path)))
    sizes = np.bincount([row["shard"] for row in rows], [row["size"] for row in rows])
    assert len(rows) == len({(row["shard"], row["slot"]) for row in rows}) == 6000
    assert sizes.max() <= 1.02 * sizes.mean()


def test_salting_preserves_slot_of_first_row_per_key(spark):
    rows = [
        (1, "b", "x"),
        (1, "a", "x"),
        (1, "b", "x"),
        (2, "c", "x"),
        *[(None, None, "x")] * 2,
    ]
    input_df = table(spark, "key int, row string, salt string", rows)
    salted_df = sharding.with_salts(input_df, "key", ["row"])
    first_rows = {(1, "a", None), (2, "c", None), (None, None, None)}
    assert Counter(map(tuple, salted_df.collect())) == Counter(
        [*first_rows, (1, "b", 1), (1, "b", 2), (None, None, 1)]
    )
    unsalted_slot, salted_slot = (
        sharding.virtual_slot(key, 2**30) for key in ("key", struct("key", "salt"))
    )
    assert (
        set(map(tuple, salted_df.filter(unsalted_slot == salted_slot).collect()))
        == first_rows
    )


@pytest.mark.parametrize("shards", [39, 40, 41, 80])
def test_rebalance_data_movement_is_near_minimal(shards):
    old_map = sharding.build_initial_shard_map(SLOT_BYTES, 40)
    new_map = sharding.rebalance(old_map, SLOT_BYTES, shards)
    assert (new_map.version, set(new_map.shard_of)) == (2, set(range(shards)))
    assert (
        np.ptp(compute_shard_loads(new_map))
        <= 0.01 * compute_shard_loads(new_map).mean()
    )
    assert moved_bytes_fraction(old_map, new_map) <= 1.25 * abs(shards - 40) / max(
        shards, 40
    )


def test_hot_slot_gets_dedicated_shard():
    skewed_bytes = SLOT_BYTES.copy()
    skewed_bytes[7] = skewed_bytes.sum() // 2
    shard_map = sharding.rebalance(
        sharding.build_initial_shard_map(SLOT_BYTES, 40), skewed_bytes, 40
    )
    assert compute_shard_loads(shard_map, skewed_bytes).max() == skewed_bytes[7]
    with pytest.raises(ValueError, match="can serve"):
        sharding.build_initial_shard_map(SLOT_BYTES, 5000)


def test_map_versions_are_persisted_and_only_records_in_reassigned_slots_move(
    spark, tmp_path
):
    input_df, key = spark.range(5000), col("id")
    store = sharding.ShardMapStore(spark, str(tmp_path / "map"))
    maps = [
        store.update(input_df, key, key % 100, shards, slots=512) for shards in (4, 5)
    ]
    assert [store.load(version) for version in store.versions()] == maps
    with pytest.raises(FileExistsError):
        store.save(maps[0])

    before_df, after_df = (
        sharding.assign_shards(input_df, key, shard_map) for shard_map in maps
    )
    moved_df = sharding.get_reassigned_records(input_df, key, *maps)
    assert collect_unique_tuples(moved_df) == collect_unique_tuples(
        after_df
    ) - collect_unique_tuples(before_df)
    assert 800 < moved_df.count() < 1300
    sharding.write_shards(after_df, str(tmp_path / "shards"))
    assert collect_unique_tuples(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_unique_tuples(after_df)


def test_null_and_duplicate_keys_get_positions_and_conflicting_columns_are_replaced(
    spark,
):
    schema = "name string, shard string, position string, row int, key int"
    input_df = table(
        spark, schema, [(name, "", "", 1, 2) for name in (None, None, "a", "a", "a")]
    )
    slot_bytes = sharding.bytes_per_slot(input_df, col("name"), length("name"))
    assigned_df = sharding.assign_shards(
        input_df, col("name"), sharding.build_initial_shard_map(slot_bytes, 1)
    )
    actual = collect_unique_tuples(
        sharding.with_positions(assigned_df, "name"), "shard", "position", "row", "key"
    )
    assert actual == {(0, position, 1, 2) for position in range(5)}
