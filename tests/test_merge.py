import itertools
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st

from placebook.operators import fetches, merge
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    record,
    records,
    collect_rows,
    table,
    collect_unique_tuples,
)

TEXTS = st.sampled_from([None, "", " ", "a", "A"])
RUNS = st.lists(
    st.builds(
        record,
        st.sampled_from(["Q1", "Q2", "q1"]),
        st.sampled_from(["en", "de"]),
        city_name=TEXTS,
        country_code=TEXTS,
        latitude=st.sampled_from([None, 0.0, -0.0, 1.5]),
        population=st.sampled_from([None, 0, -1, 7]),
    ),
    unique_by=lambda row: (row["language"], row["city_id"]),
)


def generate_all_histories(num_runs):
    """Return records for each run, covering every sequence of missing and known values."""
    states = [(None, None), ("", 0), ("A", -1), ("B", 2)]
    histories = list(itertools.product([*states, None], repeat=num_runs))
    return [
        [
            record(
                f"Q{index}", country=state[0], population=state[1], longitude=state[1]
            )
            for index, history in enumerate(histories)
            if (state := history[run_id])
        ]
        for run_id in range(num_runs)
    ]


def test_upsert_matches_reference_for_all_state_pairs(spark):
    old, new = (collect_rows(records(spark, *run)) for run in generate_all_histories(2))
    merged_df = merge.upsert(records(spark, *old), records(spark, *new))
    assert_same_rows(collect_rows(merged_df), brute_force.upsert(old, new))


def test_ordered_merge_matches_sequential_upserts(spark):
    runs = [collect_rows(records(spark, *run)) for run in generate_all_histories(3)]
    fetched_rows = [
        row | {"run_id": run_id} for run_id, run in enumerate(runs) for row in run
    ]
    merged_df = merge.merge_records_in_order(
        table(spark, "fetched_cities", fetched_rows[::-1] * 2), "run_id"
    )
    assert_same_rows(collect_rows(merged_df), reduce(brute_force.upsert, runs))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(old=RUNS, new=RUNS)
def test_upsert_is_idempotent(spark, old, new):
    merged_once_df = merge.upsert(records(spark, *old), records(spark, *new))
    merged_twice_df = merge.upsert(merged_once_df, records(spark, *new))
    assert_same_rows(collect_rows(merged_twice_df), brute_force.upsert(old, new))


def test_merge_counts_distinguish_matched_from_changed_records(spark):
    old = [
        record("same", population=5),
        record("changed"),
        record("kept"),
        record("Q1", "de"),
    ]
    new = [
        record("same", population=0),
        record("changed", country="X"),
        *[record("added")] * 2,
    ]
    counts_df = merge.compute_merge_counts(records(spark, *old), records(spark, *new))
    assert collect_unique_tuples(counts_df) == {("en", 3, 4, 4, 1, 2, 1)}


def test_population_jump_detection_is_exact_at_threshold_and_int64_limit(spark):
    populations = [10, 99, None, 0, 990, 99, 2**63 - 1, 2**62]
    rows = [
        record("Q1", population=value, run_id=run_id)
        for run_id, value in enumerate(populations)
    ]
    jumps_df = fetches.detect_population_jumps(table(spark, "fetched_cities", rows * 2))
    assert collect_unique_tuples(jumps_df, "previous_run_id", "run_id") == {
        (1, 4),
        (4, 5),
        (5, 6),
    }
