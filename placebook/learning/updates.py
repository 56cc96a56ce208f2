"""Flag suspect fetched values before a merge overwrites good data with them.

Bad values are unlabelled, so labels are derived from the run history: a real change persists,
while an anomaly soon reverts to near the old value. The model learns the revert rate of each change
type. Values are compared with the last trusted value, so an anomaly never becomes the baseline.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    from_json,
    inline,
    least,
    lit,
    log10,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from placebook.functions.evaluation import let
from placebook.functions.text import trigrams
from placebook.functions.values import known
from placebook.learning.holdout import is_held_out
from placebook.schemas import FIELD_TYPES, FIELDS, KEY, VALUE_FIELDS
from placebook.scratch import materialize
from placebook.summaries import collect_summary

logger = logging.getLogger(__name__)

# Smoothing pseudocount of reverted changes added to each change type, so rare types stay suspect.
_SUSPECT_WITNESS_THRESHOLD = 1

_CHANGES_SCHEMA = """array<struct<run_id: bigint, old_value: string, trusted_value: string,
    new_value: string, kind: string, undone: boolean>>"""


def score_updates(
    fetched: DataFrame,
    snapshot: DataFrame,
    threshold: float = 0.5,
    confirmation_runs: int = 2,
) -> DataFrame:
    """Score every known fetched value that differs from the previous value or the trusted value.

    `score` estimates the probability that, `confirmation_runs` runs later, the field is closer to
    `trusted_value` than to `new_value`. A change type that has never persisted scores 1. A value
    that is not suspect becomes the trusted value. After `confirmation_runs` consecutive suspect
    values the next one scores 0, since the change has persisted. The Brier score on the holdout
    cities is logged.
    """
    histories = materialize(_build_field_histories(fetched, snapshot))
    # For training, use the observed outcome: a value is trusted unless it was later reverted.
    labelled_changes = _detect_changes(
        histories, lambda change: change.undone, confirmation_runs
    )
    # An anomaly usually affects all of a city's languages at once, so count each city as one sample.
    type_scores = (
        labelled_changes.filter(~is_held_out("city_id"))
        .filter("kind IS NOT NULL AND undone IS NOT NULL")
        .groupBy("kind", "city_id")
        .agg(avg((~col("undone")).cast("double")).alias("lasted"))
        .groupBy("kind")
        .agg(
            (1 - F.sum("lasted") / (count("*") + _SUSPECT_WITNESS_THRESHOLD)).alias(
                "score"
            )
        )
    )
    model = from_json(
        lit(json.dumps(dict(collect_summary(type_scores)))), "map<string, double>"
    )

    def get_score(change_type: Column) -> Column:
        return when(change_type.isNull(), 0.0).otherwise(
            coalesce(model[change_type], lit(1.0))
        )

    changes = _detect_changes(
        histories, lambda change: get_score(change.kind) > threshold, confirmation_runs
    )
    scored = changes.withColumn("score", get_score(col("kind")))
    _log_holdout_brier_score(scored.filter(is_held_out("city_id")))
    value_cols = "old_value", "trusted_value", "new_value"
    is_suspect = (col("score") > threshold).alias("is_suspect")
    return scored.select(*KEY, "run_id", "field", *value_cols, "score", is_suspect)


def _build_field_histories(fetched: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Collect the known `values` of each field that changes: the snapshot's, then one per run."""
    value_cols = (known(field).cast("string").alias(field) for field in VALUE_FIELDS)
    return (
        fetched.select("run_id", *FIELDS)
        .distinct()
        .unionByName(snapshot, allowMissingColumns=True)
        .repartition(*KEY)
        .select(*KEY, "run_id", *value_cols)
        .unpivot([*KEY, "run_id"], VALUE_FIELDS, "field", "value")
        .filter("value IS NOT NULL")
        .groupBy(*KEY, "field")
        .agg(sort_array(collect_list(struct("run_id", "value"))).alias("values"))
        .filter(size(array_distinct("values.value")) > 1)
    )


def _detect_changes(
    histories: DataFrame, is_suspect: Callable[[Column], Column], confirmation_runs: int
) -> DataFrame:
    """Return the changes in each history, retaining the trusted value when a change `is_suspect`."""
    values = col("values")

    def build_state(
        trusted: Column, is_unconfirmed: Column, suspect_count: Column, changes: Column
    ) -> Column:
        fields = {
            "trusted": trusted,
            "is_lone": is_unconfirmed,
            "doubted": suspect_count,
            "changes": changes,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    def build_change(state: Column, index: Column) -> Column:
        new = values[index].value
        last_index = size(values) - 1
        later = when(
            index < last_index,
            values[least(index + confirmation_runs, last_index)].value,
        )
        # A change from a value seen in only one run is as likely a correction as an anomaly.
        baseline_status = when(state.is_lone, "lone").otherwise("established")
        change_type = concat_ws(
            "/", "field", _change_magnitude(state.trusted, new), baseline_status
        )
        return struct(
            values[index].run_id.alias("run_id"),
            values[index - 1].value.alias("old_value"),
            state.trusted.alias("trusted_value"),
            new.alias("new_value"),
            when(
                (new != state.trusted) & (state.doubted < confirmation_runs),
                change_type,
            ).alias("kind"),
            (_value_distance(later, state.trusted) < _value_distance(later, new)).alias(
                "undone"
            ),
        )

    def update_state(state: Column, change: Column) -> Column:
        new = change.new_value
        is_changed = (new != change.trusted_value) | (new != change.old_value)
        changes = when(is_changed, array_append(state.changes, change)).otherwise(
            state.changes
        )
        return when(
            change.kind.isNotNull() & is_suspect(change),
            build_state(state.trusted, state.is_lone, state.doubted + 1, changes),
        ).otherwise(build_state(new, lit(False), lit(0), changes))

    final_state = aggregate(
        sequence(lit(1), size(values) - 1),
        build_state(
            values[0].value,
            values[0].run_id.isNotNull(),
            lit(0),
            array().cast(_CHANGES_SCHEMA),
        ),
        lambda state, index: let(
            build_change(state, index), lambda change: update_state(state, change)
        ),
    )
    return histories.select(*KEY, "field", inline(final_state.changes))


def _value_distance(left: Column, right: Column) -> Column:
    """Return the distance between two values of the current row's field, or null if either is null."""
    is_text = col("field").isin(
        [name for name, dtype in FIELD_TYPES.items() if dtype == "string"]
    )
    text_distance = (left != right).cast("int") * (
        2 - zeroifnull(_trigram_similarity(left, right))
    )
    numeric_distance = F.abs(left.try_cast("double") - right.try_cast("double"))
    return when(is_text, text_distance).otherwise(numeric_distance)


def _trigram_similarity(left: Column, right: Column) -> Column:
    intersection_size = array_size(array_intersect(trigrams(left), trigrams(right)))
    return try_divide(
        intersection_size, array_size(array_union(trigrams(left), trigrams(right)))
    )


def _change_magnitude(old: Column, new: Column) -> Column:
    """Bucket the size of a change on a coarse, field-specific scale."""
    field = col("field")
    before = old.try_cast("double")
    after = new.try_cast("double")
    log2_ratio = F.round(F.abs(log2(try_divide(after, before))))
    log10_delta = floor(log10(least(F.abs(after - before), lit(360.0))))
    coordinate_fields = [
        name for name, dtype in FIELD_TYPES.items() if dtype == "double"
    ]
    magnitude = (
        when(field == "population", log2_ratio)
        .when(field.isin(coordinate_fields), log10_delta)
        .otherwise(F.round(4 * _trigram_similarity(old, new)))
    )
    return coalesce(magnitude.cast("int").cast("string"), lit("unmeasurable"))


def _log_holdout_brier_score(holdout_df: DataFrame) -> None:
    label = col("undone").cast("double")
    brier_score, baseline = holdout_df.agg(
        avg((col("score") - label) ** 2), var_pop(label)
    ).first()
    if brier_score is not None:
        logger.info(
            "held-out Brier score: %.3f (%.3f for a constant)", brier_score, baseline
        )
