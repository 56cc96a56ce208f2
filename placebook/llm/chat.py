"""Build training examples from multi-party dialogues, with each participant in turn as the assistant.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    floor,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from placebook.algorithms.ordering import add_row_numbers
from placebook.algorithms.skew import join_skewed
from placebook.functions.evaluation import evaluate_once
from placebook.llm.rows import text_or_empty
from placebook.scratch import materialize

SYSTEM = "system"
UNKNOWN_NAME = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, the role, `named` and the name (users only), `body`, content, `end`."""

    start: str = "<|im_start|>"
    named: str = " name="
    body: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Build one row per conversation and participant from `conv_id`, `turn`, speaker and `text`.

    In each row, the participant named in `perspective` is the assistant and all others are named
    users; turns by the speaker `system` remain system messages. The output has `messages`, the
    rendered `text`, and the loss mask as `loss_spans` with their total length in `loss_chars`. A
    span covers the content and end marker of one assistant message, as zero-based code point
    offsets with an exclusive `stop`. Spans are computed from lengths rather than by searching, so
    markers inside the content cannot shift them.

    Every perspective includes every turn. Conversations longer than `max_turns` are split into
    multiple rows with a zero-based `part`, so that no task collects a whole conversation.
    Concatenating the parts gives the full text, and spans are relative to their own row's text.

    Turns are ordered by `turn` (nulls first), then by speaker and text; duplicate rows are kept.
    A null text is treated as empty. A null speaker is a user named `unknown` and gets no
    perspective. A conversation without participants has a null perspective and no spans. Rows with
    a null `conv_id` form one conversation. An empty input returns no rows. Other columns are ignored.
    """
    turns = turns.select(
        "conv_id", "turn", col(speaker_col).alias("speaker"), text_or_empty()
    )
    examples = _explode_perspectives(turns, max_turns)
    prefix = when(col("part") > 0, template.separator).otherwise("")

    key_cols = ["conv_id", "part", "perspective"]
    messages = transform("turns", lambda turn: _build_message(turn, col("perspective")))
    examples = examples.select(*key_cols, evaluate_once(messages).alias("messages"))
    rendered = transform("messages", lambda message: _render_message(message, template))
    examples = examples.select(
        "*",
        concat(prefix, array_join(rendered, template.separator)).alias("text"),
        evaluate_once(_loss_spans(col("messages"), length(prefix), template)).alias(
            "loss_spans"
        ),
    )
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return examples.withColumn("loss_chars", loss_chars)


def _explode_perspectives(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return the ordered `turns` of each part, once for each `perspective` of its conversation.

    Only long conversations incur the cost of row numbering and a separate participant lookup.
    """
    order_cols = ["turn", "speaker", "text"]
    # Wrap the id in a struct, which is never null, to get a null-safe join key.
    turns = turns.select(struct("conv_id").alias("key"), *order_cols)
    long_convs = materialize(
        turns.groupBy("key").count().filter(col("count") > max_turns)
    )

    sorted_turns = sort_array(collect_list(struct(*order_cols))).alias("turns")
    speakers = array_distinct(F.filter("turns.speaker", lambda name: name != SYSTEM))
    single_part = (
        turns.join(long_convs, "key", "left_anti")
        .groupBy("key")
        .agg(lit(0).cast("bigint").alias("part"), sorted_turns)
        .withColumn("perspective", explode_outer(speakers))
    )

    numbered = add_row_numbers(
        turns.join(long_convs, "key", "left_semi"), ["key"], order_cols, "number"
    )
    part = floor((col("number") - 1) / max_turns).alias("part")
    non_system_speakers = numbered.filter(col("speaker") != SYSTEM).select(
        "key", "speaker"
    )
    participants = non_system_speakers.distinct().toDF("key", "perspective")
    multi_part = join_skewed(
        numbered.groupBy("key", part).agg(sorted_turns), participants, ["key"], "left"
    )
    return single_part.unionByName(multi_part).select(
        "key.conv_id", "part", "perspective", "turns"
    )


def _build_message(turn: Column, perspective: Column) -> Column:
    role = (
        when(turn.speaker == SYSTEM, SYSTEM)
        .when(turn.speaker == perspective, "assistant")
        .otherwise("user")
    )
    name = when(role == "user", coalesce(turn.speaker, lit(UNKNOWN_NAME)))
    return struct(role.alias("role"), name.alias("name"), turn.text.alias("content"))


def _render_header(message: Column, template: ChatTemplate) -> Column:
    name = concat(lit(template.named), message["name"])
    return concat_ws("", lit(template.start), message.role, name, lit(template.body))


def _render_message(message: Column, template: ChatTemplate) -> Column:
    return concat(_render_header(message, template), message.content, lit(template.end))


def _loss_spans(
    messages: Column, start_offset: Column, template: ChatTemplate
) -> Column:
    def update_state(state: Column, message: Column) -> Column:
        start = state.position + length(_render_header(message, template))
        stop = start + length(message.content) + len(template.end)
        with_span = array_append(
            state.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        return struct(
            (stop + len(template.separator)).alias("position"),
            when(message.role == "assistant", with_span)
            .otherwise(state.spans)
            .alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, stop: int>>")
    initial_state = struct(start_offset.alias("position"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, update_state, lambda state: state.spans)
