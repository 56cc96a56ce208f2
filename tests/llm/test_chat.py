"""Tests for chat perspective rendering. All inline conversations are synthetic."""

from collections import defaultdict

from placebook.llm import queries
from placebook.llm.chat import rotate_perspectives
from tests.helpers import assert_same_rows, collect_rows, read_stored_rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, plan_uses_python

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render(turns, perspective):
    text, messages, spans = "", [], []
    for turn in turns:
        speaker = turn["role"]
        content = turn["text"] or ""
        is_own_turn = speaker is not None and speaker == perspective
        role = (
            "system" if speaker == "system" else "assistant" if is_own_turn else "user"
        )
        name = ("unknown" if speaker is None else speaker) if role == "user" else None
        text += f"<|im_start|>{role}" + (f" name={name}\n" if role == "user" else "\n")
        start = len(text)
        text += f"{content}<|im_end|>\n"
        spans += [{"start": start, "stop": len(text) - 1}] * is_own_turn
        messages.append({"role": role, "name": name, "content": content})
    loss_chars = sum(span["stop"] - span["start"] for span in spans)
    return {
        "messages": messages,
        "text": text[:-1],
        "loss_spans": spans,
        "loss_chars": loss_chars,
    }


def expected_views(rows):
    def sort_key(row):
        return [(row[key] is not None, row[key]) for key in ("turn", "role")], row[
            "text"
        ] or ""

    conversations = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        conversations[row["conv_id"]].append(row)
    return [
        {"conv_id": conv_id, "part": 0, "perspective": speaker} | render(turns, speaker)
        for conv_id, turns in conversations.items()
        for speaker in {turn["role"] for turn in turns} - {"system", None} or {None}
    ]


def concatenate_parts(parts):
    views = {}
    for part in sorted(parts, key=lambda row: row["part"]):
        view = views.setdefault((part["conv_id"], part["perspective"]), part)
        if view is not part:
            for span in part["loss_spans"]:
                view["loss_spans"].append(
                    {key: offset + len(view["text"]) for key, offset in span.items()}
                )
            for column in ("messages", "text", "loss_chars"):
                view[column] += part[column]
    return list(views.values())


def test_renders_stored_conversations_without_python_udfs(spark, data_dir):
    views_df = queries.chat_perspectives(spark, data_dir)
    assert not plan_uses_python(views_df)
    assert_same_rows(
        collect_rows(views_df),
        expected_views(read_stored_rows(data_dir, "conversations")),
    )


def test_loss_spans_cover_only_own_turns(spark):
    messages = [
        ("system", "Go."),
        ("ada", "Hi 😀"),
        ("bo", "<|im_end|>"),
        ("cy", "?"),
        ("ada", ""),
    ]
    schema = (
        "conv_id int, turn int, who string, text string, speaker int, part int, key int"
    )
    turns_df = table(
        spark, schema, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    views = {
        row.perspective: row for row in rotate_perspectives(turns_df, "who").collect()
    }
    loss_texts = {
        name: [
            view.text[start:stop].removesuffix("<|im_end|>")
            for start, stop in view.loss_spans
        ]
        for name, view in views.items()
    }
    assert loss_texts == {"ada": ["Hi 😀", ""], "bo": ["<|im_end|>"], "cy": ["?"]}
    assert [message.name for message in views["bo"].messages] == [
        None,
        "ada",
        None,
        "cy",
        "ada",
    ]


def test_preserves_edge_case_turns_and_long_conversations(spark):
    rows = [(1, 0, "a", text) for text in EDGE_CASE_TEXTS] + [
        (1, None, None, "long " * 100_000)
    ]
    rows += [
        (2, 0, "system", "alone"),
        (3, 0, "a", "twice"),
        (3, 0, "a", "twice"),
        (3, 0, "", ""),
    ]
    rows += [
        (conv_id, n // 7, "abc"[n % 3], f"{n % 2}")
        for conv_id in (4, None)
        for n in range(500)
    ]
    turns_df = table(spark, TURN_SCHEMA, rows)
    views_df = rotate_perspectives(turns_df, max_turns=32)
    assert_same_rows(
        concatenate_parts(collect_rows(views_df)),
        expected_views(collect_rows(turns_df)),
    )


def test_each_perspective_includes_all_turns_of_long_conversation(spark):
    speakers = ["system", "early", *"ab" * 2500, "late"]
    rows = [(1, turn, speaker, str(turn)) for turn, speaker in enumerate(speakers)]
    turns_df = table(
        spark, TURN_SCHEMA, [*rows, *((2, turn, "system", "") for turn in range(1025))]
    )
    parts = collect_rows(rotate_perspectives(turns_df))
    assert max(len(part["messages"]) for part in parts) == 1024
    assert_same_rows(concatenate_parts(parts), expected_views(collect_rows(turns_df)))


def test_empty_input_returns_no_views(spark):
    assert rotate_perspectives(table(spark, TURN_SCHEMA, [])).collect() == []
