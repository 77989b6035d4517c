"""Tests for resolving and rendering chat messages. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tablesweep.llm import chat
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan

MESSAGES_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"
EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


@pytest.mark.parametrize("crowded", [2, chat.CROWDED_EVENTS])
def test_applies_deltas_edits_and_regenerations_in_sequence_order(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(chat, "CROWDED_EVENTS", crowded)
    histories = {
        "Hello there": [
            (1, "message", "Hel"),
            (2, "delta", "lo"),
            (10, "delta", " there"),
        ],
        "fixed!": [(1, "message", "typo"), (2, "edit", "fixed"), (3, "delta", "!")],
        "new": [(1, "delta", "old"), (2, "regenerate", None), (3, "delta", "new")],
        "haha": [(1, "delta", "ha"), (1, "delta", "ha"), (2, "delta", "ha")],
        "back": [(1, "message", "x"), (2, "delete", None), (3, "edit", "back")],
        "tie": [
            (1, "delta", "e"),
            (1, "message", "ti"),
            (2, "typing", "?"),
            (3, None, "?"),
        ],
        "ab": [(None, "delta", "a"), (0, "delta", "b"), (1, "delta", None)],
        None: [(1, "message", "x"), (2, "delete", None), (3, "delta", "late")],
    }
    events = [
        (None, turn, None, seq, kind, "user" if i == 0 else None, text)
        for turn, history in enumerate(histories.values())
        for i, (seq, kind, text) in enumerate(history)
    ]
    random.Random(0).shuffle(events)
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENTS_SCHEMA), "message", "events"
    )
    resolved = chat.resolve_messages(events_df).orderBy("turn").collect()
    assert [(m.role, m.text) for m in resolved] == [
        ("user", text) for text in histories if text
    ]


def test_reconstructs_long_message_from_many_deltas(spark):
    deltas = spark.range(100_000).selectExpr(
        *(
            "1 AS conv_id",
            "0 AS turn",
            "0 AS message_id",
            "id AS seq",
            "'delta' AS kind",
        ),
        *("'assistant' AS role", "concat(id, ' ') AS text"),
    )
    (message,) = chat.resolve_messages(deltas).collect()
    assert message.text == "".join(f"{number} " for number in range(100_000))


def test_format_events_resolves_and_renders_in_one_shuffle(spark):
    events_df = spark.range(9_000).selectExpr(
        *("id % 2 AS conv_id", "if(id < 3000, id div 6, 7) AS turn", "0 AS message_id"),
        *(
            "id AS seq",
            "if(id % 5 = 0, 'edit', 'delta') AS kind",
            "concat(id, ' ') AS text",
        ),
        "if(id < 3000, 'assistant', 'later') AS role",
    )
    texts = {}
    for event in events_df.collect():
        key = event.conv_id, event.turn
        texts[key] = texts.get(key, "") * (event.kind == "delta") + event.text
    expected = {}
    for (conv_id, turn), text in sorted(texts.items()):
        key = conv_id, turn // 100
        expected[key] = expected.get(key, "") + f"### assistant: {text}</turn>\n"
    parts = chat.format_events(
        with_conflicting_columns(events_df, "part", "last_reset"), 100
    )
    assert get_physical_plan(parts).count("hashpartitioning(") == 1
    assert {
        (row.conv_id, row.part): row.formatted for row in parts.collect()
    } == expected


def test_renders_chat_template_and_loss_mask(spark):
    messages = [(1, None, 0, None, None), (1, 1, 0, "assistant", "é</turn>")]
    messages += [(1, 0, 0, "user", "hi")]
    first, last = (
        chat.render_messages(spark.createDataFrame(messages, MESSAGES_SCHEMA))
        .orderBy("part")
        .collect()
    )
    assert first.formatted == "### user: hi</turn>\n### assistant: é<\\/turn></turn>\n"
    assert [first.formatted[s.start : s.end] for s in first.loss_spans] == [
        "é<\\/turn>"
    ]
    assert (last.formatted, last.loss_spans) == ("### : </turn>\n", [])


def test_long_conversation_with_adversarial_text_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "<",
        "/turn>",
        "\n",
        ": ",
        ":",
        " ",
        "😀",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(2_000)
    ]
    turns.append(("assistant", "long \\ " * 100_000))
    messages = [(1, i // 2, i % 2, *turn) for i, turn in enumerate(turns)]
    formatted = F.col("formatted")
    parts = (
        chat.render_messages(spark.createDataFrame(messages, MESSAGES_SCHEMA))
        .withColumn("turns", chat.parse_turns(formatted))
        .withColumn("learned", chat.extract_loss_text(formatted, F.col("loss_spans")))
        .orderBy("part")
        .collect()
    )
    assert len(parts) == 4
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert "".join(p.learned for p in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    full_text = "".join(part.formatted for part in parts)
    assert (
        full_text.count(chat.TURN_START) == full_text.count(chat.TURN_END) == len(turns)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.render_messages(
            chat.resolve_messages(spark.createDataFrame([], EVENTS_SCHEMA))
        ).collect()
        == []
    )
    assert chat.format_events(spark.createDataFrame([], EVENTS_SCHEMA)).collect() == []
