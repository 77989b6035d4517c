r"""Rebuild conversations from event logs and render them, using only built-in Spark functions.

A turn is rendered as ``### role: text</turn>`` followed by a newline. Within roles and texts,
backslashes are doubled and delimiters are escaped with a backslash, as in ``<\/turn>``. Delimiters
in the output are therefore unambiguous, and unescaping restores the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesweep.llm.corpus import text_or_empty
from tablesweep.operators.joins import lookup_join
from tablesweep.sources.scratch import materialize

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
TURNS_PER_PART = 256
# Messages with more events than this have their superseded events dropped before the shuffle.
CROWDED_EVENTS = 1_000
# Events that overwrite a message's text. A "delta" appends to it, and a "delete" removes it.
_UPSERT_EVENT_TYPES = ("message", "edit", "regenerate")


def format_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Combine :func:`resolve_messages` and :func:`render_messages`, shuffling the text only once.

    Each conversation part is sorted, resolved and rendered within a single task.
    """
    return _render_parts(_fold(events, turns_per_part))


def turn_to_part(turn: Column, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part number for ``turn``. Null turns go into a separate, final part."""
    return F.coalesce(F.floor(turn / turns_per_part), F.lit(2**63 - 1))


def resolve_messages(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output has ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``; the first three
    form the message key. Events have the same columns plus ``seq`` (the log position) and ``kind``.
    A ``message``, ``edit`` or ``regenerate`` event overwrites the text, a ``delta`` appends to it,
    and a ``delete`` removes the message until the next overwrite. The first logged role is used.
    An event never affects other messages.

    Events may arrive out of order and are deduplicated. Ties on ``seq`` are ordered with deltas
    last, then by kind and text. A null ``seq`` sorts first. Null texts and roles become empty
    strings, null ids are valid key values, and unknown kinds and extra columns are ignored.

    The log is partitioned by conversation and part, which spreads long conversations across tasks.
    A task collects only the events that contribute to the final text. That text is never truncated
    and must fit in a single Spark string. Empty input returns an empty DataFrame.
    """
    return _fold(events, TURNS_PER_PART).drop("part")


def _fold(events: DataFrame, turns_per_part: int) -> DataFrame:
    kind, seq = F.col("kind"), F.col("seq")
    key_cols = ["conv_id", "part", "turn", "message_id"]
    window = Window.partitionBy(*key_cols)
    last_reset = F.max(F.when(kind != "delta", seq)).over(window)
    event = F.struct(seq, (kind == "delta").alias("appends"), kind, "text")
    active_events = (
        _compact_log(events)
        .withColumn("part", turn_to_part(F.col("turn"), turns_per_part))
        .repartition("conv_id", "part")
        .withColumns(
            {
                "last_reset": last_reset,
                "role": F.min(_role_with_seq()).over(window)["role"],
            }
        )
        .filter(seq >= F.coalesce("last_reset", seq))
        .groupBy(*key_cols, "role")
        .agg(F.sort_array(F.collect_set(event)).alias("events"))
    )
    # Upserts and deletes sort before the remaining deltas, which are concatenated in one pass.
    resets = F.filter("events", lambda e: ~e["appends"])
    base = F.aggregate(
        resets, F.lit(""), lambda _, e: F.when(e["kind"] != "delete", e["text"])
    )
    text = F.concat(
        base, F.array_join(F.filter("events", lambda e: e["appends"])["text"], "")
    )
    messages = active_events.select(
        *key_cols, text_or_empty("role").alias("role"), text.alias("text")
    )
    return messages.filter(F.col("text").isNotNull())


def _compact_log(events: DataFrame) -> DataFrame:
    """Drop unknown event kinds and superseded events of hot keys, preserving the first role."""
    kind, seq = F.col("kind"), F.col("seq")
    valid_events = events.filter(
        kind.isin(*_UPSERT_EVENT_TYPES, "delta", "delete")
    ).select(
        F.struct("conv_id", "turn", "message_id").alias("message"),
        F.coalesce(seq.cast("long"), F.lit(-(2**63))).alias("seq"),
        kind,
        "role",
        text_or_empty().alias("text"),
    )
    message_stats = valid_events.groupBy("message").agg(
        F.count("*").alias("n_events"),
        F.max(F.when(kind != "delta", seq)).alias("last_reset"),
        F.min(_role_with_seq())["role"].alias("first_role"),
    )
    hot_keys = materialize(message_stats.filter(F.col("n_events") > CROWDED_EVENTS))
    return (
        lookup_join(valid_events, hot_keys, "message", "left")
        .filter(seq >= F.coalesce("last_reset", seq))
        .select(
            "message.*",
            seq,
            kind,
            F.coalesce("first_role", "role").alias("role"),
            "text",
        )
    )


def _role_with_seq() -> Column:
    return F.when(F.col("role").isNotNull(), F.struct("seq", "role"))


def render_messages(
    messages: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render the output of :func:`resolve_messages` as one row per ``conv_id`` and ``part``.

    A part covers ``turns_per_part`` consecutive turn numbers, so row size does not grow with
    conversation length. Concatenating ``formatted`` in part order gives the full conversation.
    ``loss_spans`` holds the ``start`` and exclusive ``end`` offsets, in code points, of each
    assistant text in the part.

    Messages are ordered by ``turn`` (nulls last), then ``message_id``. Empty input returns an
    empty DataFrame.
    """
    return _render_parts(
        messages.withColumn("part", turn_to_part(F.col("turn"), turns_per_part))
    )


def _render_parts(messages: DataFrame) -> DataFrame:
    role = F.replace(escape(text_or_empty("role")), F.lit(ROLE_END), F.lit(":\\ "))
    escaped_messages = messages.select(
        "conv_id",
        "part",
        "turn",
        "message_id",
        (F.col("role") == "assistant").alias("is_learned"),
        F.concat(F.lit(TURN_START), role, F.lit(ROLE_END)).alias("head"),
        escape(text_or_empty()).alias("body"),
    )
    line = F.concat("head", "body", F.lit(TURN_END + "\n"))
    window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "message_id", "head", "body"
    )
    offset = F.sum(F.length(line)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("start")
    span = F.when(
        F.col("is_learned"), F.struct(start, (start + F.length("body")).alias("end"))
    )
    return (
        escaped_messages.withColumn(
            "start", F.coalesce(offset, F.lit(0)) + F.length("head")
        )
        .groupBy("conv_id", "part")
        .agg(
            concat_ordered(line, start).alias("formatted"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )


def concat_ordered(text: Column, sort_key: Column) -> Column:
    """Return an aggregate that concatenates a group's ``text`` values in ``sort_key`` order."""
    ordered = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("order"), text.alias("text")))
    )
    return F.array_join(ordered["text"], "")


def escape(text: Column) -> Column:
    """Escape backslashes and turn delimiters in ``text``."""
    for raw, escaped in (
        ("\\", "\\\\"),
        (TURN_START, "###\\ "),
        (TURN_END, "<\\/turn>"),
    ):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Remove the escaping added by :func:`escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of (``role``, ``text``) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        separator_pos = F.instr(turn, ROLE_END)
        role = F.substring(
            turn, len(TURN_START) + 1, separator_pos - len(TURN_START) - 1
        )
        text = F.substr(turn, separator_pos + len(ROLE_END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, TURN_END + "\n"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by ``loss_spans``."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")
