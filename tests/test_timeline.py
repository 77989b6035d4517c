"""Tests comparing sliced timelines and the lookahead index with brute-force results."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablesweep.operators import timeline
from tablesweep.operators.timeline import (
    build_lookahead_entries,
    build_lookahead_index,
    mark_followed,
    with_adjacent_event,
)
from tests.support import to_multiset, make_df, largest_partition_share


@pytest.mark.parametrize("side, step", [("previous", -1), ("next", 1)])
@pytest.mark.parametrize(
    "slice_rows, max_bytes", [(1, 10**6), (5, 10**6), (1, 500), (10**9, 500)]
)
def test_adjacent_events_are_independent_of_slice_boundaries(
    spark, monkeypatch, side, step, slice_rows, max_bytes
):
    monkeypatch.setattr(timeline, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(timeline, "MAX_CUT_BYTES", max_bytes)
    rng = random.Random(0)
    events = [
        (rng.choice(["hot", "", f"k{i % 40}"]), rng.randrange(9), i) for i in range(200)
    ]
    events_with_duplicates = events + rng.choices(events, k=100) + events[:1] * 100
    events_df = make_df(spark, events_with_duplicates, "key string, at int, id int")

    events_by_position = dict(enumerate(sorted(events)))
    expected = Counter()
    for position, (key, _, event_id) in events_by_position.items():
        neighbor = events_by_position.get(position + step)
        expected[
            event_id, neighbor[2] if neighbor and neighbor[0] == key else None
        ] += 1
    result_df = with_adjacent_event(events_df, ["key"], ["at", "id"], side)
    assert (
        to_multiset(result_df.select("id", F.col(side).id.alias("neighbor")))
        == expected
    )


def test_skewed_key_with_identical_timestamps_is_spread_across_partitions(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    events_df = spark.range(1_000_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("at"), "id"
    )
    result_df = with_adjacent_event(events_df, ["key"], ["at", "id"], "previous")
    assert result_df.filter(F.col("previous.id") == F.col("id") - 1).count() == 999_999
    assert largest_partition_share(result_df) < 0.2


@pytest.mark.parametrize("same_time_counts", [True, False])
def test_lookahead_index_matches_range_join(spark, same_time_counts):
    rng = random.Random(1)
    horizon = timedelta(hours=1)

    def make_random_events(n):
        # Generate timestamps within a microsecond of period boundaries, on both sides of the Unix epoch.
        offsets = (
            timedelta(
                minutes=30 * rng.randrange(-20, 20),
                microseconds=rng.choice([0, 0, 1, -1]),
            )
            for _ in range(n)
        )
        return [
            (rng.choice("abc"), datetime(1970, 1, 1) + offset) for offset in offsets
        ]

    def is_followed(key, timestamp):
        deltas = [
            event_time - timestamp
            for event_key, event_time in events
            if event_key == key
        ]
        return any(
            timedelta(0) <= d <= horizon and (same_time_counts or bool(d))
            for d in deltas
        )

    rows = make_random_events(400)
    events = make_random_events(50)
    schema = "key string, at timestamp_ntz"
    entries_df = build_lookahead_entries(
        make_df(spark, events, schema), ["key"], "at", horizon
    )
    index_df = build_lookahead_index(entries_df)
    result_df = mark_followed(
        make_df(spark, rows, schema), index_df, ["key"], "at", horizon, same_time_counts
    )
    assert to_multiset(result_df) == Counter((*row, is_followed(*row)) for row in rows)
