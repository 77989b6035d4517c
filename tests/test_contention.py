"""Test drop request contention at gap and time bucket boundaries, and during bursts."""

import random
from collections import defaultdict
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tablesweep.audits import contention
from tablesweep.audits.contention import contested_drop_requests
from tablesweep.functions.times import timestamp_literal, interval_literal
from tablesweep.operators.joins import lookup_join
from tests.support import (
    START,
    after_start,
    to_multiset,
    make_df,
    largest_partition_share,
    get_physical_plan,
    make_request,
)


@pytest.mark.parametrize("gap", [timedelta(seconds=5), timedelta(seconds=1)])
def test_long_same_run_sequences_match_brute_force(spark, gap):
    rng = random.Random(0)
    requests_by_name = defaultdict(list)
    for request_id in range(2000):
        run_id = rng.choice([1] * 12 + [2, None])
        requests_by_name[f"T{rng.randrange(25)}"].append(
            (request_id, run_id, after_start(seconds=rng.randrange(300)))
        )

    expected = {}
    for name, group in requests_by_name.items():
        contested_times = [
            ts
            for current_id, run_id, ts in group
            if any(
                i != current_id and (r != run_id or not r) and abs(t - ts) <= gap
                for i, r, t in group
            )
        ]
        expected[name, len(group), len(contested_times), min(contested_times)] = 1
    rows = [
        make_request(i, name, ts, run_id=run_id)
        for name in requests_by_name
        for i, run_id, ts in requests_by_name[name]
    ]
    assert (
        to_multiset(contested_drop_requests(make_df(spark, rows, "drop_requests"), gap))
        == expected
    )


def test_isolated_requests_are_counted_but_not_joined(spark, monkeypatch):
    join_spy = Mock(wraps=lookup_join)
    monkeypatch.setattr(contention, "lookup_join", join_spy)
    rows = [
        make_request(i, f"t{i % 2}", after_start(minutes=i), run_id=i)
        for i in range(100)
    ]
    rows.append(make_request(100, "T0", after_start(seconds=5), run_id=100))
    result_df = contested_drop_requests(make_df(spark, rows * 2, "drop_requests"))
    assert to_multiset(result_df) == {("T0", 51, 2, START): 1}
    assert join_spy.call_args.args[0].count() == 2


@pytest.mark.parametrize(
    "hot_key_rows", [0, 9, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_null_and_duplicate_id_handling_is_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("tablesweep.operators.joins.SAMPLE_SHARE", 1.0)
    monkeypatch.setattr("tablesweep.operators.joins.HOT_KEY_ROWS", hot_key_rows)
    rows = [
        make_request(1, "a"),
        make_request(2, "A", after_start(seconds=5)),
        make_request(2, "a", after_start(hours=1)),
        make_request(3, "a", None),
        make_request(4, "a", after_start(seconds=10, microseconds=1)),
        make_request(None, "a", after_start(days=1)),
        make_request(5, "b", run_id=1),
        make_request(5, "b", run_id=2),
        make_request(None, "c"),
        make_request(None, "c", after_start(seconds=1)),
        *(make_request(6 + i, name) for i, name in enumerate([None, None, "", ""])),
    ]
    result_df = contested_drop_requests(make_df(spark, rows * 2, "drop_requests"))
    assert to_multiset(result_df) == {("A", 5, 2, START): 1, ("B", 2, 2, START): 1}


def test_hot_key_is_not_sorted_in_single_task(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    burst_df = spark.range(50_000).select("id", F.lit("HOT"), timestamp_literal(START))
    requests_df = burst_df.toDF("request_id", "name_key", "requested_at")
    assert (
        largest_partition_share(
            contention._find_conflict_candidates(requests_df, timedelta(seconds=5))
        )
        < 2 / 8
    )


def test_burst_avoids_pairwise_comparison(spark):
    burst_df = spark.range(300_000).select(
        F.col("id").alias("request_id"),
        F.lit("hot").alias("requested_name"),
        (F.col("id") == 299_999).cast("bigint").alias("run_id"),
        (
            timestamp_literal(START)
            + interval_literal(timedelta(microseconds=20)) * F.col("id")
        ).alias("requested_at"),
    )
    first_contested_at = after_start(microseconds=49_999 * 20)
    assert to_multiset(contested_drop_requests(burst_df)) == {
        ("HOT", 300_000, 250_001, first_contested_at): 1
    }


def test_burst_is_distributed_across_partitions(spark, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    joined_dfs = []

    def join_spy(*args):
        joined_dfs.append(lookup_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(contention, "lookup_join", join_spy)
    requested_at = timestamp_literal(START) + interval_literal(
        timedelta(microseconds=100)
    ) * F.col("id")
    burst_df = spark.range(1_000_000).select(
        "id", F.lit("hot"), F.col("id") % 1000, requested_at
    )
    columns = ("request_id", "requested_name", "run_id", "requested_at")
    result_df = contested_drop_requests(burst_df.toDF(*columns))
    assert to_multiset(result_df) == {("HOT", 1_000_000, 1_000_000, START): 1}
    assert "row_number(), 2, Partial" in get_physical_plan(result_df)
    assert largest_partition_share(joined_dfs[0]) < 2 / 8
