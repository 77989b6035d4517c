"""Test that salted joins match regular joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tablesweep.operators.joins import (
    can_have_hot_key,
    lookup_join,
    many_to_many_join,
    merge_join,
)
from tests.support import (
    to_multiset,
    make_df,
    largest_partition_share,
    get_physical_plan,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(spark, as_if_huge, how):
    keys = ["hot"] * 60 + ["hot but unknown"] * 40 + [None] * 30 + ["cold", "unknown"]
    df = make_df(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)]
    lookup_df = make_df(spark, lookup_rows, "key string, value int")
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, set_conf, hot_key
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    join_key = F.when(F.col("id") < 100_000, hot_key).otherwise(F.col("id"))
    df = spark.range(300_000, numPartitions=90).select(join_key.alias("id"))
    lookup_df = spark.range(300_000)
    assert largest_partition_share(df.join(lookup_df, "id", "left")) > 0.33
    assert largest_partition_share(lookup_join(df, lookup_df, "id", "left")) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_before_shuffle(spark, how):
    df = make_df(spark, [(5,), (5,), (-1,), (None,)], "id bigint")
    lookup_df = (
        spark.range(2_000_000)
        .select((F.col("id") + 1).alias("id"))
        .groupBy("id")
        .count()
    )
    joined_df = lookup_join(df, lookup_df, "id", how)
    plan = get_physical_plan(joined_df)
    assert plan.index("Join type: LeftSemi") < plan.index("Aggregate Attributes")
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "id", how))


def test_hot_keys_on_either_or_both_sides_produce_each_pair_once(spark, as_if_huge):
    def make_skewed_df(side):
        keys = [side] * 50 + ["both"] * 20 + ["left", "right", "cold", None]
        return make_df(spark, enumerate(keys), f"{side}_id int, key string")

    left_df = make_skewed_df("left")
    right_df = make_skewed_df("right")
    assert to_multiset(many_to_many_join(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key")
    )


def test_right_side_hot_key_is_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "32")
    right_df = spark.range(300_000).withColumn("key", F.greatest("id", F.lit(100_000)))
    joined_df = many_to_many_join(spark.range(300_000).toDF("key"), right_df, "key")
    assert largest_partition_share(joined_df) < 0.1


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("broadcast_limit", ["1g", "200k", "-1"])
def test_all_join_strategies_support_int_to_bigint_keys_and_map_columns(
    spark, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    n_rows = 30_000 if broadcast_limit == "-1" else 100
    df = spark.range(n_rows).selectExpr(
        "int(id % 2) AS key", "array(map(id, 1)) AS `odd.name`"
    )
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, "key")
    assert ("_salt" in get_physical_plan(joined_df)) == (broadcast_limit == "-1")
    assert ("LeftSemi" in get_physical_plan(joined_df)) == (broadcast_limit == "200k")
    expected = {(0, 0): n_rows // 2, (1, -1): n_rows // 2}
    assert to_multiset(joined_df.select("key", "value")) == expected
    assert (
        to_multiset(many_to_many_join(lookup_df, df, "key").select("key", "value"))
        == expected
    )


def test_high_fanout_key_is_distributed_across_partitions(spark):
    left_df, right_df = (
        spark.range(0, 6_000, 1, 1).selectExpr("id", "id < 0 AS key") for _ in range(2)
    )
    joined_df = many_to_many_join(left_df, right_df.toDF("other", "key"), "key")
    assert joined_df.count() == 36_000_000
    assert largest_partition_share(joined_df) < 2 / 8


def test_sample_from_avoids_evaluating_expensive_side(spark):
    source_df = spark.range(6_000).selectExpr("id < 0 AS key")
    expensive_df = source_df.filter("assert_true(key) IS NULL")
    assert "_salt" in get_physical_plan(
        many_to_many_join(source_df, expensive_df, "key", sample_from=source_df)
    )


def test_hot_key_requires_large_row_or_pair_count():
    assert not can_have_hot_key(0, 0) and not can_have_hot_key(1_000, 1_000)
    assert (
        can_have_hot_key(20_000, 1)
        and can_have_hot_key(1, 20_000)
        and can_have_hot_key(6_000, 6_000)
    )


def test_merge_join_forces_sort_merge_and_distributes_hot_key(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(100_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = merge_join(
        df, spark.range(10).selectExpr("id AS key", "1 AS found"), "key", "left"
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert tuple(joined_df.selectExpr("count(*)", "count(found)").first()) == (
        100_000,
        50_005,
    )
    assert largest_partition_share(joined_df) < 0.3
