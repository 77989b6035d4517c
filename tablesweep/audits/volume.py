"""Estimate request volume on the catalog in a single pass that shuffles only small sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.operators.matching import select_keyed_requests
from tablesweep.sources.scratch import materialize_with_metric
from tablesweep.sources.warehouse import Warehouse

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14


def frequent_names(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the names found in at least ``min_share`` of the delivered rows, with ``approx_rows``.

    The count error is under a tenth of that threshold, so names just below it may also appear.
    """
    # A sketch with m counters omits or miscounts a name by at most 7 / m of its input rows.
    n_counters = math.ceil(70 / min_share)
    top_names = F.expr(f"approx_top_k(name_key, {n_counters}, {n_counters})")
    partial_counts, n_rows = materialize_with_metric(
        select_keyed_requests(requests)
        .groupBy(
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")
        )
        .agg(top_names.alias("top_names"), F.count("*").alias("n_rows")),
        F.coalesce(F.sum("n_rows"), F.lit(0)),
    )
    # Sum the per-group counts, because approx_top_k_combine fails on an empty partition.
    return (
        partial_counts.select(F.inline("top_names"))
        .groupBy(F.col("item").alias("name_key"))
        .agg(F.sum("count").alias("approx_rows"))
        .filter(F.col("approx_rows") >= 0.9 * min_share * n_rows)
    )


def distinct_names_per_day(requests: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct name counts for each date with requests."""
    request_date = F.col("request_date")
    day_offset = F.col("days_later")
    daily_sketches = (
        select_keyed_requests(requests, "requested_at")
        .groupBy(F.to_date("requested_at").alias("request_date"))
        .agg(F.hll_sketch_agg("name_key", _LOG_REGISTERS).alias("sketch"))
    )
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add(request_date, day_offset).alias("request_date"))
        .agg(
            F.max(F.when(day_offset == 0, F.hll_sketch_estimate("sketch"))).alias(
                "approx_names"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_names_7d"),
        )
        .filter(F.col("approx_names").isNotNull())
    )


def run_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent names in the request log."""
    return frequent_names(Warehouse(spark, data_dir).requests)


def run_distinct_names_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct tables are requested per day and per trailing week."""
    return distinct_names_per_day(Warehouse(spark, data_dir).requests)
