"""Detect concurrent drops of the same name, which can race between the existence check and drop."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesweep.functions.keys import prepend_key_hash
from tablesweep.functions.times import interval_literal, period_start
from tablesweep.operators.joins import has_hot_key, lookup_join
from tablesweep.operators.matching import select_keyed_requests
from tablesweep.sources.scratch import materialize
from tablesweep.sources.warehouse import Warehouse


def contested_drop_requests(
    requests: DataFrame, max_gap: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Count, per name, the requests within ``max_gap`` of another run's request for that name.

    Each manual request counts as a separate run. Names without conflicts are omitted.

    To avoid a pairwise self-join, isolated requests are only counted and the rest are bucketed into
    periods of length ``max_gap``. Each is then compared with a few boundary requests
    (``witnesses``) for its name and period. Even a burst within one period needs only aggregations
    or a salted join.
    """
    requested_at = F.col("requested_at")
    run_id = F.col("run_id")
    run_key = F.struct(
        run_id.isNull().alias("by_hand"), F.coalesce(run_id, "request_id").alias("id")
    )
    period = period_start("requested_at", max_gap).alias("period")
    timestamped = select_keyed_requests(
        requests, "request_id", "run_id", "requested_at"
    ).filter(requested_at.isNotNull())
    candidates = materialize(
        _find_conflict_candidates(timestamped, max_gap).select(
            "name_key", period, run_key.alias("run"), requested_at, "n_requests"
        )
    )

    def is_conflict(other: Column) -> Column:
        is_within_gap = other["at"].between(
            requested_at - interval_literal(max_gap),
            requested_at + interval_literal(max_gap),
        )
        return is_within_gap & (other["run"] != F.col("run"))

    return (
        lookup_join(
            candidates,
            _select_boundary_requests(candidates, max_gap),
            ["name_key", "period"],
        )
        .withColumn(
            "contested_at", F.when(F.exists("witnesses", is_conflict), requested_at)
        )
        .groupBy("name_key")
        .agg(
            F.coalesce(F.max("n_requests"), F.count("*")).alias("n_requests"),
            F.count("contested_at").alias("n_contested"),
            F.min("contested_at").alias("first_contested_at"),
        )
        .filter(F.col("n_contested") > 0)
    )


def _find_conflict_candidates(requests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return distinct requests that may conflict, with the total ``n_requests`` for their name.

    A request is excluded if no other request for its name is within ``max_gap``. Hot keys are too
    large to sort in one task, so all their requests are kept, with a null total. ``requests`` is
    scanned up to three times.
    """
    requested_at = F.col("requested_at")
    is_hot_key = has_hot_key(requests, "name_key")
    ordered_window = Window.partitionBy(prepend_key_hash("name_key")).orderBy(
        requested_at
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "near_previous": F.lag(requested_at).over(ordered_window)
        >= requested_at - interval_literal(max_gap),
        "near_next": F.lead(requested_at).over(ordered_window)
        <= requested_at + interval_literal(max_gap),
        "n_requests": F.count("*").over(unbounded_window),
    }
    return (
        requests.filter(~is_hot_key)
        # Repartition so that deduplication and the window share a single shuffle.
        .repartition("name_key")
        .distinct()
        .withColumns(window_cols)
        .filter(F.col("near_previous") | F.col("near_next"))
        .select(*requests.columns, "n_requests")
        .unionByName(requests.filter(is_hot_key).distinct(), allowMissingColumns=True)
    )


def _select_boundary_requests(requests: DataFrame, max_gap: timedelta) -> DataFrame:
    """Collect, per name and period, the boundary requests sufficient to detect any conflict.

    These are the first requests of the two earliest-starting runs and the last requests of the two
    latest-ending runs. Each is assigned to its own period, which lies entirely within ``max_gap``
    of it, and to the adjacent period on its side.
    """
    period = F.col("period")
    event_time = F.col("at")
    side = F.col("side")
    boundaries = [
        F.struct(F.lit(direction).alias("side"), agg_func("requested_at").alias("at"))
        for direction, agg_func in ((-1, F.min), (1, F.max))
    ]
    boundary_window = Window.partitionBy(
        prepend_key_hash("name_key", "period", "side")
    ).orderBy(((event_time - period) * side).desc(), "run")
    return (
        requests.groupBy("name_key", period, "run")
        .agg(F.array(boundaries).alias("edges"))
        .select("name_key", period, "run", F.inline("edges"))
        # Spark also applies this rank limit within each task before the shuffle.
        .withColumn("rank", F.row_number().over(boundary_window))
        .filter(F.col("rank") <= 2)
        .withColumn(
            "period",
            F.explode(F.array(period, period + interval_literal(max_gap) * side)),
        )
        .groupBy("name_key", period)
        .agg(F.collect_set(F.struct("run", event_time)).alias("witnesses"))
    )


def run_contested_drop_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logged names that different runs drop within five seconds of each other."""
    return contested_drop_requests(Warehouse(spark, data_dir).requests)
