"""Measure the number and duration of view outages caused by missing upstream tables.

The most frequently rebuilt tables tend to have the most dependent views, so joining their full
histories to every view would be quadratic. Instead, each view is assigned a *base*: its most active
table, plus any tables that enough other views read together with it. Outage intervals are merged
once per distinct base.

Only the outages of non-base tables are merged per view. During intervals when all of those exist,
the view's downtime equals that of its base, and is computed from the base's running totals at the
interval boundaries.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.functions.times import timestamp_literal, to_micros
from tablesweep.operators.events import EVENT_ORDER, TABLE_KEY, build_table_events
from tablesweep.operators.joins import lookup_join, many_to_many_join
from tablesweep.operators.timeline import with_earlier_totals, with_adjacent_event
from tablesweep.plans.views import find_views_broken_by_plan
from tablesweep.sources.scratch import materialize, materialize_with_metric
from tablesweep.sources.warehouse import Warehouse

# A multi-table base must save more than this many replicated delta rows to justify an extra pass.
MIN_SAVED_STEPS = 1_000
_BEFORE_ALL = datetime.min
_AFTER_ALL = datetime.max


def view_downtime(
    tables: DataFrame,
    views: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return ``n_outages``, ``down_micros`` and ``down_since`` for each view with an outage.

    An inventory table is missing from any request or DROP until its next CREATE. A view's outages
    are those of its transitive table dependencies, with overlapping or adjacent intervals merged.
    ``down_micros`` covers completed outages only. ``down_since`` is the start of the ongoing
    outage, if any.
    """
    table_ids = tables.groupBy(*TABLE_KEY).agg(F.min("table_id").alias("table_id"))
    deltas = materialize(
        _compute_table_outage_deltas(
            table_ids, build_table_events(requests, changes, schema)
        )
    )
    delta_counts = deltas.groupBy("table_id").count()
    affected_tables = table_ids.join(delta_counts, "table_id").withColumn(
        "planned", F.lit(True)
    )
    dependencies = materialize(
        find_views_broken_by_plan(affected_tables, views).select("view_id", "table_id")
    )
    bases = _select_base_tables(
        materialize(lookup_join(dependencies, delta_counts, "table_id"))
    )
    base_deps = bases.select(
        "view_id", "base_id", F.explode("tables").alias("table_id")
    )
    non_base_deps = materialize(
        dependencies.join(base_deps, ["view_id", "table_id"], "left_anti")
    )
    boundaries = _find_uptime_boundaries(
        many_to_many_join(non_base_deps, deltas, "table_id"), bases.drop("tables")
    )
    return _sum_over_intervals(
        materialize(boundaries), _compute_base_outage_deltas(bases, deltas)
    )


def _select_base_tables(dependencies: DataFrame) -> DataFrame:
    """Return each view's ``base_id`` and the ``tables`` in that base.

    The ``count`` column of ``dependencies`` holds each table's number of deltas. Tables are grouped
    with the most active one only if that replicates fewer deltas than joining them to each view.
    """
    n_deltas = F.col("count")
    n_views = F.count("*")
    most_active = F.col("busiest")
    most_active_tables = dependencies.groupBy("view_id").agg(
        F.max(F.struct(n_deltas, "table_id")).alias("busiest")
    )
    most_active_tables = materialize(most_active_tables)
    other_deps = lookup_join(dependencies, most_active_tables, "view_id").filter(
        F.col("table_id") != most_active["table_id"]
    )

    def filter_by_savings(df: DataFrame, tables: str) -> DataFrame:
        saved_rows = ((n_views - 1) * F.max(n_deltas) - most_active["count"]).alias(
            "saved"
        )
        eligible = (
            df.groupBy(most_active, tables)
            .agg(saved_rows)
            .filter(F.col("saved") > MIN_SAVED_STEPS)
        )
        return lookup_join(df, materialize(eligible), ["busiest", tables], "left_semi")

    candidate_sets = (
        filter_by_savings(other_deps, "table_id")
        .groupBy("view_id", most_active)
        .agg(
            F.sort_array(F.collect_list("table_id")).alias("more"),
            F.sum(n_deltas).alias("count"),
        )
    )
    shared_sets = filter_by_savings(materialize(candidate_sets), "more").select(
        "view_id", "more"
    )
    tables = F.array_prepend(F.coalesce("more", F.array()), most_active["table_id"])
    base_cols = [
        F.unhex(F.md5(tables.cast("string"))).alias("base_id"),
        tables.alias("tables"),
    ]
    return materialize(
        most_active_tables.join(shared_sets, "view_id", "left").select(
            "view_id", *base_cols
        )
    )


def _compute_base_outage_deltas(bases: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return outage deltas per ``base_id``.

    ``step`` is 1 when the first of the base's tables goes missing and -1 when all exist again.
    """
    distinct_bases = bases.select("base_id", "tables").distinct()
    is_single_table = F.size("tables") == 1
    delta = F.col("step")
    member_cols = ["base_id", F.explode("tables").alias("table_id")]
    single_table_deltas = lookup_join(
        deltas, distinct_bases.filter(is_single_table).select(member_cols), "table_id"
    )
    multi_table_members, n_members = materialize_with_metric(
        distinct_bases.filter(~is_single_table).select(member_cols), F.count("*")
    )
    if not n_members:
        return single_table_deltas.drop("table_id")
    net_deltas = many_to_many_join(multi_table_members, deltas, "table_id").groupBy(
        "base_id", "at"
    )
    net_deltas = materialize(net_deltas.agg(F.sum(delta).alias("step")))
    n_absent = F.zeroifnull("n_absent")
    state_change = (n_absent + delta > 0).cast("long") - (n_absent > 0).cast("long")
    return (
        with_earlier_totals(net_deltas, "base_id", ["at"], {"n_absent": (F.sum, delta)})
        .select("base_id", "at", state_change.alias("step"))
        .filter(delta != 0)
        .unionByName(single_table_deltas.drop("table_id"))
    )


def _compute_table_outage_deltas(table_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Return a ``step`` of 1 (dropped) or -1 (recreated) per ``table_id`` and timestamp ``at``."""
    table_events = lookup_join(events, table_ids, TABLE_KEY).select(
        "table_id", *EVENT_ORDER, "creates"
    )
    was_present = F.coalesce("previous.creates", F.lit(True))
    return (
        with_adjacent_event(table_events, ["table_id"], EVENT_ORDER, "previous")
        .filter(was_present != F.col("creates"))
        .groupBy("table_id", "at")
        .agg(F.sum(F.when(was_present, 1).otherwise(-1)).alias("step"))
        .filter(F.col("step") != 0)
    )


def _find_uptime_boundaries(non_base_deltas: DataFrame, bases: DataFrame) -> DataFrame:
    """Find the start (-1) and end (1) of each interval when all a view's non-base tables exist."""
    delta, event_time = F.col("step"), F.col("at")
    sentinels = [
        F.struct(timestamp_literal(timestamp).alias("at"), F.lit(sign).alias("step"))
        for timestamp, sign in ((_BEFORE_ALL, -1), (_AFTER_ALL, 1))
    ]
    net_deltas = materialize(
        non_base_deltas.groupBy("view_id", event_time)
        .agg(F.sum(delta).alias("step"))
        .filter(delta != 0)
        .union(bases.select("view_id", F.inline(F.array(sentinels))))
    )
    running_aggs = {"earlier_steps": (F.sum, delta), "opened_at": (F.max, event_time)}
    n_absent = 1 + F.coalesce("earlier_steps", F.lit(0))
    boundaries = (
        with_earlier_totals(net_deltas, "view_id", ["at"], running_aggs)
        .filter((n_absent == 0) | (n_absent + delta == 0))
        .select(
            "view_id",
            event_time,
            "opened_at",
            F.when(delta > 0, 1).otherwise(-1).alias("edge"),
        )
    )
    return lookup_join(boundaries, bases, "view_id", sample_from=net_deltas)


def _sum_over_intervals(boundaries: DataFrame, base_deltas: DataFrame) -> DataFrame:
    event_time = F.col("at")
    delta = F.col("step")
    boundary_sign = F.col("edge")
    # Deduplicate lookups of the same base and timestamp. All views share the sentinel timestamps.
    join_keys = ["base_id", "at", "edge"]
    timeline = (
        boundaries.select(join_keys)
        .distinct()
        .unionByName(base_deltas, allowMissingColumns=True)
    )
    # Break timestamp ties in this order: interval end, base delta, interval start.
    timeline = materialize(
        timeline.withColumn("turn", F.coalesce(-boundary_sign, F.lit(0)))
    )
    running_aggs = {
        "starts": (F.sum, (delta > 0).cast("int")),
        "absent": (F.sum, delta),
        "balance": (F.sum, -delta.cast("int") * to_micros(event_time)),
        "last_start": (F.max, F.when(delta > 0, event_time)),
    }
    running_totals = with_earlier_totals(
        timeline, "base_id", ["at", "turn"], running_aggs
    )
    # While the base is available, the boundary itself starts or ends an outage.
    is_real_event = ~event_time.isin(
        timestamp_literal(_BEFORE_ALL), timestamp_literal(_AFTER_ALL)
    )
    boundary_delta = F.when(
        is_real_event & (F.zeroifnull("absent") == 0), boundary_sign
    ).otherwise(0)
    start_in_interval = F.when(
        F.col("last_start") > F.col("opened_at"), F.col("last_start")
    )
    last_start = F.max(
        F.when(boundary_delta > 0, event_time).when(
            boundary_sign > 0, start_in_interval
        )
    )
    down_since = F.when(
        F.sum(boundary_sign * F.zeroifnull("absent") + boundary_delta) > 0, last_start
    )
    net_micros = F.sum(
        boundary_sign * F.zeroifnull("balance") - boundary_delta * to_micros(event_time)
    )
    return (
        lookup_join(
            boundaries,
            materialize(running_totals.filter(boundary_sign.isNotNull())),
            join_keys,
        )
        .groupBy("view_id")
        .agg(
            F.sum(
                boundary_sign * F.zeroifnull("starts")
                + F.greatest(boundary_delta, F.lit(0))
            ).alias("n_outages"),
            (net_micros + F.zeroifnull(to_micros(down_since)))
            .cast("long")
            .alias("down_micros"),
            down_since.alias("down_since"),
        )
        .filter(F.col("n_outages") > 0)
    )


def run_view_downtime(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Measure each view's outages between the logged drops and rebuilds of its tables."""
    warehouse = Warehouse(spark, data_dir)
    logs = warehouse.requests, warehouse.changes
    return view_downtime(warehouse.tables, warehouse.views, *logs, schema)
