"""Skew-aware operations on each key's ordered events that avoid sending a hot key to one task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablesweep.functions.keys import prepend_key_hash
from tablesweep.functions.times import interval_literal, period_start
from tablesweep.operators.joins import lookup_join
from tablesweep.sources.scratch import materialize_with_metric

# Timelines are split into slices of about this many rows. Slices are larger if their boundaries
# would otherwise be too large to broadcast.
SLICE_ROWS = 10_000
MAX_CUT_BYTES = 16 * 1024 * 1024


def with_adjacent_event(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    direction: Literal["previous", "next"],
) -> DataFrame:
    """Deduplicate events and add the key's previous or next event as a struct named ``direction``.

    This is ``lag`` or ``lead`` over ``partitionBy(keys)``, for non-null keys with arbitrary skew.
    Sampled events serve as range boundaries that split the timelines into slices, so a long
    timeline gets many boundaries regardless of its distribution over time, and most short ones get
    none. A boundary is both the last event of one slice and the first of the next, so every pair
    of adjacent events shares a slice and a single shuffle is enough.

    Duplicates are removed in the same shuffle. A heavily duplicated event is almost certain to be
    sampled, in which case its duplicates are replaced by the boundary before the shuffle.
    """
    payload_cols = [name for name in events.columns if name not in (*keys, *order)]
    rows = events.select(*keys, F.struct(*order, *payload_cols).alias("event"))
    bounds, n_bounds = _sample_range_boundaries(rows, keys)

    # Boundary i ends slice i and starts slice i + 1. Emit it from the slice with its neighbor.
    bound_rows = bounds.select(*keys, F.posexplode("cuts").alias("i", "event")).select(
        *keys,
        "event",
        F.posexplode(F.array("i", F.col("i") + 1)).alias("is_start", "slice"),
    )
    bound_rows = bound_rows.withColumn(
        "reported", F.col("is_start") == int(direction == "next")
    )
    sliced = (
        _rows_between_boundaries(rows, keys, bounds, n_bounds)
        .withColumn("reported", F.lit(True))
        .unionByName(bound_rows.drop("is_start"))
    )

    offset_fn = F.lag if direction == "previous" else F.lead
    slice_window = Window.partitionBy(prepend_key_hash(*keys, "slice")).orderBy("event")
    return (
        sliced.withColumn(direction, offset_fn("event").over(slice_window))
        .filter(F.col("reported") & ~F.col(direction).eqNullSafe(F.col("event")))
        .select(*keys, "event.*", direction)
    )


def _sample_range_boundaries(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each key's sorted boundaries (``cuts``) and the total number sampled.

    The combined size of the boundaries is capped at ``MAX_CUT_BYTES``.
    """
    size_metric = F.struct(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)).alias(
            "n_bytes"
        ),
    )
    sample, stats = materialize_with_metric(
        rows.sample(1 / SLICE_ROWS, seed=0), size_metric
    )
    while stats.n_bytes > MAX_CUT_BYTES:
        downsampled = sample.sample(MAX_CUT_BYTES / stats.n_bytes / 2)
        sample, stats = materialize_with_metric(downsampled, size_metric)
    bounds = sample.groupBy(*keys).agg(
        F.sort_array(F.collect_set("event")).alias("cuts")
    )
    return bounds, stats.n_rows


def _with_slices(
    rows: DataFrame, keys: Sequence[str], bounds: DataFrame, n_bounds: int
) -> DataFrame:
    """Add the key's boundaries (``cuts``) and ``slice``, the number at or before each event."""
    slice_idx = F.col("slice")
    bucketed = rows.join(F.broadcast(bounds), list(keys), "left").withColumn(
        "slice", F.lit(0)
    )
    # Binary search, with one projection per step so that it stays in whole-stage codegen.
    for bit in reversed(range(n_bounds.bit_length())):
        probe = slice_idx + (1 << bit)
        can_advance = F.try_element_at("cuts", probe) <= F.col("event")
        bucketed = bucketed.withColumn(
            "slice", F.when(can_advance, probe).otherwise(slice_idx)
        )
    return bucketed


def _rows_between_boundaries(
    rows: DataFrame, keys: Sequence[str], bounds: DataFrame, n_bounds: int
) -> DataFrame:
    """Return the rows that do not equal a boundary, with their ``slice`` index."""
    event, slice_idx = F.col("event"), F.col("slice")
    bucketed = _with_slices(rows, keys, bounds, n_bounds)
    # Exploding null drops the row. A filter would be pushed down, tripling in size at each step.
    is_bound = F.get("cuts", slice_idx - 1).eqNullSafe(event)
    return bucketed.select(
        *keys, event, F.explode(F.when(~is_bound, F.array("slice"))).alias("slice")
    )


def with_earlier_totals(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    totals: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add running ``totals`` (``F.sum`` or ``F.max``) per key, excluding the current row.

    A total is null if there is no preceding value. Sampled boundaries split each key's timeline
    into slices, however bursty it is. Rows are sorted only within their slice, and slice subtotals
    are carried forward. ``rows`` is scanned three times.
    """

    def make_window(keys: list[str], order_by: Sequence[str]) -> WindowSpec:
        return (
            Window.partitionBy(keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    packed = rows.select(
        key, F.struct(*order).alias("event"), F.struct("*").alias("row")
    )
    bucketed = _with_slices(
        packed, [key], *_sample_range_boundaries(packed.drop("row"), [key])
    )
    # Exploding keeps the filters of the join below from being pushed down into the binary search.
    sliced = bucketed.select("row.*", F.explode(F.array("slice")).alias("_slice"))
    slice_window = make_window([key, "_slice"], order)
    key_window = make_window([key], ["_slice"])
    prior_totals = sliced.groupBy(key, "_slice").agg(
        *(
            agg(agg(value)).over(key_window).alias(f"_{n}")
            for n, (agg, value) in totals.items()
        )
    )
    combined = {}
    for name, (agg, _) in totals.items():
        slice_total = F.col(name)
        prior_total = F.col(f"_{name}")
        merged = (
            slice_total + prior_total
            if agg is F.sum
            else F.greatest(slice_total, prior_total)
        )
        combined[name] = F.coalesce(merged, slice_total, prior_total)
    slice_totals = {
        name: agg(value).over(slice_window) for name, (agg, value) in totals.items()
    }
    return (
        sliced.withColumns(slice_totals)
        .join(prior_totals, [key, "_slice"])
        .select(*rows.columns, *(total.alias(name) for name, total in combined.items()))
    )


def build_lookahead_entries(
    events: DataFrame, keys: Sequence[str], time_col: str, horizon: timedelta
) -> DataFrame:
    """Build entries for :func:`build_lookahead_index`, using periods of length ``horizon``."""
    period, time = F.col("period"), F.col(time_col)
    null_time = F.lit(None).cast("timestamp_ntz")
    entries = F.array(
        F.struct(period, time.alias("last_at"), null_time.alias("next_at")),
        F.struct(
            (period - interval_literal(horizon)).alias("period"),
            null_time.alias("last_at"),
            time.alias("next_at"),
        ),
    )
    bucketed = events.select(
        *keys, time_col, period_start(time_col, horizon).alias("period")
    )
    return bucketed.select(*keys, F.inline(entries))


def build_lookahead_index(entries: DataFrame) -> DataFrame:
    """Aggregate entries, or existing indexes, into the index used by :func:`mark_followed`.

    For each key and ``period``, ``last_at`` is the time of the period's last event and ``next_at``
    is the time of the next period's first event.
    """
    return entries.groupBy(*entries.drop("last_at", "next_at").columns).agg(
        F.max("last_at").alias("last_at"), F.min("next_at").alias("next_at")
    )


def mark_followed(
    rows: DataFrame,
    index: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon: timedelta,
    same_time_counts: bool,
) -> DataFrame:
    """Add ``followed``, true if an indexed event with the same key follows within ``horizon``.

    Each row joins at most one index entry, whereas a range join would pair it with all of its
    key's events.
    """
    time = F.col(time_col)
    in_same_period = (
        F.col("last_at") >= time if same_time_counts else F.col("last_at") > time
    )
    in_next_period = F.col("next_at") <= time + interval_literal(horizon)
    bucketed = rows.select(
        *rows.columns, period_start(time_col, horizon).alias("period")
    )
    entries = index.select(*keys, "period", "last_at", "next_at")
    return lookup_join(bucketed, entries, [*keys, "period"], "left").select(
        *rows.columns,
        F.coalesce(in_same_period | in_next_period, F.lit(False)).alias("followed"),
    )
