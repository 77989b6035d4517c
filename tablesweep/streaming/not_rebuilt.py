"""Alert when a snapshot table is dropped and not rebuilt in time, e.g. after a mid-run failure.

A stream-stream join would discard events that arrive behind its watermark. This job maintains two
stored tables instead: the open alerts, and an index with two timestamps per table and hour in which
it was created. Both are sorted by day, and each batch reads only the days its rows affect.
"""

from contextlib import nullcontext
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.functions.times import timestamp_literal, interval_literal, period_start
from tablesweep.operators.events import filter_creates
from tablesweep.operators.joins import fits_broadcast, lookup_join
from tablesweep.operators.matching import (
    select_keyed_requests,
    select_keyed_tables,
    table_ids_by_key,
)
from tablesweep.operators.timeline import (
    build_lookahead_entries,
    build_lookahead_index,
    mark_followed,
)
from tablesweep.sources.scratch import materialize, new_scratch_path
from tablesweep.sources.stored_table import StoredTable
from tablesweep.sources.warehouse import Warehouse
from tablesweep.streaming.runtime import computed, kept_on_disk, replay_log, start_job

# A CREATE resolves the drop requests for its table made at most this long before it.
GRACE_PERIOD = timedelta(hours=1)

_ALERT_REQUEST_COLUMNS = ("request_id", "table_id", "caller", "requested_at")
_ALERT_SCHEMA = """
    day date, request_id bigint, table_id bigint, caller string, requested_at timestamp_ntz,
    answered boolean"""
_INDEX_SCHEMA = """
    day date, table_id bigint, period timestamp_ntz, last_at timestamp_ntz,
    next_at timestamp_ntz"""


class RebuildAlerts:
    """The job's stored ``alerts`` and the ``rebuilds`` index used to resolve them."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        # Resolved alerts are safe to delete: the index also resolves any later duplicate request.
        self.alerts = StoredTable(
            spark,
            f"{job_dir}/alerts",
            _ALERT_SCHEMA,
            _merge_alerts,
            ["request_id"],
            "answered",
        )
        self.rebuilds = StoredTable(
            spark,
            f"{job_dir}/rebuilds",
            _INDEX_SCHEMA,
            _merge_index,
            ["table_id", "period"],
        )

    def unanswered(self, due_by: datetime | None = None) -> DataFrame:
        """Return unresolved requests, optionally only those whose grace period ends by ``due_by``."""
        alerts = self.alerts.read().select(*_ALERT_REQUEST_COLUMNS)
        if due_by:
            alerts = alerts.filter(
                F.col("requested_at") <= timestamp_literal(due_by - GRACE_PERIOD)
            )
        return alerts

    def merge_batch(self, events: DataFrame, batch_id: int) -> None:
        """Open alerts for the batch's requests and close those resolved by its CREATE events."""
        observation = Observation()
        with computed(events, observation, _affected_dates().alias("days")):
            create_events = events.filter(F.col("changed_at").isNotNull())
            entries = build_lookahead_entries(
                create_events, ["table_id"], "changed_at", GRACE_PERIOD
            )
            self.rebuilds.upsert(
                entries.withColumn("day", F.to_date("period")), batch_id
            )
            requests = events.filter(F.col("request_id").isNotNull())
            self._update_alerts(requests, observation.get["days"], batch_id)

    def _update_alerts(
        self, requests: DataFrame, affected_days: list[date], batch_id: int
    ) -> None:
        day_filter = F.col("day").isin(affected_days)
        index = self.rebuilds.read().filter(day_filter)
        with kept_on_disk(
            self.alerts.read().filter(day_filter).select(*_ALERT_REQUEST_COLUMNS)
        ) as open_alerts:
            candidates = open_alerts.withColumn("is_open", F.lit(True)).union(
                requests.select(*_ALERT_REQUEST_COLUMNS, F.lit(False))
            )
            evaluated = mark_followed(
                candidates,
                index,
                ["table_id"],
                "requested_at",
                GRACE_PERIOD,
                same_time_counts=True,
            )
            is_open = F.col("is_open")
            is_resolved = F.col("followed")
            updates = evaluated.filter(
                (is_open & is_resolved) | (~is_open & ~is_resolved)
            ).select(
                F.to_date("requested_at").alias("day"),
                *_ALERT_REQUEST_COLUMNS,
                is_resolved.alias("answered"),
            )
            self.alerts.upsert(updates, batch_id)


def stream_drops_not_rebuilt(
    tables: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    job_dir: str,
    schema: str = DEFAULT_SCHEMA,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start updating :class:`RebuildAlerts` for the snapshot ``tables`` from both log streams."""
    alert_store = RebuildAlerts(tables.sparkSession, job_dir)
    table_lookup = materialize(table_ids_by_key(tables, schema))
    # Unless the lookup is broadcast, the join scans each batch twice, first to detect skewed keys.
    cache_if_needed = nullcontext if fits_broadcast(table_lookup) else kept_on_disk

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cache_if_needed(batch) as rows:
            alert_store.merge_batch(
                prune_redundant_events(lookup_join(rows, table_lookup, "name_key")),
                batch_id,
            )

    events = select_keyed_requests(
        requests, "request_id", "caller", "requested_at"
    ).unionByName(
        select_keyed_tables(filter_creates(changes, schema), schema, "changed_at"),
        allowMissingColumns=True,
    )
    return start_job(events, job_dir, process_batch, every)


def prune_redundant_events(events: DataFrame) -> DataFrame:
    """Deduplicate requests and keep only the first and last CREATE per table and hour.

    Any request resolved by an intermediate CREATE is also resolved by one of those two.
    """
    bounds = F.array_distinct(F.array(F.min("changed_at"), F.max("changed_at")))
    return (
        events.withColumn("at", F.coalesce("changed_at", "requested_at"))
        .groupBy(*_ALERT_REQUEST_COLUMNS, period_start("at", GRACE_PERIOD))
        .agg(bounds.alias("bounds"))
        .select(*_ALERT_REQUEST_COLUMNS, F.explode("bounds").alias("changed_at"))
    )


def _affected_dates() -> Column:
    """Aggregate the dates of the batch's requests and of any requests its CREATEs could resolve."""
    timestamps = (
        "requested_at",
        "changed_at",
        F.col("changed_at") - interval_literal(GRACE_PERIOD),
    )
    return F.array_distinct(
        F.concat(*(F.collect_set(F.to_date(ts)) for ts in timestamps))
    )


def _merge_index(entries: DataFrame) -> DataFrame:
    return build_lookahead_index(entries).sortWithinPartitions("day")


def _merge_alerts(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("day", *_ALERT_REQUEST_COLUMNS).agg(
        F.bool_or("answered").alias("answered")
    )
    return merged.sortWithinPartitions("day")


def run_stream_drops_not_rebuilt(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Replay both logs in full and return requests whose table was not rebuilt within an hour."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = new_scratch_path(spark, "rebuild-alerts")
    requests = replay_log(warehouse, "drop_requests")
    changes = replay_log(warehouse, "catalog_changes")
    query = stream_drops_not_rebuilt(
        warehouse.tables, requests, changes, job_dir, schema
    )
    query.awaitTermination()
    return RebuildAlerts(spark, job_dir).unanswered()
