"""Incrementally update a stored inventory from the logs, tolerating late and duplicate events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.keys import prepend_key_hash
from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.functions.times import timestamp_literal
from tablesweep.operators.events import EVENT_ORDER, TABLE_KEY, build_table_events
from tablesweep.sources.scratch import new_scratch_path
from tablesweep.sources.stored_table import StoredTable
from tablesweep.sources.warehouse import Warehouse

_COLUMNS = """
    owner string, table_name string, at timestamp_ntz, is_change boolean, event_id bigint,
    present boolean, created_at timestamp_ntz"""

# A half-open [start, end) range of ``received_at``; None means unbounded.
LoadWindow = tuple[datetime | None, datetime | None]

# Two two-week windows, everything after them, and a redelivery of the first window.
DEFAULT_LOAD_WINDOWS = (
    (None, datetime(2025, 3, 15)),
    (datetime(2025, 3, 15), datetime(2025, 3, 29)),
    (datetime(2025, 3, 29), None),
    (None, datetime(2025, 3, 15)),
)


class TrackedInventory:
    """An inventory with one row per table ever seen, holding its latest event.

    A dropped table is kept as a tombstone, with ``present`` false, so that an older CREATE that
    arrives late cannot reinsert it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.stored = StoredTable(
            spark, folder, _COLUMNS, _get_latest_per_table, TABLE_KEY
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the inventory from ``snapshot``, unless it already exists."""
        if not self.stored.exists():
            present = F.lit(True).alias("present")
            self.stored.upsert(snapshot.select(*TABLE_KEY, present, "created_at"))

    def merge(self, events: DataFrame) -> None:
        """Apply a batch of events (inserts, updates, deletes) in one idempotent, atomic upsert."""
        is_create = F.col("creates")
        state_columns = is_create.alias("present"), F.when(
            is_create, F.col("at")
        ).alias("created_at")
        self.stored.upsert(events.select(*TABLE_KEY, *EVENT_ORDER, *state_columns))

    def status(self) -> DataFrame:
        """Return every table ever seen, with its ``present`` flag and ``last_event_at``."""
        return self.stored.read().select(
            *TABLE_KEY, "present", F.col("at").alias("last_event_at")
        )

    def present_tables(self) -> DataFrame:
        """Return existing tables with their CREATE's ``change_id``, null if from the snapshot."""
        return (
            self.stored.read()
            .filter("present")
            .select(*TABLE_KEY, "created_at", F.col("event_id").alias("change_id"))
        )


def _get_latest_per_table(rows: DataFrame) -> DataFrame:
    """Return each table's latest row. Any event supersedes a snapshot row, whose time is null."""
    latest = F.max(F.struct(*EVENT_ORDER, "present", "created_at")).alias("latest")
    return (
        rows.groupBy(prepend_key_hash(*TABLE_KEY))
        .agg(latest)
        .select(*TABLE_KEY, "latest.*")
    )


def _filter_to_load_window(log_df: DataFrame, load_window: LoadWindow) -> DataFrame:
    start, end = load_window
    if start:
        log_df = log_df.filter(F.col("received_at") >= timestamp_literal(start))
    if end:
        log_df = log_df.filter(F.col("received_at") < timestamp_literal(end))
    return log_df


def run_refresh_inventory(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    job_dir: str | None = None,
    loads: Sequence[LoadWindow] = DEFAULT_LOAD_WINDOWS,
) -> DataFrame:
    """Store the snapshot, merge both logs for each load window, and return the existing tables."""
    warehouse = Warehouse(spark, data_dir)
    inventory = TrackedInventory(spark, job_dir or new_scratch_path(spark, "inventory"))
    inventory.start_from(warehouse.tables)
    for load_window in loads:
        requests = _filter_to_load_window(warehouse.requests, load_window)
        changes = _filter_to_load_window(warehouse.changes, load_window)
        inventory.merge(build_table_events(requests, changes, schema))
    return inventory.present_tables()
