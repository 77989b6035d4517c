"""Track which tables currently exist from the drop request and catalog change streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.inventory.tracking import TrackedInventory
from tablesweep.operators.events import build_table_events
from tablesweep.sources.scratch import new_scratch_path
from tablesweep.sources.warehouse import Warehouse
from tablesweep.streaming.runtime import replay_log, start_job


def get_streamed_inventory(spark: SparkSession, job_dir: str) -> TrackedInventory:
    """Return the inventory maintained by the streaming job."""
    return TrackedInventory(spark, f"{job_dir}/inventory")


def stream_inventory(
    tables: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    job_dir: str,
    schema: str = DEFAULT_SCHEMA,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start upserting into :func:`get_streamed_inventory`, seeded from the ``tables`` snapshot.

    The latest event per table wins, so duplicates, out-of-order rows and replayed batches do not
    affect the result and the query can be stateless.
    """
    inventory = get_streamed_inventory(tables.sparkSession, job_dir)
    inventory.start_from(tables)
    events = build_table_events(requests, changes, schema)
    return start_job(events, job_dir, lambda batch, _: inventory.merge(batch), every)


def run_stream_inventory(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Replay both logs in full on top of the snapshot and return each table's final status."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = new_scratch_path(spark, "streamed-inventory")
    requests = replay_log(warehouse, "drop_requests")
    changes = replay_log(warehouse, "catalog_changes")
    stream_inventory(
        warehouse.tables, requests, changes, job_dir, schema
    ).awaitTermination()
    return get_streamed_inventory(spark, job_dir).status()
