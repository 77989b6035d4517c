"""Reconstruct table history by replaying the request and change logs in event order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, has_name, in_schema
from tablesweep.operators.events import (
    EVENT_ORDER,
    TABLE_KEY,
    build_change_events,
    build_request_events,
    build_table_events,
)
from tablesweep.operators.timeline import with_adjacent_event
from tablesweep.sources.warehouse import Warehouse


def call_outcomes(
    tables: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return whether each distinct request ``dropped`` a table or was a no-op.

    ``tables`` is the inventory before the first event. Privileges and foreign keys are ignored.
    """
    # Treat inventory tables as created at a null timestamp, which sorts before all events.
    initial_events = tables.filter(in_schema(schema)).select(
        "table_name", F.lit(True).alias("creates")
    )
    events = (
        build_request_events(requests, schema)
        .unionByName(build_change_events(changes).filter(in_schema(schema)))
        .drop("owner", "run_id")
        .unionByName(initial_events, allowMissingColumns=True)
    )
    has_table_name = has_name("table_name")
    return (
        with_adjacent_event(events, ["table_name"], EVENT_ORDER, "previous")
        .filter(~F.col("is_change"))
        .select(
            F.col("event_id").alias("request_id"),
            F.when(has_table_name, F.col("table_name")).alias("name_key"),
            (has_table_name & F.col("previous.creates").eqNullSafe(True)).alias(
                "dropped"
            ),
        )
    )


def table_lifetimes(
    requests: DataFrame, changes: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the table lifetime for each distinct CREATE, across all owners.

    ``ended_by`` is ``request``, ``drop`` or ``create`` (the table was replaced), or null if the
    table still exists. ``by_other_run`` indicates whether a different run dropped or replaced it.
    """
    next_event = F.col("next")
    ended_by = F.when(next_event.creates, "create").when(next_event.is_change, "drop")
    return (
        with_adjacent_event(
            build_table_events(requests, changes, schema),
            TABLE_KEY,
            EVENT_ORDER,
            "next",
        )
        .filter("creates")
        .select(
            F.col("event_id").alias("change_id"),
            *TABLE_KEY,
            F.col("at").alias("created_at"),
            next_event.at.alias("ended_at"),
            ended_by.when(next_event.isNotNull(), "request").alias("ended_by"),
            (next_event.run_id != F.col("run_id"))
            .eqNullSafe(True)
            .alias("by_other_run"),
        )
    )


def run_call_outcomes(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Determine which logged requests dropped a table and which were no-ops."""
    warehouse = Warehouse(spark, data_dir)
    return call_outcomes(
        warehouse.tables, warehouse.requests, warehouse.changes, schema
    )


def run_table_lifetimes(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Report each created table's lifetime and the event that ended it."""
    warehouse = Warehouse(spark, data_dir)
    return table_lifetimes(warehouse.requests, warehouse.changes, schema)
