"""Find scripts that are not idempotent because they create a table without dropping it first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.operators.events import EVENT_ORDER, TABLE_KEY, build_table_events
from tablesweep.operators.timeline import with_adjacent_event
from tablesweep.sources.warehouse import Warehouse


def unguarded_creates(
    requests: DataFrame, changes: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the count and latest timestamp of unguarded CREATEs per affected script and table.

    A CREATE is guarded if the previous event on the table in the same run is a request or a DROP.
    Manual changes are excluded.
    """
    events = build_table_events(requests, changes, schema, "script").filter(
        F.col("run_id").isNotNull()
    )
    is_unguarded = ~F.col("previous.creates").eqNullSafe(False)
    return (
        with_adjacent_event(events, ["run_id", *TABLE_KEY], EVENT_ORDER, "previous")
        .filter(F.col("creates") & F.col("script").isNotNull())
        .groupBy("script", *TABLE_KEY)
        .agg(
            F.count("*").alias("n_creates"),
            F.count_if(is_unguarded).alias("n_unguarded"),
            F.max(F.when(is_unguarded, F.col("at"))).alias("last_unguarded_at"),
        )
        .filter(F.col("n_unguarded") > 0)
    )


def run_unguarded_creates(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Find the logged scripts that create a table without dropping it first."""
    warehouse = Warehouse(spark, data_dir)
    return unguarded_creates(warehouse.requests, warehouse.changes, schema)
