"""Find cleanup candidates for the next drop plan."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, in_schema
from tablesweep.functions.times import timestamp_literal
from tablesweep.operators.matching import select_keyed_requests, select_keyed_tables
from tablesweep.plans.views import get_names_read_by_views
from tablesweep.sources.warehouse import Warehouse


def cleanup_candidates(
    tables: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    views: DataFrame,
    foreign_keys: DataFrame,
    idle_before: datetime,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return unreferenced tables that have not been created or read since ``idle_before``.

    A table is excluded if it is referenced by a request, a logged change, a view or another
    table's foreign key.
    """
    idle_tables = (
        tables.filter(in_schema(schema))
        .withColumn("idle_since", F.greatest("created_at", "last_read_at"))
        .filter(F.col("idle_since") < timestamp_literal(idle_before))
        .select("table_id", "table_name", "idle_since", "num_rows")
    )
    referenced_names = (
        select_keyed_requests(requests)
        .union(select_keyed_tables(changes, schema))
        .union(get_names_read_by_views(views, schema))
        .toDF("table_name")
    )
    parent_ids = foreign_keys.filter(
        F.col("child_table_id") != F.col("parent_table_id")
    ).select(F.col("parent_table_id").alias("table_id"))
    return (
        idle_tables.join(referenced_names.distinct(), "table_name", "left_anti")
        .join(parent_ids.distinct(), "table_id", "left_anti")
        .select(*idle_tables.columns)
    )


def run_cleanup_candidates(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    snapshot_at: datetime = datetime(2025, 3, 1),
    idle_days: int = 90,
) -> DataFrame:
    """Suggest long-idle tables that have no dependents and no drop request yet."""
    warehouse = Warehouse(spark, data_dir)
    return cleanup_candidates(
        warehouse.tables,
        warehouse.requests,
        warehouse.changes,
        warehouse.views,
        warehouse.foreign_keys,
        idle_before=snapshot_at - timedelta(days=idle_days),
        schema=schema,
    )
