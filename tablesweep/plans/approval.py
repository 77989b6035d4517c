"""Combine all plan checks into one decision per table: drop it in a given wave, or hold it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.keys import prepend_key_hash
from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.functions.paths import folder_key
from tablesweep.operators.events import EVENT_ORDER, TABLE_KEY, build_change_events
from tablesweep.operators.joins import lookup_join
from tablesweep.plans.drop_plan import stale_plan_check
from tablesweep.plans.foreign_keys import safe_drop_order
from tablesweep.plans.storage import (
    get_folder_depths,
    is_managed,
    with_ancestor_folders,
)
from tablesweep.plans.views import get_names_read_by_views
from tablesweep.sources.scratch import materialize
from tablesweep.sources.warehouse import Warehouse


def approve_drop_plan(
    tables: DataFrame,
    requests: DataFrame,
    changes: DataFrame,
    views: DataFrame,
    foreign_keys: DataFrame,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Assign each requested table either a drop ``wave`` or a ``hold_reason``.

    The first applicable reason is used: the table was ``recreated`` or is ``gone`` since its last
    request; it is ``read_by_view``; purging it would delete files in a ``shared_folder``; or a
    ``foreign_key`` blocks it. Holding a table never makes an approved drop unsafe, since a held
    table still blocks its parents, and a folder counts as shared even if the other table is also
    requested. Foreign keys from a table whose latest change is a DROP, requested or not, are
    ignored.
    """
    read_by_views = get_names_read_by_views(views, schema).distinct()
    hold_reason = (
        F.when(F.col("verdict") != "current", F.col("verdict"))
        .when(F.col("is_read"), "read_by_view")
        .when(F.col("is_shared"), "shared_folder")
    )
    checked = materialize(
        stale_plan_check(tables, requests, changes, schema)
        .join(
            _find_tables_sharing_files(tables).withColumn("is_shared", F.lit(True)),
            "table_id",
            "left",
        )
        .join(read_by_views.withColumn("is_read", F.lit(True)), "table_name", "left")
        .select("table_id", "table_name", hold_reason.alias("hold_reason"))
    )

    planned_flags = checked.select(
        "table_id", F.col("hold_reason").isNull().alias("planned")
    )
    plan = tables.join(planned_flags, "table_id", "left").fillna({"planned": False})
    dropped_ids = _find_dropped_since_snapshot(tables, changes).toDF("child_table_id")
    active_foreign_keys = lookup_join(
        foreign_keys, dropped_ids, "child_table_id", "left_anti"
    )
    waves = safe_drop_order(plan, active_foreign_keys).drop("table_name")
    is_blocked = F.col("wave").isNull()
    return checked.join(waves, "table_id", "left").withColumn(
        "hold_reason", F.coalesce("hold_reason", F.when(is_blocked, "foreign_key"))
    )


def _find_dropped_since_snapshot(tables: DataFrame, changes: DataFrame) -> DataFrame:
    latest_changes = (
        build_change_events(changes)
        .groupBy(prepend_key_hash(*TABLE_KEY))
        .agg(F.max(F.struct(*EVENT_ORDER, "creates"))["creates"].alias("creates"))
    )
    dropped = latest_changes.filter(~F.col("creates"))
    return tables.join(dropped, list(TABLE_KEY), "left_semi").select("table_id")


def _find_tables_sharing_files(tables: DataFrame) -> DataFrame:
    """Return IDs of managed tables whose folder equals, contains or is inside another table's."""
    table_paths = tables.select("table_id", "table_type", folder_key().alias("path"))
    ancestors = with_ancestor_folders(table_paths, get_folder_depths(tables))
    is_table_folder = F.bool_or(F.col("path") == F.col("folder"))
    shared_folders = (
        ancestors.groupBy("folder")
        .agg((is_table_folder & (F.count("*") > 1)).alias("is_shared"))
        .filter("is_shared")
    )
    overlapping = lookup_join(
        ancestors.filter(is_managed()), shared_folders, "folder", "left_semi"
    )
    return overlapping.select("table_id").distinct()


def run_approve_drop_plan(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Determine which requested drops are safe, their order, and why the others are held."""
    warehouse = Warehouse(spark, data_dir)
    return approve_drop_plan(
        warehouse.tables,
        warehouse.requests,
        warehouse.changes,
        warehouse.views,
        warehouse.foreign_keys,
        schema,
    )
