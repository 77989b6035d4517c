"""Find requested names that risk SQL injection when interpolated into a DROP statement."""

from pyspark.sql import DataFrame, SparkSession

from tablesweep.functions.names import DEFAULT_SCHEMA, is_plain_identifier, plain_prefix
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import select_keyed_requests, table_ids_by_key
from tablesweep.sources.warehouse import Warehouse


def unsafe_name_audit(
    tables: DataFrame, requests: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return each distinct request whose name matches a table but is not a plain identifier.

    Unquoted, ``scores purge --`` passes the existence check for a table with that exact name and
    then drops ``SCORES``. ``victim_table_id`` identifies that other table, if it exists.
    """
    table_ids = table_ids_by_key(tables, schema)
    unsafe_tables = table_ids.filter(~is_plain_identifier("name_key")).withColumn(
        "prefix", plain_prefix("name_key")
    )
    drop_targets = lookup_join(
        unsafe_tables, table_ids.toDF("prefix", "victim_table_id"), "prefix", "left"
    )
    unsafe_requests = select_keyed_requests(
        requests.filter(~is_plain_identifier("requested_name")),
        "request_id",
        "requested_name",
    )
    return (
        lookup_join(unsafe_requests, drop_targets, "name_key")
        .select("request_id", "requested_name", "table_id", "victim_table_id")
        .distinct()
    )


def run_unsafe_name_audit(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Find logged requests whose raw text could break or alter an unquoted DROP statement."""
    warehouse = Warehouse(spark, data_dir)
    return unsafe_name_audit(warehouse.tables, warehouse.requests, schema)
