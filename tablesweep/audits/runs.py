"""Summarize drop requests by script run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, name_key
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import table_ids_by_key
from tablesweep.sources.warehouse import Warehouse


def cleanup_run_report(
    tables: DataFrame, requests: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return each run's time range and its counts of distinct blank, matched and missed requests.

    ``n_tables`` counts the distinct tables matched. Every request is matched against the given
    inventory snapshot. Manual requests have no run and are excluded.
    """
    run_requests = requests.filter(F.col("run_id").isNotNull()).select(
        "run_id", "request_id", "requested_at", name_key().alias("name_key")
    )
    is_blank = F.col("is_blank")
    return (
        lookup_join(run_requests, table_ids_by_key(tables, schema), "name_key", "left")
        .withColumn("is_blank", F.col("name_key").isNull())
        .drop("name_key")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_blank).alias("n_blank"),
            F.count("table_id").alias("n_matched"),
            F.count_if(~is_blank & F.col("table_id").isNull()).alias("n_missed"),
            F.count_distinct("table_id").alias("n_tables"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )


def run_cleanup_run_report(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Summarize the drop requests of each logged script run."""
    warehouse = Warehouse(spark, data_dir)
    return cleanup_run_report(warehouse.tables, warehouse.requests, schema)
