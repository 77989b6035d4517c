"""Maintain a reviewable list of the tables that the requests received so far would drop."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesweep.functions.names import DEFAULT_SCHEMA, in_schema
from tablesweep.operators.matching import select_keyed_requests
from tablesweep.sources.scratch import materialize, new_scratch_path
from tablesweep.sources.stored_table import StoredTable
from tablesweep.sources.warehouse import Warehouse
from tablesweep.streaming.runtime import (
    computed,
    deduplicate_requests,
    replay_log,
    start_job,
)

_PENDING_DROPS_SCHEMA = """
    table_id bigint, table_name string, n_requests bigint, first_requested_at timestamp_ntz,
    last_requested_at timestamp_ntz"""


def get_pending_drops_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the pending drops table: request count and first and last request time per table."""
    return StoredTable(
        spark,
        f"{job_dir}/pending",
        _PENDING_DROPS_SCHEMA,
        _aggregate_pending_drops,
        keys=["table_id"],
    )


def stream_drop_plan(
    tables: DataFrame,
    requests: DataFrame,
    job_dir: str,
    schema: str = DEFAULT_SCHEMA,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start upserting into :func:`get_pending_drops_table` from a stream of ``requests``."""
    pending_table = get_pending_drops_table(tables.sparkSession, job_dir)
    table_lookup = materialize(
        tables.filter(in_schema(schema)).select("table_id", "table_name")
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        request_stats = batch.groupBy(F.col("name_key").alias("table_name")).agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        with computed(request_stats):
            pending_table.upsert(
                table_lookup.join(request_stats, "table_name"), batch_id
            )

    keyed_requests = select_keyed_requests(requests, "request_id", "requested_at")
    return start_job(deduplicate_requests(keyed_requests), job_dir, upsert_batch, every)


def _aggregate_pending_drops(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_id", "table_name").agg(
        F.sum("n_requests").alias("n_requests"),
        F.min("first_requested_at").alias("first_requested_at"),
        F.max("last_requested_at").alias("last_requested_at"),
    )


def run_stream_drop_plan(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Replay the full request log into a new pending drops table and return its rows."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = new_scratch_path(spark, "pending-drops")
    requests = replay_log(warehouse, "drop_requests")
    stream_drop_plan(warehouse.tables, requests, job_dir, schema).awaitTermination()
    return get_pending_drops_table(spark, job_dir).read()
