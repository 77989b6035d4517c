"""Count hourly requests per caller to detect spikes in drops or silently unmatched requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesweep.functions.names import DEFAULT_SCHEMA, name_key
from tablesweep.functions.times import period_start
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import table_ids_by_key
from tablesweep.sources.scratch import materialize, new_scratch_path
from tablesweep.sources.stored_table import StoredTable
from tablesweep.sources.warehouse import Warehouse
from tablesweep.streaming.runtime import (
    computed,
    deduplicate_requests,
    replay_log,
    start_job,
)

_HOURLY_COUNTS_SCHEMA = """
    hour_start timestamp_ntz, caller string, n_requests bigint, n_matched bigint, n_blank bigint"""


def get_hourly_counts_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the table of total, matched and blank request counts per clock hour and caller."""
    return StoredTable(
        spark,
        f"{job_dir}/hourly",
        _HOURLY_COUNTS_SCHEMA,
        _aggregate_hourly_counts,
        keys=["hour_start"],
    )


def stream_hourly_requests(
    tables: DataFrame,
    requests: DataFrame,
    job_dir: str,
    schema: str = DEFAULT_SCHEMA,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates :func:`get_hourly_counts_table` from ``requests``.

    Hourly windows never close: a late request is counted in the hour of its event time.
    """
    hourly_table = get_hourly_counts_table(tables.sparkSession, job_dir)
    table_lookup = materialize(table_ids_by_key(tables, schema))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        hour_start = period_start("requested_at", timedelta(hours=1)).alias(
            "hour_start"
        )
        keyed_requests = batch.select(
            hour_start, "caller", name_key().alias("name_key")
        )
        count = F.col("count")
        with computed(
            keyed_requests.groupBy(keyed_requests.columns).count()
        ) as request_counts:
            hourly_counts = lookup_join(
                request_counts, table_lookup, "name_key", "left"
            ).select(
                "hour_start",
                "caller",
                count.alias("n_requests"),
                F.when(F.col("table_id").isNotNull(), count)
                .otherwise(0)
                .alias("n_matched"),
                F.when(F.col("name_key").isNull(), count).otherwise(0).alias("n_blank"),
            )
            hourly_table.upsert(hourly_counts, batch_id)

    projected_requests = requests.select(
        "request_id", "requested_name", "caller", "requested_at"
    )
    return start_job(
        deduplicate_requests(projected_requests), job_dir, upsert_batch, every
    )


def _aggregate_hourly_counts(rows: DataFrame) -> DataFrame:
    count_cols = ("n_requests", "n_matched", "n_blank")
    return rows.groupBy("hour_start", "caller").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def run_stream_hourly_requests(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Replay the full request log into a new hourly counts table and return its rows."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = new_scratch_path(spark, "hourly-requests")
    requests = replay_log(warehouse, "drop_requests")
    stream_hourly_requests(
        warehouse.tables, requests, job_dir, schema
    ).awaitTermination()
    return get_hourly_counts_table(spark, job_dir).read()
