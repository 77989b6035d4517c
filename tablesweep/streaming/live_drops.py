"""Apply drop requests to the live catalog as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesweep.catalog.drops import apply_drops
from tablesweep.functions.names import DEFAULT_SCHEMA
from tablesweep.sources.job_folder import PATIENT_CLAIM
from tablesweep.sources.stored_table import StoredTable
from tablesweep.streaming.runtime import computed, deduplicate_requests, start_job


def get_drop_log_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the drop log: one row per issued drop, with the ID of the batch that requested it."""
    return StoredTable(
        spark, f"{job_dir}/log", "owner string, table_name string, batch_id bigint"
    )


def stream_apply_drops(
    requests: DataFrame,
    job_dir: str,
    schema: str = DEFAULT_SCHEMA,
    every: timedelta | None = None,
    max_concurrent: int = 1,
) -> StreamingQuery:
    """Start a streaming query that drops the live tables named in ``requests`` and logs each drop.

    Each batch is a resumable bulk drop. An interrupted batch resumes from its saved table list, so
    the log also includes tables dropped before the restart. Requests are deduplicated because a
    redelivered request must not drop a table that its script has since rebuilt.

    Up to ``max_concurrent`` drops run concurrently. Batches with few names skip listing the schema.
    """
    drop_log = get_drop_log_table(requests.sparkSession, job_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with computed(batch.select("requested_name").distinct()) as requested_names:
            batch_dir = f"{job_dir}/batches/{batch_id}"
            dropped = apply_drops(
                requested_names,
                schema,
                batch_dir,
                max_concurrent=max_concurrent,
                claim=PATIENT_CLAIM,
            )
        drop_log.upsert(
            dropped.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    projected_requests = requests.select("request_id", "requested_name")
    return start_job(
        deduplicate_requests(projected_requests), job_dir, process_batch, every
    )
