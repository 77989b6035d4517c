"""Shared streaming helpers for reading logs, deduplicating requests and starting queries."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablesweep.functions.times import format_duration
from tablesweep.sources.filesystem import Folder
from tablesweep.sources.scratch import new_scratch_path
from tablesweep.sources.warehouse import SCHEMAS, Warehouse

# Deduplication state grows with the log, so store it on disk and checkpoint only new IDs per batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Compressing rows cached for a single batch takes longer than rereading them.
_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
_MAX_ROWS_PER_FILE = 250_000
# Maximum input size per micro-batch. Any remaining backlog is deferred to later batches.
MAX_BATCH_BYTES = 16 * 2**30


def read_log_stream(
    spark: SparkSession, log: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of ``drop_requests`` or ``catalog_changes`` Parquet files as a stream."""
    rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(SCHEMAS[log]).options(**rate_limit).parquet(folder)


def replay_log(warehouse: Warehouse, log: str, n_batches: int = 3) -> DataFrame:
    """Stream a full stored log in about ``n_batches`` batches, or more if they would be too large.

    The log is read in place unless it has too few files; then it is first split in scratch space.
    """
    spark = warehouse.spark
    folder = warehouse.path(log)
    log_df = warehouse.read(log)
    if Folder(spark, folder).size(".") > n_batches * MAX_BATCH_BYTES:
        return read_log_stream(spark, log, folder)
    n_files = len(log_df.inputFiles())
    if n_files < max(2, n_batches):
        folder = new_scratch_path(spark, log)
        rows_per_file = min(math.ceil(log_df.count() / n_batches), _MAX_ROWS_PER_FILE)
        log_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        n_files = len(spark.read.schema(log_df.schema).parquet(folder).inputFiles())
    return read_log_stream(spark, log, folder, math.ceil(n_files / n_batches))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``request_id``, regardless of how late a duplicate arrives.

    IDs are kept in state indefinitely. A watermark would evict them, but would also discard any
    request whose first delivery arrives behind it.
    """
    return _deduplicate_within_batches(requests).dropDuplicates(["request_id"])


def _deduplicate_within_batches(requests: DataFrame) -> DataFrame:
    """Keep one row per request in each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so all of a key's duplicates go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            request_ids = batch["request_id"]
            yield batch.take(pc.index_in(request_ids.unique(), request_ids))

    return requests.mapInArrow(deduplicate_batches, requests.schema)


def start_job(
    stream: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` may receive a batch again after a restart.

    ``every`` is the trigger interval. By default the query processes all available data and stops.
    """
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_duration(every)}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _state_defaults(stream.sparkSession):
        return writer.start(checkpointLocation=f"{job_dir}/progress")


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and 200 are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _session_defaults(spark, defaults):
        yield


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def computed(
    batch: DataFrame, observation: Observation | None = None, *measures: Column
) -> Iterator[DataFrame]:
    """Fully materialize a batch and keep it cached until the context exits.

    A stream commits its state as a side effect of evaluating a batch. A stateful job must therefore
    do this even for a batch it would otherwise skip, such as one already written before a restart.

    If given, ``observation`` collects the aggregate metrics ``measures`` in the same pass.
    """
    try:
        batch.persist()
        df = batch.observe(observation, *measures) if observation else batch
        df.write.format("noop").mode("append").save()
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to executor disk and unpersist them when the context exits."""
    with _session_defaults(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
