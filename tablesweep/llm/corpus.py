"""Corpus table loading and DataFrame helpers shared across operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Below this size a table is usually one Parquet row group, which only one task can read.
_SINGLE_SPLIT_BYTES = 24 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning across all cores if it is too small to split."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _SINGLE_SPLIT_BYTES
    ):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by the hash of ``key``, so retries are deterministic.

    A pre-filter keeps about twice that many rows, so the final sort stays small at any scale.
    """
    key_hash = F.pmod(F.xxhash64(key), 2**62)
    fraction = min(2 * max_rows / max(df.count(), 1), 1)
    return (
        df.filter(key_hash < int(fraction * 2**62))
        .distinct()
        .orderBy(key_hash)
        .limit(max_rows)
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if nested lambdas use it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size ``model`` with its class definitions, which executors may lack."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
