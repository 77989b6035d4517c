"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablesweep.sources.filesystem import validate_literal_path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, in scratch space by default, and read it back.

    The result has no lineage and survives executor loss. It also gives Spark accurate size
    statistics, unlike ``checkpoint()``, which inherits an estimate that each self-join squares.
    """
    spark = df.sparkSession
    path = validate_literal_path(path or new_scratch_path(spark, "step"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and compute the aggregate ``metric`` in one pass, returning both."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a fallback temporary folder for local mode, where all tasks share one file system."""
    return f"file://{tempfile.mkdtemp(prefix='tablesweep-')}"
