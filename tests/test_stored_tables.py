"""Tests for stored tables, scratch space and the inventories built on them, including crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from tablesweep.sources.scratch import new_scratch_path
from tests.support import table

COUNTS_SCHEMA = "key bigint, n bigint"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (Path(new_scratch_path(spark, "job")) for _ in range(2))
    assert first_path != second_path
    assert first_path.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "job")
