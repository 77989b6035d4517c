import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablesweep.audits import downtime
from tablesweep.operators import joins, timeline

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # This zone's DST gap on 2025-03-09 exposes any time zone conversion of naive timestamps.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_conf(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(set_conf, monkeypatch):
    """Force small inputs through the large-input code paths: shuffle joins, salting and slicing."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(timeline, "SLICE_ROWS", 4)
    monkeypatch.setattr(downtime, "MIN_SAVED_STEPS", 0)


@pytest.fixture
def new_schema(spark, tmp_path):
    """Provide a factory for live catalog schemas located in the test's temporary directory."""
    schema_names = []

    def create_schema():
        schema_names.append(f"test_{uuid.uuid4().hex}")
        spark.sql(
            f"CREATE SCHEMA {schema_names[-1]} LOCATION '{tmp_path / schema_names[-1]}'"
        )
        return schema_names[-1]

    yield create_schema
    for name in schema_names:
        spark.sql(f"DROP SCHEMA {name} CASCADE")
