"""Tests for replacing catalog tables, covering failed builds, failed checks and crash recovery."""

from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablesweep import (
    VersionRejected,
    finish_replacement,
    replace_table,
)
from tablesweep.catalog import replacement
from tablesweep.catalog.replacement import DuplicateKeysError
from tests.support import to_multiset, make_df, list_live_tables

OLD, NEW = [0, 1], [10, 11, 12]


class SimulatedCrash(BaseException):
    """Simulates a process crash, after which no cleanup runs."""


def crash(*_arguments):
    raise SimulatedCrash


@pytest.fixture
def live(spark, new_schema, tmp_path):
    """Create a schema whose table T holds the old IDs, and return helpers to inspect it."""
    schema = new_schema()
    spark.range(len(OLD)).write.saveAsTable(f"{schema}.t")
    return SimpleNamespace(
        schema=schema,
        new_rows=spark.range(NEW[0], NEW[-1] + 1, 1, 2),
        files=lambda: set((tmp_path / schema).rglob("*.parquet")),
        ids=lambda: sorted(row.id for row in spark.table(f"{schema}.t").collect()),
        tables=lambda: list_live_tables(spark, schema),
    )


def make_failing_df(spark):
    return spark.range(0, 8, 1, 4).filter(
        F.assert_true(F.col("id") < 7, "made-up").isNull()
    )


def test_old_table_stays_readable_during_validation(spark, live):
    old_files, observations = live.files(), []

    def record_state(staged_df):
        observations.append(
            (live.ids(), staged_df.count(), bool(staged_df.inputFiles()))
        )

    assert replace_table(
        live.new_rows, "T", ["id"], live.schema, checks=[record_state]
    ) == (3, False)
    assert observations == [(OLD, 3, True)]
    assert (live.ids(), live.tables()) == (NEW, {"T"})
    assert live.files().isdisjoint(old_files)


def test_creates_missing_table_from_empty_df_with_keyword_name(spark, live):
    schema = f"spark_catalog.{live.schema}"
    assert replace_table(live.new_rows.limit(0), "Select", "id", schema) == (0, False)
    assert spark.table(f"{live.schema}.`select`").columns == ["id"]
    assert live.tables() == {"SELECT", "T"}


def test_replacement_can_read_old_table_and_change_schema_and_partitioning(
    spark, live, tmp_path
):
    spark.catalog.cacheTable(f"{live.schema}.t")
    new_df = spark.table(f"{live.schema}.t").selectExpr(
        "id % 2 AS part", "id + 5 AS `a.b`"
    )
    replace_table(new_df, "t", ["a.b"], live.schema, partition_by=["part"])
    assert to_multiset(spark.table(f"{live.schema}.t")) == {(5, 0): 1, (6, 1): 1}
    assert {file.parent for file in live.files()} == set(
        (tmp_path / live.schema).glob("t/part=*")
    )


def test_failed_build_leaves_table_and_files_unchanged(spark, live):
    old_files = live.files()
    with pytest.raises(Exception, match="made-up"):
        replace_table(make_failing_df(spark), "t", ["id"], live.schema)
    assert (live.ids(), live.tables(), live.files()) == (OLD, {"T"}, old_files)


def test_duplicate_keys_are_counted_and_rejected(spark, live):
    rows = [*[(1, "a")] * 3, (1, "b"), *[(None, None)] * 2, (2, None)]
    new_df = make_df(spark, rows, "id bigint, times string")
    old_files = live.files()
    with pytest.raises(DuplicateKeysError) as exc_info:
        replace_table(new_df, "t", ["id", "times"], live.schema)
    assert exc_info.value.n_repeated == 2
    assert (live.ids(), live.tables(), live.files()) == (OLD, {"T"}, old_files)
    assert replace_table(new_df, "t", [], live.schema).n_rows == len(rows)


def test_custom_check_can_reject_new_version(live):
    def check_min_row_count(staged_df):
        if staged_df.count() < 100:
            raise VersionRejected("too few rows")

    with pytest.raises(VersionRejected, match="too few"):
        replace_table(
            live.new_rows, "t", ["id"], live.schema, checks=[check_min_row_count]
        )
    assert (live.ids(), live.tables()) == (OLD, {"T"})


def test_detects_rows_lost_after_write(live, monkeypatch):
    original_build = replacement._Target.build
    old_files = live.files()

    def build_and_delete_file(*args):
        n_rows = original_build(*args)
        min(live.files() - old_files).unlink()
        return n_rows

    monkeypatch.setattr(replacement._Target, "build", build_and_delete_file)
    with pytest.raises(VersionRejected, match="3 rows were written"):
        replace_table(live.new_rows, "t", ["id"], live.schema)
    assert (live.ids(), live.files()) == (OLD, old_files)


def test_crash_before_any_ddl_statement_leaves_complete_version(
    spark, live, monkeypatch
):
    outcomes, original_sql = [], spark.sql
    for crash_index in count():
        replace_table(spark.range(len(OLD)), "t", ["id"], live.schema)
        old_files, ddl_counter = live.files(), count()

        def crashing_sql(statement, **kwargs):
            if (
                statement.startswith(("ALTER", "DROP"))
                and next(ddl_counter) >= crash_index
            ):
                raise SimulatedCrash
            return original_sql(statement, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", crashing_sql)
            try:
                replace_table(live.new_rows, "t", ["id"], live.schema)
            except SimulatedCrash:
                ids_after_crash = live.ids() if "T" in live.tables() else None
            else:
                break
        retry_df = live.new_rows if crash_index == 0 else make_failing_df(spark)
        outcomes.append(
            (ids_after_crash, replace_table(retry_df, "t", ["id"], live.schema).resumed)
        )
        assert (live.ids(), live.tables()) == (NEW, {"T"})
        assert len(live.files()) == 2 and live.files().isdisjoint(old_files)
    assert outcomes == [(OLD, False), (OLD, True), (None, True)]


def test_run_id_distinguishes_retry_from_new_run(spark, live):
    with pytest.raises(SimulatedCrash):
        replace_table(
            spark.range(5), "t", ["id"], live.schema, run_id="mon", before_rename=crash
        )
    assert replace_table(live.new_rows, "t", ["id"], live.schema, run_id="tue") == (
        3,
        False,
    )
    assert replace_table(
        make_failing_df(spark), "t", ["id"], live.schema, run_id="tue"
    ) == (3, True)
    assert (live.ids(), live.tables()) == (NEW, {"T"})


def test_interrupted_replacement_can_finish_without_source_df(spark, live):
    with pytest.raises(SimulatedCrash):
        replace_table(live.new_rows, "t", ["id"], live.schema, before_rename=crash)
    assert not finish_replacement(spark, "t2", live.schema)
    assert [finish_replacement(spark, "T", live.schema) for _ in range(2)] == [
        True,
        False,
    ]
    assert (live.ids(), live.tables()) == (NEW, {"T"})


def test_version_corrupted_after_validation_is_not_published(spark, live, monkeypatch):
    old_files = live.files()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(replacement._Target, "publish", crash)
        replace_table(live.new_rows, "t", ["id"], live.schema)
    min(live.files() - old_files).unlink()
    assert not finish_replacement(spark, "t", live.schema)
    assert (live.ids(), live.files()) == (OLD, old_files)


def test_rejects_views_external_tables_and_invalid_names(spark, live, tmp_path):
    spark.sql(f"CREATE VIEW {live.schema}.v AS SELECT 1")
    spark.range(1).write.option("path", str(tmp_path / "feed")).saveAsTable(
        f"{live.schema}.feed"
    )
    for name in ("v", "feed", "t; drop", ""):
        with pytest.raises(ValueError, match="not a (managed|plain) table"):
            replace_table(live.new_rows, name, ["id"], live.schema)
    assert live.tables() == {"FEED", "T"}
