"""Test archiving, dropping and restoring real catalog tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablesweep.catalog.archive import Archive, ArchiveMismatchError
from tests.support import to_multiset, create_tables, list_live_tables


def test_restore_preserves_rows_types_and_partitions(spark, new_schema, tmp_path):
    schema = new_schema()
    archive = Archive(spark, str(tmp_path / "archive"))
    spark.sql("""SELECT nullif(id % 2, 0) AS `a.b`, map('k', 1.50) AS m, '007' AS part
        FROM range(0, 4, 1, 1)""").write.partitionBy("part").saveAsTable(f"{schema}.t")
    create_tables(spark, schema, "kept")
    original_df = spark.table(f"{schema}.t")
    dtypes = original_df.dtypes
    rows = original_df.collect()

    for expected in (["T"], []):
        assert (
            archive.archive_and_drop(["t", "T", " kept", "", None], schema) == expected
        )
    assert list_live_tables(spark, schema) == {"KEPT"}
    assert not (tmp_path / schema / "t").exists()

    assert archive.names() == ["T"]
    archive.restore("t", f"spark_catalog.{schema}")
    restored_df = spark.table(f"{schema}.t")
    assert (restored_df.dtypes, restored_df.collect()) == (dtypes, rows)
    assert (tmp_path / schema / "t" / "part=007").is_dir()


def test_archive_mismatch_aborts_drop(spark, new_schema, tmp_path):
    schema = new_schema()
    archive = Archive(spark, str(tmp_path / "archive"))
    spark.sql("SELECT 1L AS a, CAST(NULL AS bigint) AS b").write.saveAsTable(
        f"{schema}.t"
    )

    def swap_column_values(_name, folder):
        # Simulate corruption that keeps the row count and values but swaps their columns.
        (file,) = Path(folder).glob("*.parquet")
        pq.write_table(pa.table({"a": pa.nulls(1, pa.int64()), "b": [1]}), file)
        file.with_name(f".{file.name}.crc").unlink()

    with pytest.raises(ArchiveMismatchError):
        archive.archive_and_drop(["t"], schema, swap_column_values)
    assert to_multiset(spark.table(f"{schema}.t")) == {(1, None): 1}
    with pytest.raises(KeyError):
        archive.restore("t", schema)
    archive.archive_and_drop(["t"], schema)
    assert to_multiset(archive.read("t")) == {(1, None): 1}


@pytest.mark.parametrize(
    ("value", "look_alike"),
    [
        ("array(1, NULL)", "array(1)"),
        ("array(array(1), array(2))", "array(array(1, 2))"),
        (
            "named_struct('a', 1, 'b', int(NULL))",
            "named_struct('a', int(NULL), 'b', 1)",
        ),
        ("map('k', 'null')", "map('k', string(NULL))"),
        ("map('a', 'x, b -> y')", "map('a', 'x', 'b', 'y')"),
        ("array(named_struct('a', int(NULL)))", "array(CAST(NULL AS struct<a: int>))"),
        ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"),
        ("parse_json('[1, null]')", "parse_json('[1]')"),
        ("double('0.0')", "double('-0.0')"),
    ],
)
def test_mismatch_at_any_nesting_level_aborts_drop(
    spark, new_schema, tmp_path, value, look_alike
):
    schema = new_schema()
    archive = Archive(spark, str(tmp_path / "archive"))
    spark.sql(f"SELECT {value} AS v").write.saveAsTable(f"{schema}.t")

    def corrupt_archive(_name, folder):
        # Simulate corruption with a nearly identical value.
        spark.sql(f"SELECT {look_alike} AS v").write.mode("overwrite").parquet(folder)

    with pytest.raises(ArchiveMismatchError):
        archive.archive_and_drop(["t"], schema, corrupt_archive)
    assert spark.table(f"{schema}.t").count() == 1
    assert archive.archive_and_drop(["t"], schema) == ["T"]


def test_rejects_archive_path_inside_purged_table_location(spark, new_schema, tmp_path):
    schema = new_schema()
    create_tables(spark, schema, "a", "b")
    with pytest.raises(ValueError, match="apart"):
        Archive(spark, str(tmp_path / schema / "b" / "old")).archive_and_drop(
            ["a", "b"], schema
        )
    assert list_live_tables(spark, schema) == {"A", "B"}
