"""Test the CLI in-process using the shared test SparkSession."""

from datetime import datetime

import pytest
from tablesweep.__main__ import main
from tests.support import (
    make_change,
    create_tables,
    make_df,
    list_live_tables,
    make_request,
    table,
    write_warehouse,
)


def test_live_catalog_commands(spark, new_schema, tmp_path, capsys):
    def run_cli(*args):
        main([*args, "--schema", schema])
        return capsys.readouterr().out.replace(f"{schema.upper()}.", "").splitlines()

    schema = new_schema()
    requests_path = str(tmp_path / "requests")
    create_tables(spark, schema, "a", "b", "c")
    make_df(spark, [("a",), ("b",)], "requested_name string").write.parquet(
        requests_path
    )

    assert run_cli("apply", requests_path, "--dry-run") == ["A", "B"]
    assert run_cli("list") == ["A", "B", "C"]
    assert run_cli("drop", "a") == ["dropped"]
    assert run_cli("drop", "a") == ["no such table"]
    assert run_cli("apply", requests_path) == ["B"]
    assert list_live_tables(spark, schema) == {"C"}
    assert run_cli("archive", str(tmp_path / "archive"), "c", "missing") == ["C"]
    assert list_live_tables(spark, schema) == set()
    run_cli("restore", str(tmp_path / "archive"), "c")
    assert list_live_tables(spark, schema) == {"C"}


def test_replace_is_idempotent_per_run_id(spark, new_schema, tmp_path, capsys):
    schema = new_schema()
    input_path = str(tmp_path / "rows")
    spark.range(3).write.parquet(input_path)
    options = [
        "--keys",
        "id",
        "--run-id",
        "7",
        "--job-dir",
        f"{tmp_path}/job",
        "--schema",
        schema,
    ]
    for expected in ("published 3 rows\n", "published 3 rows of an earlier attempt\n"):
        main(["replace", "t", input_path, *options])
        assert capsys.readouterr().out == expected


def test_writes_report_as_parquet(spark, data_root, tmp_path):
    main(["run", "find_tables", str(data_root / "sf0.001"), str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).first().table_name
        == "TMP_USER_SCORES"
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("find_tables --name idle", {"IDLE"}),
        ("cleanup_candidates --snapshot-at 2031-01-01 --idle-days 30", {"IDLE"}),
        ("predict_short_lived_tables --cutoff 2031-01-10T12:00", {"LATE"}),
        (
            "refresh_inventory --loads /2031-01-03 2031-01-03/2031-01-10",
            {"IDLE", "YOUNG", "EARLY"},
        ),
    ],
)
def test_job_specific_arguments_override_defaults(spark, tmp_path, arguments, expected):
    creation_times = {"IDLE": datetime(2030, 11, 1), "YOUNG": datetime(2030, 12, 20)}
    write_warehouse(
        tmp_path,
        all_tables=[
            table(0, "ASKED"),
            *(table(len(n), n, created_at=creation_times[n]) for n in creation_times),
        ],
        drop_requests=[make_request(1, "asked", datetime(2031, 1, 5))],
        catalog_changes=[
            make_change(1, "CREATE", "EARLY", datetime(2031, 1, 2)),
            make_change(2, "CREATE", "LATE", datetime(2031, 1, 20)),
        ],
    )
    job, *options = arguments.split()
    main(["run", job, str(tmp_path), str(tmp_path / "out"), *options])
    assert {
        row.table_name for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == expected
