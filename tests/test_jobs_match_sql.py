"""Test that each job with a reference SQL file matches that query's result in DuckDB."""

from functools import partial
from pathlib import Path

import pytest

import tablesweep
from tablesweep.jobs import JOBS
from tests.awkward_warehouse import generate_edge_case_tables, with_owner_renamed
from tests.support import OWNER, assert_matches_sql, write_warehouse

SQL_FILES = sorted(Path(tablesweep.__file__).parent.glob("*/*.sql"))


@pytest.fixture(params=SQL_FILES, ids=lambda file: file.stem)
def compare(request, spark):
    def run_and_compare(data_dir, schema=None):
        job = JOBS[request.param.stem]
        sql = request.param.read_text(encoding="utf-8")
        if schema and OWNER in sql:
            job = partial(job, schema=schema)
            sql = sql.replace(OWNER, schema.upper()).replace(
                OWNER.lower(), schema.lower()
            )
        return assert_matches_sql(job(spark, str(data_dir)), sql, data_dir)

    return run_and_compare


def test_matches_sql_on_sample_data(compare, data_root):
    assert compare(data_root / "sf0.01") > 0


def test_matches_sql_on_edge_cases_in_non_default_schema(compare, tmp_path):
    tables = with_owner_renamed(generate_edge_case_tables(seed=1), "WORK")
    assert compare(write_warehouse(tmp_path, **tables), schema="Work") > 0


def test_matches_sql_on_edge_cases_with_salting_and_slicing(
    compare, tmp_path, as_if_huge
):
    assert compare(write_warehouse(tmp_path, **generate_edge_case_tables(seed=2))) > 0


def test_matches_sql_on_empty_tables(compare, tmp_path):
    assert compare(write_warehouse(tmp_path)) == 0
