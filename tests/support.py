"""Helpers for building test data and comparing job output with DuckDB reference SQL."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tablesweep.sources.warehouse import SCHEMAS

OWNER = "RECOMMENDATION"
START = datetime(2025, 3, 9, 1)


def after_start(**elapsed):
    return START + timedelta(**elapsed)


def table(table_id, name, **overrides):
    row = {
        "table_id": table_id,
        "owner": OWNER,
        "table_name": name,
        "table_type": "MANAGED",
    }
    return {**row, "created_at": datetime(2024, 1, 1), **overrides}


def make_request(request_id, name, event_time=START, **overrides):
    row = {"request_id": request_id, "requested_name": name, "caller": "ETL"}
    return {**row, "requested_at": event_time, "received_at": event_time, **overrides}


def make_change(change_id, change_type, name, event_time=START, **overrides):
    row = {
        "change_id": change_id,
        "change_type": change_type,
        "owner": OWNER,
        "table_name": name,
    }
    return {**row, "changed_at": event_time, "received_at": event_time, **overrides}


def to_arrow(rows, schema_spec):
    """Build an Arrow table from tuples or dicts (missing keys become null), given DDL or a table name."""
    schema = StructType.fromDDL(SCHEMAS.get(schema_spec, schema_spec))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema_spec):
    schema = StructType.fromDDL(SCHEMAS.get(schema_spec, schema_spec))
    return spark.createDataFrame(to_arrow(rows, schema_spec), schema)


def write_warehouse(folder, **tables):
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(to_arrow(tables.get(name, []), name), folder / f"{name}.parquet")
    return folder


def to_multiset(data):
    """Convert a DataFrame or Arrow table to a multiset of row tuples."""
    arrow_table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that column names, types and rows match the SQL result; return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    return actual.num_rows


def expected_name_key(name):
    """Compute the normalized key for a requested name in pure Python."""
    return name.encode().upper().decode() if name else None


def create_tables(spark, schema, *names):
    for name in names:
        spark.sql(f"CREATE TABLE {schema}.`{name}` (id INT) USING parquet")


def list_live_tables(spark, schema):
    """Return a schema's uppercased table names directly from the Spark catalog."""
    catalog_tables = spark.catalog.listTables(schema)
    return {
        t.name.upper() for t in catalog_tables if t.tableType in ("MANAGED", "EXTERNAL")
    }


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_share(df):
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
