"""Match requested names against a table inventory.

An inventory is any DataFrame with ``owner`` and ``table_name``: a catalog snapshot, or the live
catalog as listed by :func:`tablesweep.catalog.listing.table_inventory`. Its values are not
normalized, so a table whose stored name contains lowercase a-z never matches a request.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import (
    DEFAULT_SCHEMA,
    ascii_upper,
    has_name,
    in_schema,
    is_plain_identifier,
    name_key,
)
from tablesweep.operators.joins import lookup_join
from tablesweep.sources.warehouse import Warehouse


def normalize_names(requests: DataFrame, column: str = "requested_name") -> DataFrame:
    """Add the catalog lookup key ``name_key`` and the ``is_plain`` identifier flag."""
    return requests.withColumns(
        {"name_key": name_key(column), "is_plain": is_plain_identifier(column)}
    )


def select_keyed_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``name_key`` and ``columns`` from requests that have a name, keeping duplicates."""
    return requests.filter(has_name()).select(name_key().alias("name_key"), *columns)


def select_keyed_tables(tables: DataFrame, schema: str, *columns: str) -> DataFrame:
    """Select the join key ``name_key`` and ``columns`` from the rows in ``schema``."""
    return tables.filter(in_schema(schema)).select(
        F.col("table_name").alias("name_key"), *columns
    )


def table_ids_by_key(tables: DataFrame, schema: str) -> DataFrame:
    """Return one ``table_id`` per ``name_key``, so duplicate names cannot fan out a join."""
    return (
        select_keyed_tables(tables, schema, "table_id")
        .groupBy("name_key")
        .agg(F.min("table_id").alias("table_id"))
    )


def find_tables(
    tables: DataFrame, name: str | None, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return the tables a request for ``name`` would drop. Both predicates are pushed down."""
    return tables.filter(
        in_schema(schema) & (F.col("table_name") == _literal_key(name))
    )


def count_tables(
    tables: DataFrame, name: str | None, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return exactly one row with ``n_tables``, the number of tables matching ``name``."""
    return count_tables_per_name(tables, [name], schema).select("n_tables")


def count_tables_per_name(
    tables: DataFrame, names: Sequence[str | None], schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return ``call_no`` (1-based), ``requested_name`` and ``n_tables`` for each of a few names.

    All counts come from one filtered scan. For a DataFrame of names, use :func:`tables_exist`.
    """
    stored_name = F.col("table_name")
    count_structs = [
        F.struct(
            F.lit(call_no).alias("call_no"),
            F.lit(name).cast("string").alias("requested_name"),
            F.count_if(stored_name == _literal_key(name)).alias("n_tables"),
        )
        for call_no, name in enumerate(names, 1)
    ]
    matches = tables.filter(
        in_schema(schema) & stored_name.isin(*map(_literal_key, names))
    )
    return matches.agg(F.array(*count_structs).alias("answers")).select(
        F.inline("answers")
    )


def tables_exist(
    tables: DataFrame, requests: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Add a non-null ``table_exists`` flag to every request row."""
    names = (
        select_keyed_tables(tables, schema)
        .distinct()
        .withColumn("table_exists", F.lit(True))
    )
    joined = lookup_join(
        requests.withColumn("name_key", name_key()), names, "name_key", "left"
    )
    return joined.select(*requests.columns, "table_exists").fillna(
        {"table_exists": False}
    )


def _literal_key(name: str | None) -> Column:
    return ascii_upper(F.lit(name or None).cast("string"))


def run_normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog lookup key to every logged request."""
    requests = Warehouse(spark, data_dir).requests
    return normalize_names(requests.select("request_id", "requested_name"))


def run_find_tables(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    name: str = "Tmp_User_Scores",
) -> DataFrame:
    """Look up ``name`` in the snapshot and return the table that a request for it would drop."""
    tables = Warehouse(spark, data_dir).tables
    return find_tables(tables, name, schema).select("table_id", "owner", "table_name")


def run_tables_exist(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Check whether each logged request's table exists in the snapshot."""
    warehouse = Warehouse(spark, data_dir)
    requests = warehouse.requests.select("request_id", "requested_name")
    return tables_exist(warehouse.tables, requests, schema)
