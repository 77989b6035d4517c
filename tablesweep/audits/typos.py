"""Suggest the intended tables for misspelled requests using fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, in_schema
from tablesweep.operators.joins import lookup_join, get_shuffle_partitions
from tablesweep.operators.matching import select_keyed_requests, select_keyed_tables
from tablesweep.sources.scratch import materialize
from tablesweep.sources.warehouse import Warehouse


def suggest_intended_tables(
    tables: DataFrame, requests: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Pair each unmatched key with every table name at Levenshtein distance 1.

    Two such names become equal after deleting one character from the longer name, or from both at
    the same position. Joining on these deletion variants finds all pairs without matching names
    that only share a long prefix or suffix, as generated table names do.
    """
    table_names = tables.filter(in_schema(schema)).select("table_id", "table_name")
    max_name_length = table_names.agg(F.max(F.length("table_name"))).scalar()
    keyed_requests = select_keyed_requests(requests, "request_id")
    unmatched_keys = materialize(
        lookup_join(
            keyed_requests, select_keyed_tables(tables, schema), "name_key", "left_anti"
        )
        .groupBy("name_key")
        .agg(
            F.min("request_id").alias("key_id"),
            F.countDistinct("request_id").alias("n_requests"),
        )
    )
    eligible_keys = unmatched_keys.filter(F.length("name_key") <= max_name_length + 1)

    key_position = F.col("key_gap")
    table_position = F.col("table_gap")
    candidates = (
        _explode_deletion_hashes(eligible_keys, "key_id", "name_key", "key_gap")
        # Force a sort-merge join: Spark uses pre-explode size estimates and would broadcast too much.
        .join(
            _explode_deletion_hashes(
                table_names, "table_id", "table_name", "table_gap"
            ).hint("merge"),
            "rest_hash",
        )
        .filter(
            (key_position == table_position)
            | (key_position == 0)
            | (table_position == 0)
        )
        .select("key_id", "table_id")
        .distinct()
    )
    return (
        candidates.join(unmatched_keys, "key_id")
        .join(table_names, "table_id")
        .filter(F.levenshtein("name_key", "table_name", threshold=1) == 1)
        .select("name_key", "table_id", "table_name", "n_requests")
    )


def _explode_deletion_hashes(
    df: DataFrame, id_col: str, name_col: str, position_col: str
) -> DataFrame:
    """Hash each single-character deletion of ``name_col``, plus the full name at position 0.

    This emits a row per character, so the input is repartitioned first and the name is dropped.
    """
    variant = F.when(F.col(position_col) == 0, F.col(name_col)).otherwise(
        F.overlay(name_col, F.lit(""), position_col, 1)
    )
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), id_col)
        .withColumn(position_col, F.explode(F.sequence(F.lit(0), F.length(name_col))))
        .select(id_col, position_col, F.xxhash64(variant).alias("rest_hash"))
    )


def run_suggest_intended_tables(
    spark: SparkSession, data_dir: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Suggest existing tables one edit away from each unmatched name in the request log."""
    warehouse = Warehouse(spark, data_dir)
    return suggest_intended_tables(warehouse.tables, warehouse.requests, schema)
