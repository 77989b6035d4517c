"""Rule out requests for missing tables with a Bloom filter, without querying the catalog.

The split-block Bloom filter (Putze, Sanders and Singler, 2007) is stored as a table with one row
per block. It is built by an aggregation and probed by a join, so it never has to fit on a single
node. It uses 1.6 bytes per name and has a false positive rate of about 0.3%.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.names import DEFAULT_SCHEMA, name_key
from tablesweep.operators.joins import lookup_join
from tablesweep.operators.matching import select_keyed_tables
from tablesweep.sources.scratch import materialize, new_scratch_path
from tablesweep.sources.warehouse import Warehouse

# Each name sets one bit in every 64-bit word of its block.
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_NAMES_PER_BLOCK = 40


def build_name_bloom_filter(
    tables: DataFrame, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Build a Bloom filter of the table names in ``schema`` that can be stored and reused."""
    names = select_keyed_tables(tables, schema)
    n_blocks = max(1, math.ceil(names.count() / _NAMES_PER_BLOCK))
    return (
        _with_hash_and_block(names, n_blocks)
        .groupBy("block")
        .agg(
            *(
                F.bit_or(_bit_mask(i)).alias(word)
                for i, word in enumerate(_WORD_COLUMNS)
            )
        )
        .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
    )


def prescreen_requests(bloom_filter: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``name_key`` and ``maybe_exists`` for every request row.

    There are no false negatives. False positives are rare, but matches must still be confirmed
    against the catalog.
    """
    first_block = bloom_filter.select("n_blocks").first()
    probes = _with_hash_and_block(
        requests.select("request_id", name_key().alias("name_key")),
        first_block.n_blocks if first_block else 1,
    )
    maybe_exists = F.col("name_key").isNotNull()
    for i, word in enumerate(_WORD_COLUMNS):
        maybe_exists &= F.col(word).bitwiseAND(_bit_mask(i)) != 0
    return lookup_join(
        probes, bloom_filter.select("block", *_WORD_COLUMNS), "block", "left"
    ).select(
        "request_id",
        "name_key",
        F.coalesce(maybe_exists, F.lit(False)).alias("maybe_exists"),
    )


def _with_hash_and_block(names: DataFrame, n_blocks: int) -> DataFrame:
    return names.withColumn("name_hash", F.xxhash64("name_key")).withColumn(
        "block", F.pmod(F.xxhash64("name_hash"), F.lit(n_blocks))
    )


def _bit_mask(word_idx: int) -> Column:
    """Return the name's single-bit mask for a word, selected by six bits of its hash."""
    return F.expr(f"shiftleft(1L, int(shiftright(name_hash, {6 * word_idx}) & 63))")


def run_prescreen_requests(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    summary_dir: str | None = None,
) -> DataFrame:
    """Write a Bloom filter of the snapshot's names and screen all requests against it alone."""
    warehouse = Warehouse(spark, data_dir)
    summary_dir = summary_dir or new_scratch_path(spark, "name-summary")
    bloom_filter = materialize(
        build_name_bloom_filter(warehouse.tables, schema), summary_dir
    )
    return prescreen_requests(bloom_filter, warehouse.requests)
