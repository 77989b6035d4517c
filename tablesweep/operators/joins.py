"""Skew-aware equi-joins that stay balanced when a few keys account for many of the rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesweep.functions.keys import is_hashable
from tablesweep.functions.names import quoted

# Row count above which a key is hot, and the sampling fraction used to estimate that count.
HOT_KEY_ROWS = 10_000
SAMPLE_SHARE = 0.01
# In a many-to-many join, a key is also hot if its output exceeds this multiple of HOT_KEY_ROWS.
_PAIRS_PER_HOT_ROW = 100
# Only the most frequent keys are salted. Any other key accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# With few partitions, several salts per partition are needed for an even distribution.
MIN_SALTS = 64


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table that has few rows per key.

    Equivalent to ``rows.join(lookup, on, how)``. If ``lookup`` is within Spark's broadcast
    threshold, it is broadcast and ``rows`` is read once without a shuffle. If ``rows`` is very
    small, a semi join filters the large lookup table before it is shuffled. If both sides are
    large, hot keys are detected by sampling and salted.

    Sampling affects only partitioning, never the result. If ``rows`` is an aggregate, pass its
    input as ``sample_from`` to avoid computing the aggregate twice.
    """
    keys = _normalize_join_keys(on, how)
    if fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    if fits_broadcast(rows, times=10):
        return rows.join(lookup.join(rows.select(keys), keys, "left_semi"), keys, how)
    return _salted_join(rows, lookup, keys, how, sample_from or rows)


def merge_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join`, but use a sort-merge join regardless of input size.

    Use this when ``lookup`` grows with ``rows``. Both sides are shuffled and sorted, so neither
    needs to fit in memory. Hot keys are salted.
    """
    return _salted_join(
        rows, lookup.hint("merge"), _normalize_join_keys(on, how), how, rows
    )


def _normalize_join_keys(on: str | Sequence[str], how: str) -> list[str]:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the salted rows of the lookup side"
        )
    return [on] if isinstance(on, str) else list(on)


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    sample_from: DataFrame,
) -> DataFrame:
    key_hash = _key_hash(rows, lookup, keys)
    hot_keys = _find_hot_keys(key_hash, sample_from)
    if not hot_keys:
        return rows.join(lookup, keys, how)
    n_salts = F.when(key_hash.isin(list(hot_keys)), _n_salts(rows)).otherwise(1)
    left, right = _add_grid_salts(rows, lookup, n_salts, F.lit(1))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def can_have_hot_key(n_left: int, n_right: int) -> bool:
    """Return whether inputs with these row counts would have a hot key if all rows shared a key."""
    return max(n_left, n_right, n_left * n_right / _PAIRS_PER_HOT_ROW) > HOT_KEY_ROWS


def has_hot_key(rows: DataFrame, *keys: str) -> Column:
    """Return a predicate for rows whose ``keys`` are hot. Samples ``rows`` eagerly."""
    key_hash = F.xxhash64(*keys)
    return key_hash.isin(list(_find_hot_keys(key_hash, rows)))


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Run an inner join, salting each key with many input or output rows over a grid of tasks.

    If ``right`` is expensive to compute, pass a materialized DataFrame with a similar key
    distribution as ``sample_from``.
    """
    key_hash = _key_hash(left, right, [on])
    n_salts = _n_salts(left)
    hot_keys = _find_hot_keys(key_hash, left, sample_from or right)
    if not hot_keys:
        return left.join(right, on)

    def get_grid_shape(n_left: float, n_right: float) -> list[int]:
        """Return the grid height and width that minimize row replication."""
        height = min(max(round(math.sqrt(n_salts * n_left / n_right)), 1), n_salts)
        return [height, math.ceil(n_salts / height)]

    shapes = [get_grid_shape(*counts) for counts in hot_keys.values()]
    grid = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(shapes)
    )[key_hash]
    sides = _add_grid_salts(
        left, right, F.coalesce(grid[0], F.lit(1)), F.coalesce(grid[1], F.lit(1))
    )
    # Repartition explicitly: AQE sizes tasks by input and would coalesce a small input's cells.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (side.repartition(n_partitions, on, "_salt") for side in sides)
    return left.join(right, [on, "_salt"]).drop("_salt")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame, times: int = 1) -> bool:
    """Return whether Spark's size estimate, scaled by ``times``, is within the broadcast limit."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return times * size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _n_salts(rows: DataFrame) -> int:
    return max(MIN_SALTS, get_shuffle_partitions(rows.sparkSession))


def _key_hash(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys, cast to common types so that matching keys hash alike on both sides."""
    key_schema = left.select(keys).union(right.select(keys)).schema
    return F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, key_schema))
    )


def _find_hot_keys(key_hash: Column, *sides: DataFrame) -> dict[int, list[float]]:
    """Map each hot key's hash to its estimated row count in each of ``sides``."""
    samples = [
        side.select(key_hash.alias("key_hash"), F.lit(i).alias("side")).sample(
            SAMPLE_SHARE, 0
        )
        for i, side in enumerate(sides)
    ]
    counts = [
        F.count_if(F.col("side") == i) / SAMPLE_SHARE + 1 for i in range(len(sides))
    ]
    weight = F.greatest(*counts, math.prod(counts) / _PAIRS_PER_HOT_ROW)
    hot_keys = (
        reduce(DataFrame.union, samples)
        .groupBy("key_hash")
        .agg(F.array(counts).alias("counts"), weight.alias("weight"))
        .filter(F.col("weight") > HOT_KEY_ROWS)
        .orderBy(F.desc("weight"))
    )
    return {row.key_hash: row.counts for row in hot_keys.take(MAX_HOT_KEYS)}


def _add_grid_salts(
    left: DataFrame, right: DataFrame, height: Column, width: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides, replicating left records across a grid row and right ones down a column."""
    row_start = F.pmod(_row_hash(left), height) * width
    col_idx = F.pmod(_row_hash(right), width)
    return (
        left.withColumn(
            "_salt", F.explode(F.sequence(row_start, row_start + width - 1))
        ),
        right.withColumn(
            "_salt", F.explode(F.sequence(col_idx, height * width - 1, width))
        ),
    )


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition ID to spread duplicates. Stable on retry, unlike rand()."""
    columns = [
        quoted(field.name) for field in rows.schema if is_hashable(field.dataType)
    ]
    return F.hash(*columns, F.spark_partition_id())
