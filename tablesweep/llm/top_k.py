"""Exact top-k inner product search over vectors bucketed by norm (LEMP; Teflioudi et al., 2015).

An inner product is bounded by the product of the two norms. A query whose k-th best score so far is
``kth_score`` therefore needs a cosine similarity of ``kth_score / (query norm * max bucket norm)``
for a bucket to improve its results. This is its *local threshold*. Above 1, the bucket is skipped.
Near 1, only nearly parallel vectors qualify, so candidates are pruned by checking a few
coordinates. Otherwise they are pruned by norm. The remaining candidates are scored exactly.

Spark partitions the vectors into shards of similar norm and the queries into blocks, and routes
each query only to shards that could improve its results. Each task searches one shard's buckets for
one query block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablesweep.llm.batches import concat_ranges
from tablesweep.llm.corpus import read_table
from tablesweep.sources.scratch import materialize, materialize_with_metric

# Target number of vector components per shard or query block, and of vectors per bucket.
SHARD_COMPONENTS = 2**21
BUCKET_VECTORS = 1024
# Maximum ratio between norms in the same band. Bands are split or combined into shards.
_BAND_RATIO = 1.1
# Local threshold at which coordinate pruning starts to outperform norm pruning, and the number of
# coordinates to check.
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 4
_QUERIES_PER_BATCH = 512
# Relative tolerance applied to every bound, well above any floating-point rounding error.
_TOLERANCE = 1e-6


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own_id: bool = False
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and a numeric array ``embedding``. Ties are broken by
    ascending ``vec_id``, and ``skip_own_id`` excludes vectors with the query's ID. If both arrays
    hold integers, scores are exact ``long`` values that saturate on overflow; otherwise they are
    doubles.

    Rows with a null ID, vector or component, or a non-finite norm, are dropped. Vectors with fewer
    dimensions, including empty ones, are zero-padded. Duplicate vector rows are separate
    candidates, and queries with the same ID share one ranking. The result is empty if either input
    is empty. Other input columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    dtypes = [df.schema["embedding"].dataType.elementType for df in (queries, vectors)]
    numeric_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )
    vectors = materialize(_filter_valid_vectors(vectors, numeric_type))
    queries, n_components = materialize_with_metric(
        _filter_valid_vectors(queries, numeric_type)
        .distinct()
        .withColumn("least", _min_required_norm(vectors, k + 1)),
        F.sum(F.size("embedding") + 1),
    )
    n_blocks = math.ceil((n_components or 1) / SHARD_COMPONENTS)
    shard_id, max_norms = _shard_by_norm(vectors)
    n_candidate_shards = F.size(
        F.filter(F.lit(max_norms), lambda norm: norm >= F.col("least"))
    )
    group_keys = ["block", "shard"]
    routed_queries = queries.select(
        F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int").alias("block"),
        F.explode(
            F.sequence(F.lit(0), F.greatest(n_candidate_shards - 1, F.lit(0)))
        ).alias("shard"),
        "vec_id",
        "embedding",
    )
    replicated_vectors = vectors.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        shard_id.alias("shard"),
        "vec_id",
        "embedding",
    )
    candidates = (
        routed_queries.groupBy(*group_keys)
        .cogroup(replicated_vectors.groupBy(*group_keys))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, skip_own_id),
            f"query_id long, vec_id long, score {numeric_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame, numeric_type: str) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x))
    return rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
        norm.alias("length"),
    ).filter(F.col("vec_id").isNotNull() & (F.col("length") < math.inf))


def _shard_by_norm(vectors: DataFrame) -> tuple[Column, list[float]]:
    """Return a shard ID column for the materialized ``vectors`` and each shard's maximum norm.

    Shards are numbered by descending norm. The range of a double spans only thousands of bands, so
    their sizes are safe to collect to the driver.
    """
    band = F.floor(F.log(_BAND_RATIO, F.col("length") + 1e-300)).cast("int")
    band_stats = (
        vectors.groupBy(band)
        .agg(F.sum(F.size("embedding") + 1), F.max("length"))
        .collect()
    )
    extents, max_norms, total_size = {}, [], 0
    for band_id, size, max_norm in sorted(band_stats, reverse=True):
        extents[band_id] = [float(total_size), float(size)]
        total_size += size
        max_norms += [max_norm] * (
            math.ceil(total_size / SHARD_COMPONENTS) - len(max_norms)
        )
    if not band_stats:
        return F.lit(0), [0.0]
    extent = F.map_from_arrays(F.lit(list(extents)), F.lit(list(extents.values())))[
        band
    ]
    # Hashing the file row index spreads duplicate rows across shards and is stable across retries.
    offset = F.pmod(F.xxhash64("vec_id", "_metadata.row_index"), extent[1].cast("long"))
    return F.floor((extent[0] + offset) / SHARD_COMPONENTS).cast("int"), max_norms


def _min_required_norm(vectors: DataFrame, top_n: int) -> Column:
    """Return a lower bound on the norm a vector needs to enter a query's ``top_n`` results.

    The bound is computed by scoring the query against the vectors with the largest norms.
    """
    top_by_norm = vectors.orderBy(F.desc("length"), "vec_id").limit(
        max(top_n, BUCKET_VECTORS)
    )
    seeds = _embeddings_to_matrix(top_by_norm.toArrow()["embedding"]).astype(float)
    if len(seeds) < top_n:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def min_norm_udf(embeddings: pa.Array) -> pa.Array:
        unit_queries = _normalize_rows(
            _embeddings_to_matrix(embeddings, seeds.shape[1]).astype(float)
        )
        scores = unit_queries[:, : seeds.shape[1]] @ seeds.T
        min_norms = np.partition(scores, -top_n, axis=1)[:, -top_n]
        return pa.array(min_norms - _TOLERANCE * np.linalg.norm(seeds[0]))

    return min_norm_udf("embedding")


def _embeddings_to_matrix(embeddings: pa.Array, min_dims: int = 1) -> np.ndarray:
    sizes = pc.list_value_length(embeddings).to_numpy()
    components = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_dims)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = components
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    exact: np.ndarray
    floats: np.ndarray
    lengths: np.ndarray

    @classmethod
    def longest_first(cls, rows: pa.Table, n_dims: int) -> "_Vectors":
        exact = _embeddings_to_matrix(rows["embedding"], n_dims)
        floats = exact.astype(float, copy=False)
        vectors = cls(
            rows["vec_id"].to_numpy(), exact, floats, np.linalg.norm(floats, axis=1)
        )
        return vectors[np.lexsort((vectors.ids, -vectors.lengths))]

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(
            self.ids[rows], self.exact[rows], self.floats[rows], self.lengths[rows]
        )

    def in_groups(self, size: int) -> list["_Vectors"]:
        return [self[start : start + size] for start in range(0, len(self.ids), size)]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    sizes = [
        pc.list_value_length(table["embedding"]).to_numpy() for table in (block, shard)
    ]
    n_dims = np.concatenate(sizes).max(initial=1)
    queries = _Vectors.longest_first(block, n_dims)
    buckets = _Vectors.longest_first(shard, n_dims).in_groups(BUCKET_VECTORS)
    batches = queries.in_groups(_QUERIES_PER_BATCH) or [queries]
    return pa.concat_tables(
        _search_buckets(batch, buckets, k, skip_own_id) for batch in batches
    )


def _search_buckets(
    queries: _Vectors, buckets: list[_Vectors], k: int, skip_own_id: bool
) -> pa.Table:
    query_rows = vec_ids = np.zeros(0, np.int64)
    scores = np.zeros(0, queries.exact.dtype)
    kth_scores = np.full(len(queries.ids), -np.inf)
    for bucket in buckets:
        rows, columns = _find_candidate_pairs(
            queries, kth_scores, bucket, k, skip_own_id
        )
        query_rows = np.concatenate([query_rows, rows])
        vec_ids = np.concatenate([vec_ids, bucket.ids[columns]])
        scores = np.concatenate(
            [scores, _exact_dot_products(queries, rows, bucket, columns)]
        )
        order = np.lexsort((vec_ids, -scores, query_rows))
        ranks = concat_ranges(0, np.bincount(query_rows))
        kth_indices = order[ranks == k - 1]
        kth_scores[query_rows[kth_indices]] = scores[kth_indices]
        query_rows, vec_ids, scores = (
            values[order[ranks < k]] for values in (query_rows, vec_ids, scores)
        )
    return pa.table(
        {"query_id": queries.ids[query_rows], "vec_id": vec_ids, "score": scores}
    )


def _find_candidate_pairs(
    queries: _Vectors,
    kth_scores: np.ndarray,
    bucket: _Vectors,
    k: int,
    skip_own_id: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and ``bucket`` indices of the pairs that could be in a query's top ``k``."""
    upper_bounds = np.maximum(queries.lengths * bucket.lengths[0], 1e-150)
    min_cosines = kth_scores / upper_bounds - _TOLERANCE
    norm_pruning_rows = np.flatnonzero(min_cosines < _COORDINATE_COSINE)
    coord_pruning_rows = np.flatnonzero(
        (min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1)
    )
    estimates = np.full((len(kth_scores), len(bucket.ids)), -np.inf)
    if len(norm_pruning_rows):
        n_candidates = np.count_nonzero(
            bucket.lengths >= min_cosines[norm_pruning_rows].min() * bucket.lengths[0]
        )
        estimates[norm_pruning_rows, :n_candidates] = (
            queries.floats[norm_pruning_rows] @ bucket.floats[:n_candidates].T
        )
    if len(coord_pruning_rows):
        mask = _angular_candidate_mask(
            queries.floats[coord_pruning_rows],
            bucket.floats,
            min_cosines[coord_pruning_rows],
        )
        for row, columns in zip(coord_pruning_rows, mask):
            estimates[row, columns] = bucket.floats[columns] @ queries.floats[row]
    if skip_own_id:
        estimates[queries.ids[:, None] == bucket.ids] = -np.inf
    thresholds = kth_scores.copy()
    has_fewer_than_k = np.isinf(kth_scores)
    if len(bucket.ids) > k:
        thresholds[has_fewer_than_k] = np.partition(
            estimates[has_fewer_than_k], -k, axis=1
        )[:, -k]
    return np.nonzero(estimates > (thresholds - _TOLERANCE * upper_bounds)[:, None])


def _angular_candidate_mask(
    queries: np.ndarray, vectors: np.ndarray, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``vectors`` that could meet each query's cosine threshold.

    Only the query's largest-magnitude coordinates are checked. By the triangle inequality, the
    angles that two vectors make with an axis differ by at most the angle between the vectors.
    """
    query_angles, vector_angles = (
        np.arccos(_normalize_rows(matrix).clip(-1, 1)) for matrix in (queries, vectors)
    )
    max_angles = np.arccos(min_cosines)[:, None] + _TOLERANCE
    mask = np.ones((len(queries), len(vectors)), bool)
    for axes in np.argsort(-np.abs(queries), axis=1).T[:_FOCUS_COORDINATES]:
        mask &= (
            np.abs(
                vector_angles.T[axes]
                - query_angles[np.arange(len(query_angles)), axes, None]
            )
            <= max_angles
        )
    return mask


def _exact_dot_products(
    queries: _Vectors, rows: np.ndarray, bucket: _Vectors, columns: np.ndarray
) -> np.ndarray:
    """Compute exact dot products for the given pairs, in batches to limit memory use."""
    scores = np.zeros(len(rows), queries.exact.dtype)
    step = max(1, SHARD_COMPONENTS // 4 // queries.exact.shape[1])
    for start in range(0, len(rows), step):
        left = queries[rows[start : start + step]]
        right = bucket[columns[start : start + step]]
        products = (left.exact * right.exact).sum(1)
        if scores.dtype.kind == "i":
            estimates = np.einsum("ij,ij->i", left.floats, right.floats)
            saturated = np.sign(estimates).astype(np.int64) * (2**63 - 1)
            products = np.where(
                np.abs(estimates - products) > 2.0**63, saturated, products
            )
        scores[start : start + step] = products
    return scores


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))

    return F.transform(embedding, quantize_component)


def run_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each ``vec_id`` divisible by 20.

    Embeddings are first quantized to steps of 1/64.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return top_k_inner_products(queries, vectors, k=20, skip_own_id=True)
