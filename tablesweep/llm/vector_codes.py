"""Compress vectors to one byte per subvector with product quantization, trained on all rows.

Vectors are scaled to integers, so that sums are exact and results do not depend on partitioning.
Each task builds cover trees over its partition's subvectors once and materializes them. Each
iteration of Lloyd's algorithm (k-means) traverses those trees and shuffles only one codebook-sized
set of partial sums per task. The vectors themselves are never shuffled.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesweep.llm.batches import rows_to_batch, concat_ranges
from tablesweep.llm.corpus import read_table
from tablesweep.llm.cover_tree import CoverTree, squared_distances
from tablesweep.operators.joins import lookup_join
from tablesweep.sources.scratch import materialize

# Number of vector components per set of trees. Larger partitions are split into several sets.
BLOCK_COMPONENTS = 2**21

_TREES_SCHEMA = pa.schema(
    {"part": pa.int32()}
    | {field.name: pa.list_(pa.int64()) for field in fields(CoverTree)}
    | {"radii": pa.list_(pa.float64())}
)
_TOTALS_SCHEMA = pa.schema({"cell": pa.int64(), "total": pa.int64()})


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization settings: ``n_parts`` subspaces with ``n_entries`` centroids each.

    Each component x is quantized to ``floor(scale * x)``.
    """

    n_parts: int = 16
    n_entries: int = 64
    n_iterations: int = 2
    scale: float = 256

    def __post_init__(self) -> None:
        if self.n_parts < 1 or not 1 <= self.n_entries <= 256 or self.scale <= 0:
            raise ValueError("need n_parts >= 1, 1 <= n_entries <= 256 and scale > 0")


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids for vectors multiplied by ``scale``.

    ``entries`` is indexed by subspace, centroid and dimension.
    """

    entries: np.ndarray
    scale: float

    @property
    def sha256(self) -> str:
        """A version fingerprint: the digest of all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector in the original scale from a binary ``code``, preserving nulls."""
        centroids = F.from_json(
            F.lit(str(self.entries.tolist())), "array<array<array<double>>>"
        )
        indexes = F.split(F.decode(code, "ISO-8859-1"), "")
        subvectors = F.transform(
            indexes, lambda index, subspace: centroids[subspace][F.ascii(index)]
        )
        return F.transform(
            F.flatten(subvectors), lambda component: (component + 0.5) / self.scale
        )


def fit_codebooks(
    vectors: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> Codebooks:
    """Run Lloyd's algorithm on each subspace of all ``vectors`` (``vec_id``, ``embedding``).

    Centroids are initialized from the vectors with the smallest ids, with null ids last and ties
    broken by embedding. Fewer rows than ``n_entries`` give fewer centroids. Each iteration updates
    a centroid to the floored mean of its assigned subvectors; empty clusters keep their centroid.

    Vectors that are null or contain a null or non-finite component are skipped. Rows are not
    deduplicated. Vectors are zero-padded to a common length divisible by ``n_parts``. Components so
    large that a squared distance could overflow 63 bits raise an error.
    """
    valid_vectors = vectors.filter(_is_valid_embedding()).select(
        "vec_id", _embedding_as_doubles().alias("embedding")
    )
    max_dim = valid_vectors.agg(F.max(F.size("embedding"))).first()[0]
    shape = settings.n_parts, math.ceil(max(max_dim or 0, 1) / settings.n_parts)
    seeds = valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").take(
        settings.n_entries
    )
    seed_embeddings = pa.array(
        [seed.embedding for seed in seeds], pa.list_(pa.float64())
    )
    centroids = _quantize_subvectors(seed_embeddings, shape, settings.scale)
    if not (seeds and settings.n_iterations):
        return Codebooks(centroids, settings.scale)

    build_trees = partial(_build_trees, shape, settings.scale)
    trees = materialize(
        valid_vectors.select("embedding").mapInArrow(
            build_trees, from_arrow_schema(_TREES_SCHEMA)
        )
    )
    for _ in range(settings.n_iterations):
        aggregated = (
            trees.mapInArrow(
                partial(_sum_by_centroid, centroids), from_arrow_schema(_TOTALS_SCHEMA)
            )
            .groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
        )
        totals = (
            aggregated.sort_by("cell")["total"]
            .to_numpy()
            .reshape(*centroids.shape[:2], -1)
        )
        sums, counts = totals[..., :-1], totals[..., -1:]
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
    return Codebooks(centroids, settings.scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the valid rows of ``vectors`` with their ``code`` and integer squared ``error``.

    The code has one byte per subvector: the index of the nearest centroid, the lowest on a tie.
    Rows are filtered and padded as in :func:`fit_codebooks`, and equal vectors get equal codes.
    Existing ``code`` and ``error`` columns are overwritten and all others are preserved. Empty
    input gives empty output.
    """

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode(embeddings: pa.Array) -> pa.Array:
        return _encode(embeddings, codebooks)

    # Mark the UDF nondeterministic so that Spark does not evaluate it once per struct field.
    encoded = encode.asNondeterministic()(_embedding_as_doubles())
    valid_vectors = vectors.filter(_is_valid_embedding()).drop("code", "error")
    return valid_vectors.select(
        F.struct("*").alias("row"), encoded.alias("new")
    ).select("row.*", "new.*")


def _embedding_as_doubles() -> Column:
    return F.col("embedding").cast("array<double>")


def _is_valid_embedding() -> Column:
    return F.forall(
        _embedding_as_doubles(), lambda x: x.isNotNull() & (F.abs(x) < math.inf)
    )


def _quantize_subvectors(
    embeddings: pa.Array, shape: tuple[int, int], scale: float
) -> np.ndarray:
    """Return scaled and floored components, indexed by subspace, vector and dimension."""
    padded_dim = math.prod(shape)
    sizes = embeddings.value_lengths().to_numpy()
    values = np.floor(embeddings.flatten().to_numpy() * scale)
    if sizes.max(initial=0) > padded_dim:
        raise ValueError(
            f"a vector has more than the codebooks' {padded_dim} components"
        )
    if np.abs(values).max(initial=0) >= math.sqrt(2**61 / padded_dim):
        raise ValueError(
            "a component is too large for exact distances; lower the scale"
        )
    padded = np.zeros(len(sizes) * padded_dim, np.int64)
    padded[concat_ranges(np.arange(len(sizes)) * padded_dim, sizes)] = values
    return np.ascontiguousarray(padded.reshape(-1, *shape).swapaxes(0, 1))


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Array]:
    """Yield the first column of ``batches`` in chunks of ``n_rows``; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch.column(0))
        while sum(map(len, buffer)) >= n_rows:
            combined = pa.concat_arrays(buffer)
            yield combined[:n_rows]
            buffer = [combined[n_rows:]]
    if any(map(len, buffer)):
        yield pa.concat_arrays(buffer)


def _build_trees(
    shape: tuple[int, int], scale: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch(batches, math.ceil(BLOCK_COMPONENTS / math.prod(shape))):
        for subspace, points in enumerate(_quantize_subvectors(block, shape, scale)):
            tree, _ = CoverTree.build(points)
            yield rows_to_batch(
                [
                    (
                        subspace,
                        *(getattr(tree, n).ravel() for n in _TREES_SCHEMA.names[1:]),
                    )
                ],
                _TREES_SCHEMA,
            )


def _sum_by_centroid(
    entries: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_subspaces, n_centroids, subspace_dim = entries.shape
    totals = np.zeros((n_subspaces, n_centroids, subspace_dim + 1), np.int64)
    for batch in batches:
        for subspace, *tree_fields in zip(
            batch["part"].to_pylist(), *batch.columns[1:]
        ):
            points, *node_arrays = (array.values.to_numpy() for array in tree_fields)
            totals[subspace] += CoverTree(
                points.reshape(-1, subspace_dim), *node_arrays
            ).totals(entries[subspace])
    yield pa.record_batch(
        [np.arange(totals.size), totals.ravel()], schema=_TOTALS_SCHEMA
    )


def _encode(embeddings: pa.Array, codebooks: Codebooks) -> pa.StructArray:
    n_subspaces, _, subspace_dim = codebooks.entries.shape
    codes = np.zeros((len(embeddings), n_subspaces), np.uint8)
    errors = np.zeros(len(embeddings), np.int64)
    n_rows = math.ceil(BLOCK_COMPONENTS / (n_subspaces * subspace_dim))
    for start in range(0, len(embeddings), n_rows):
        block = embeddings[start : start + n_rows]
        subvectors = _quantize_subvectors(
            block, (n_subspaces, subspace_dim), codebooks.scale
        )
        for subspace, (points, codebook) in enumerate(
            zip(subvectors, codebooks.entries)
        ):
            tree, row_indices = CoverTree.build(points)
            nearest = codes[start + row_indices, subspace] = tree.nearest_entries(
                codebook
            )
            errors[start + row_indices] += squared_distances(
                tree.points, codebook[nearest]
            )
    packed = pa.array(list(map(bytes, codes)), pa.binary())
    return pa.StructArray.from_arrays([packed, pa.array(errors)], ["code", "error"])


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its quantization error and its label's total error."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in an array to make the join key null-safe.
    label_key = F.array("label").alias("label")
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", label_key)
    )
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup_join(encoded, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )
