"""Generate candidate edges between similar sets with the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen (2018). Sets are bucketed by a sampled shingle, which
similar sets are likely to share. Three rules then apply to buckets of any size:

- Small buckets are compared by brute force, using sketches.
- A split has *stalled* if a bucket retains most of its parent's members. Its sets share most of
  their shingles, so further splits would only duplicate them. They are all connected instead.
- All other buckets are split again into several branches, each on a new sample.

Buckets too large for one task are processed across the cluster, and the rest within a task.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesweep.llm.batches import (
    rows_to_batch,
    mix_hashes,
    find_run_starts,
    iter_sorted_groups,
)
from tablesweep.llm.components import find_component_roots
from tablesweep.operators.joins import lookup_join, get_shuffle_partitions
from tablesweep.sources.scratch import materialize, materialize_with_metric

# Number of sampled shingles per sketch, stored as two bytes each.
SKETCH_SAMPLES = 128
SKETCH_TYPE = np.dtype("<u2")
# Maximum bucket sizes for brute-force comparison and for splitting within a single task.
SMALL_BUCKET_SIZE = 128
TASK_BUCKET_SIZE = 1_000
_ROWS_PER_BATCH = 50_000
# Sentinel parent size for root buckets.
_UNBOUNDED_SIZE = 2**62

_MEMBER_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "node": pa.binary(),
        "sketch": pa.binary(),
        "parent_size": pa.int64(),
    }
)
_EDGE_SCHEMA = pa.schema({"a": pa.binary(), "b": pa.binary()})


def find_candidate_edges(nodes: DataFrame, branches: int, reach: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting similar nodes, possibly with false positives.

    ``nodes`` should be materialized. Each ``node`` has a ``sketch`` and the root bucket of each of
    its ``paths``, which are processed in parallel. Buckets are split on ``branches`` samples.
    Sketches are similar if their Hamming distance is at most ``reach`` samples. A bucket yields at
    most one edge per member.
    """
    is_stalled = _is_split_stalled(F.col("size"), F.col("parent_size"))
    is_oversized = ~is_stalled & (F.col("size") > TASK_BUCKET_SIZE)
    root_parent_size = F.lit(_UNBOUNDED_SIZE).alias("parent_size")
    root_members = nodes.select(
        F.explode("paths").alias("bucket"), "node", root_parent_size
    )
    members = _drop_singleton_buckets(root_members).join(
        nodes.select("node", "sketch"), "node"
    )
    levels = []
    while True:
        members, n_oversized = materialize_with_metric(
            members, F.count_if(is_oversized)
        )
        levels.append(members.filter(~is_oversized))
        if not n_oversized:
            break
        split_args = partial(_split_members, branches), from_arrow_schema(
            _MEMBER_SCHEMA
        )
        members = _drop_singleton_buckets(
            members.filter(is_oversized).mapInArrow(*split_args)
        )

    members = reduce(DataFrame.unionByName, levels)
    edges = (
        members.filter(~is_stalled)
        .select("bucket", "node", "sketch")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(
            partial(_search_buckets, branches, reach), from_arrow_schema(_EDGE_SCHEMA)
        )
    )
    # Connect the members of a stalled bucket by using the bucket id as a hub node.
    return edges.union(
        members.filter(is_stalled).select("node", F.unhex(F.hex("bucket")))
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add the bucket ``size`` to the remaining rows."""
    members = materialize(members)
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    return lookup_join(members, materialize(sizes.filter(F.col("size") > 1)), "bucket")


def _is_split_stalled(size: Column | int, parent_size: Column | int) -> Column | bool:
    return (size > SMALL_BUCKET_SIZE) & (2 * size > parent_size)


def _assign_child_buckets(
    buckets: np.ndarray, sketches: np.ndarray, branch: int
) -> np.ndarray:
    """Return each member's child bucket id after splitting on the sample for ``branch``."""
    path_hashes = mix_hashes(mix_hashes(buckets.view(np.uint64)) + np.uint64(branch))
    samples = sketches[
        np.arange(len(path_hashes)), path_hashes % np.uint64(SKETCH_SAMPLES)
    ]
    return mix_hashes(path_hashes + samples).view(np.int64)


def _sketches_to_matrix(sketches: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), SKETCH_TYPE).reshape(-1, SKETCH_SAMPLES)


def _split_members(
    branches: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        sketches = _sketches_to_matrix(batch["sketch"].to_pylist())
        for branch in range(branches):
            child_buckets = _assign_child_buckets(buckets, sketches, branch)
            passthrough_cols = batch.select(["node", "sketch", "size"]).columns
            yield pa.record_batch(
                [child_buckets, *passthrough_cols], schema=_MEMBER_SCHEMA
            )


def _search_buckets(
    branches: int, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = set()
    for bucket, rows in iter_sorted_groups(batches):
        _, nodes, sketches = zip(*rows)
        index_pairs = _search_bucket(
            bucket, _sketches_to_matrix(sketches), branches, reach
        )
        edges.update((nodes[a], nodes[b]) for a, b in index_pairs if a != b)
        if len(edges) > _ROWS_PER_BATCH:
            yield rows_to_batch(list(edges), _EDGE_SCHEMA)
            edges = set()
    yield rows_to_batch(list(edges), _EDGE_SCHEMA)


def _search_bucket(
    bucket: int, sketches: np.ndarray, branches: int, reach: int
) -> Iterator[tuple[int, int]]:
    """Split a bucket recursively and yield candidate edges as pairs of row indices."""
    stack = [(bucket, np.arange(len(sketches)), _UNBOUNDED_SIZE)]
    while stack:
        bucket, rows, parent_size = stack.pop()
        row_sketches = sketches[rows]
        if len(rows) <= SMALL_BUCKET_SIZE:
            distances = (
                (row_sketches[:, None] != row_sketches)
                .view(np.uint8)
                .sum(-1, dtype=np.uint8)
            )
            yield from zip(rows, rows[find_component_roots(distances <= reach)])
        elif _is_split_stalled(len(rows), parent_size):
            yield from ((row, rows[0]) for row in rows)
        else:
            for branch in range(branches):
                child_buckets = _assign_child_buckets(
                    np.full(len(rows), bucket), row_sketches, branch
                )
                order = np.argsort(child_buckets, kind="stable")
                offsets = np.append(find_run_starts(child_buckets[order]), len(rows))
                for child in np.flatnonzero(np.diff(offsets) > 1):
                    members = order[offsets[child] : offsets[child + 1]]
                    stack.append((child_buckets[members[0]], rows[members], len(rows)))
