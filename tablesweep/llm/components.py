"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesweep.operators.joins import lookup_join
from tablesweep.sources.scratch import materialize, materialize_with_metric

# Number of edges a task buffers before contracting them.
MAX_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` (``a``, ``b``) are undirected, and self-loops are ignored. Each partition is first
    contracted into stars, which the large-star and small-star steps then merge across partitions.
    No step increases the edge count, and a chain of n nodes takes about log n iterations. To avoid
    skew, the neighbors of high-degree nodes only go through aggregations and salted joins.
    """
    a = F.col("a")
    b = F.col("b")
    min_node = F.col("least")
    valid_edges, n_edges = materialize_with_metric(
        edges.select(a, b).filter(a != b), F.count("*")
    )
    n_tasks = max(1, math.ceil(n_edges / MAX_EDGES_PER_TASK))
    stars = materialize(
        valid_edges.coalesce(n_tasks).mapInArrow(
            _contract_partition, valid_edges.schema
        )
    )
    if n_tasks == 1:
        return stars.toDF("node", "root")
    directed_edges = materialize(stars.filter(a != b).distinct())
    while True:
        symmetric_edges = directed_edges.union(directed_edges.select(b, a))
        # The graph has converged to stars once every node with a smaller neighbor has degree 1.
        nodes, n_unconverged = materialize_with_metric(
            symmetric_edges.groupBy(a.alias("node")).agg(
                F.min(F.least(a, b)).alias("least"), F.count("*").alias("degree")
            ),
            F.count_if((min_node < F.col("node")) & (F.col("degree") > 1)),
        )
        if not n_unconverged:
            return nodes.select("node", min_node.alias("root"))
        large_star = lookup_join(
            directed_edges, nodes.select(F.col("node").alias("b"), min_node), "b"
        )
        large_star = large_star.select(a, min_node.alias("b")).distinct()
        min_neighbors = large_star.groupBy(a).agg(F.min(b).alias("least"))
        directed_edges = materialize(
            lookup_join(large_star, min_neighbors, "a", sample_from=directed_edges)
            .select(
                F.when(b == min_node, a).otherwise(b).alias("a"), min_node.alias("b")
            )
            .distinct()
        )


def find_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    has_neighbor = adjacency.sum(1) > adjacency.diagonal()
    roots = np.where(has_neighbor, -1, np.arange(len(adjacency)))
    for source in np.flatnonzero(has_neighbor):
        frontier = [source] if roots[source] < 0 else []
        while len(frontier):
            roots[frontier] = source
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    return roots.tolist()


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along new edges and return each node's smallest root."""
    roots, left, right = roots.copy(), roots[left], roots[right]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_TASK:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each node ``a`` to the smallest node ``b`` in its component."""
    endpoints = pa.concat_arrays([batch[column] for column in "ab" for batch in edges])
    nodes = endpoints.unique().sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    roots = merge_components(np.arange(len(nodes)), left, right)
    return pa.record_batch({"a": nodes, "b": nodes.take(roots)})
