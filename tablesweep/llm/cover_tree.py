"""A task-local cover tree for assigning integer points to their nearest codebook entries."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablesweep.llm.batches import sizes_to_offsets, concat_ranges, find_run_starts

# Nodes with at most this many points are leaves and hold their points directly.
LEAF_POINTS = 12
# Maximum number of covering balls per node. Each uncovered point becomes its own child.
_BALLS_PER_NODE = 48
# Number of nodes processed per vectorized traversal step.
_NODES_PER_BATCH = 4096
# Widens bounds beyond the rounding error of sqrt, so that tied candidates are never pruned.
_TOLERANCE_FACTOR = 1 + 1e-12


class Assignment(NamedTuple):
    """Subtrees that partition the points, each with the nearest entry shared by all its points."""

    starts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray
    n_distances: int


@dataclass(frozen=True)
class CoverTree:
    """A cover tree in which each subtree is a contiguous slice of ``points``, center first.

    Node i holds ``sizes[i]`` points starting at ``starts[i]``, all within ``radii[i]`` of its
    center. Its children are the ``n_children[i]`` nodes starting at ``first_child[i]``. They cover
    it with balls of half its radius, whose centers are more than that distance apart. The first
    child has the same center as its parent.
    """

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from non-empty ``points`` and return it with each point's original index."""
        order, levels = np.arange(len(points)), []
        starts = np.array([0])
        sizes = np.array([len(points)])
        while len(starts):
            positions = concat_ranges(starts, sizes)
            offsets = sizes_to_offsets(sizes)[:-1]
            members = points.take(order[positions], 0)
            sq_dists = squared_distances(members, members[offsets].repeat(sizes, 0))
            sq_radii = np.maximum.reduceat(sq_dists, offsets)
            internal = np.flatnonzero(
                np.repeat((sizes > LEAF_POINTS) & (sq_radii > 0), sizes)
            )
            positions = positions[internal]
            parents = np.repeat(np.arange(len(starts)), sizes)[internal]
            centers = _assign_ball_centers(
                members.take(internal, 0), parents, sq_radii[parents] // 4
            )
            ball_order = np.argsort(centers, kind="stable")
            order[positions] = order[positions[ball_order]]
            ball_starts = find_run_starts(centers[ball_order])
            n_children = np.bincount(parents[ball_starts], minlength=len(starts))
            levels.append((starts, sizes, np.sqrt(sq_radii), n_children))
            starts = positions[ball_starts]
            sizes = np.diff(ball_starts, append=len(positions))
        starts, sizes, radii, n_children = map(np.concatenate, zip(*levels))
        first_child = 1 + sizes_to_offsets(n_children)[:-1]
        return (
            cls(points.take(order, 0), starts, sizes, radii, first_child, n_children),
            order,
        )

    def assign(self, codebook: np.ndarray) -> Assignment:
        """Assign each point to its nearest ``codebook`` entry, breaking ties by lowest index.

        By the triangle inequality, an entry can be pruned for a whole subtree if its distance to
        the center exceeds the nearest entry's by more than twice the radius. A node with one
        candidate left is resolved. Other nodes pass their remaining candidates to their children.
        """
        root = np.array([0])
        distinct = np.sort(np.unique(codebook, axis=0, return_index=True)[1])
        stack = [(root, self.starts[:1], np.array([len(distinct)]), distinct)]
        resolved, n_distances = [], 0
        while stack:
            nodes, starts, n_candidates, entries = stack.pop()
            # Individual points of a leaf are represented as nodes with id -1.
            sizes = np.where(nodes < 0, 1, self.sizes[nodes])
            radii = np.where(nodes < 0, 0, self.radii[nodes])
            n_distances += len(entries)
            n_candidates, entries = _prune_candidates(
                self.points.take(starts, 0), radii, codebook, n_candidates, entries
            )
            offsets = sizes_to_offsets(n_candidates)[:-1]
            is_resolved = (n_candidates == 1) | (radii == 0)
            resolved.append(
                (starts[is_resolved], sizes[is_resolved], entries[offsets[is_resolved]])
            )
            parents, nodes, starts = self._children(nodes, np.flatnonzero(~is_resolved))
            for batch_start in range(0, len(nodes), _NODES_PER_BATCH):
                batch = slice(batch_start, batch_start + _NODES_PER_BATCH)
                counts = n_candidates[parents[batch]]
                parent_entries = entries[concat_ranges(offsets[parents[batch]], counts)]
                stack.append((nodes[batch], starts[batch], counts, parent_entries))
        return Assignment(*map(np.concatenate, zip(*resolved)), n_distances)

    def nearest_entries(self, codebook: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codebook entry for each row of ``points``."""
        starts, sizes, entries, _ = self.assign(codebook)
        order = np.argsort(starts)
        return entries[order].repeat(sizes[order])

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return one row per entry: the element-wise sum of its points, followed by their count.

        Each subtree's sum is the difference of two prefix sums, regardless of its size.
        """
        starts, sizes, entries, _ = self.assign(codebook)
        prefix_sums = np.pad(self.points.cumsum(0), ((1, 0), (0, 0)))
        subtotals = np.column_stack(
            [prefix_sums[starts + sizes] - prefix_sums[starts], sizes]
        )
        totals = np.zeros((len(codebook), subtotals.shape[1]), np.int64)
        np.add.at(totals, entries, subtotals)
        return totals

    def _children(
        self, nodes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the parent index, node id and start offset of each child of ``nodes[indices]``."""
        is_leaf = self.n_children[nodes[indices]] == 0
        internal = indices[~is_leaf]
        leaves = indices[is_leaf]
        n_children = self.n_children[nodes[internal]]
        n_points = self.sizes[nodes[leaves]]
        child_nodes = concat_ranges(self.first_child[nodes[internal]], n_children)
        point_indices = concat_ranges(self.starts[nodes[leaves]], n_points)
        return (
            np.concatenate([internal.repeat(n_children), leaves.repeat(n_points)]),
            np.concatenate([child_nodes, np.full(len(point_indices), -1)]),
            np.concatenate([self.starts[child_nodes], point_indices]),
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared Euclidean distances between two integer matrices."""
    differences = left - right
    return np.einsum("ij,ij->i", differences, differences)


def _assign_ball_centers(
    members: np.ndarray, parents: np.ndarray, sq_radii: np.ndarray
) -> np.ndarray:
    """Assign each member a ball center, greedily picking each parent's first uncovered point."""
    centers = np.arange(len(members))
    uncovered = centers.copy()
    for _ in range(_BALLS_PER_NODE):
        if not len(uncovered):
            break
        offsets = find_run_starts(parents[uncovered])
        new_centers = uncovered[offsets].repeat(np.diff(offsets, append=len(uncovered)))
        sq_dists = squared_distances(
            members.take(uncovered, 0), members.take(new_centers, 0)
        )
        is_covered = sq_dists <= sq_radii[uncovered]
        centers[uncovered[is_covered]] = new_centers[is_covered]
        uncovered = uncovered[~is_covered]
    return centers


def _prune_candidates(
    centers: np.ndarray,
    radii: np.ndarray,
    codebook: np.ndarray,
    n_candidates: np.ndarray,
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop entries that cannot be nearest to any point in a node; return new counts and entries."""
    offsets = sizes_to_offsets(n_candidates)[:-1]
    sq_dists = squared_distances(
        centers.repeat(n_candidates, 0), codebook.take(entries, 0)
    )
    min_sq_dists = np.minimum.reduceat(sq_dists, offsets)
    bounds = np.where(
        radii > 0, (np.sqrt(min_sq_dists) + 2 * radii) ** 2 * _TOLERANCE_FACTOR, -1
    )
    keep = (sq_dists == min_sq_dists.repeat(n_candidates)) | (
        sq_dists <= bounds.repeat(n_candidates)
    )
    return np.add.reduceat(keep, offsets, dtype=np.int64), entries[keep]
