"""Array-backed random-projection trees. Node 1 is the root of each tree, and node n has children 2n and 2n + 1."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of equal depth. Leaves are numbered tree by tree, so a subtree's leaves are contiguous."""

    normals: np.ndarray
    cuts: np.ndarray
    sample_counts: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int) -> "Forest":
        """Build a forest by splitting each node at the median projection onto the line between two random points."""
        rng = np.random.default_rng(0)
        normals = np.zeros((trees, 1 << depth, sample.shape[1]))
        thresholds = np.zeros((trees, 1 << depth))
        counts = []
        for tree in range(trees):
            node_points = {1: sample}
            for node in range(1, 1 << depth):
                points = node_points.pop(node)
                normals[tree, node], thresholds[tree, node] = _choose_split_plane(
                    points, rng
                )
                is_right = points @ normals[tree, node] > thresholds[tree, node]
                node_points[2 * node], node_points[2 * node + 1] = (
                    points[~is_right],
                    points[is_right],
                )
            counts += map(len, node_points.values())
        return cls(normals, thresholds, np.array(counts))

    @property
    def leaves_per_tree(self) -> int:
        return self.cuts.shape[1]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point in each tree."""
        leaf_ids = np.empty((len(points), len(self.cuts)), np.int32)
        for tree, (normals, thresholds) in enumerate(zip(self.normals, self.cuts)):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", points, normals[nodes]) > thresholds[nodes]
                )
            leaf_ids[:, tree] = nodes + (tree - 1) * self.leaves_per_tree
        return leaf_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf of every tree in best-first order.

        A single priority queue holds the unexplored branches of all trees. A branch's cost is the sum of squared
        distances from the query to the split planes it would have to cross to reach that branch.
        """
        num_leaves = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.cuts))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            normals = self.normals[tree]
            thresholds = self.cuts[tree]
            while node < num_leaves:
                margin = float(normals[node].dot(query) - thresholds[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * num_leaves

    def probe(self, query: np.ndarray, num_probes: int, min_rows: int) -> list[int]:
        """Return the best `num_probes` leaves, adding more until those of one tree hold `min_rows` sample rows."""
        probed_leaves = []
        rows_per_tree = [0] * len(self.cuts)
        for leaf in self.search(query):
            probed_leaves.append(leaf)
            rows_per_tree[leaf // self.leaves_per_tree] += self.sample_counts[leaf]
            if len(probed_leaves) >= num_probes and max(rows_per_tree) >= min_rows:
                break
        return probed_leaves

    def probes_needed(self, query: np.ndarray, targets: np.ndarray) -> list[int]:
        """Return the number of probes needed to find each of the `targets`, in ascending order."""
        pending, probe_counts = [
            set(leaves) for leaves in self.leaves(targets).tolist()
        ], []
        for num_probes, leaf in enumerate(self.search(query), 1):
            pending = [leaves for leaves in pending if leaf not in leaves]
            probe_counts += [num_probes] * (
                len(targets) - len(pending) - len(probe_counts)
            )
            if not pending:
                break
        return probe_counts


def _choose_split_plane(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Return the unit normal and threshold of a median split, or an infinite threshold if there are no points.

    Jitter gives a direction when the two sampled points are equal, and an epsilon keeps duplicates off the plane.
    """
    normal = 1e-6 * rng.standard_normal(points.shape[1])
    if not len(points):
        return normal, math.inf
    first, second = points[rng.integers(len(points), size=2)]
    normal += first - second
    normal /= np.linalg.norm(normal)
    return normal, np.median(points @ normal) + 1e-12
