"""A random-projection forest over unit vectors that fit in a single task's memory."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from dockledger.llm.batches import ranges


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored in heap order: the children of node ``n`` are ``2n, 2n+1``.

    ``planes[tree, node]`` is a unit normal followed by the negated threshold. ``orders[tree]``
    holds the point indices in leaf order, divided evenly among the leaves.
    """

    planes: np.ndarray
    orders: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, leaf_size: int, random: np.random.Generator
    ) -> "Forest":
        """Build a forest using median splits along the line through two random points per node."""
        num_points, dim = points.shape
        num_leaves = 1 << ((num_points - 1) // leaf_size).bit_length()
        planes = np.zeros((trees, num_leaves, dim + 1), np.float32)
        orders = np.tile(np.arange(num_points, dtype=np.int32), (trees, 1))
        for tree, order in enumerate(orders):
            for num_nodes in 1 << np.arange(num_leaves.bit_length() - 1):
                offsets = np.arange(2 * num_nodes + 1) * num_points // (2 * num_nodes)
                starts = offsets[:-1:2]
                mids = offsets[1::2]
                sizes = np.diff(offsets[::2])
                pivot_a = random.integers(sizes)
                pivot_b = (pivot_a + random.integers(1, np.maximum(sizes, 2))) % sizes
                normals = (
                    points[order[starts + pivot_a]] - points[order[starts + pivot_b]]
                )
                normals /= np.maximum(
                    np.linalg.norm(normals, axis=1, keepdims=True), 1e-30
                )

                node_indices = np.repeat(np.arange(num_nodes), sizes)
                proj = np.einsum("ij,ij->i", points[order], normals[node_indices])
                # Projections lie in [-1, 1], so this sorts by node and then by projection.
                sort_indices = np.argsort(4.0 * node_indices + proj)
                order[:], proj = order[sort_indices], proj[sort_indices]
                planes[tree, num_nodes : 2 * num_nodes, :-1] = normals
                planes[tree, num_nodes : 2 * num_nodes, -1] = (
                    -(proj[mids - 1] + proj[mids]) / 2
                )
        return cls(planes, orders)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all forest-wide leaf ids in best-first order, using one shared priority queue.

        A node's priority is the sum of squared distances to the hyperplanes separating it from the
        query. The nearer child inherits its parent's priority, so it is visited without queueing.
        """
        num_trees, num_leaves, _ = self.planes.shape
        point = np.append(query, 1).astype(np.float32)
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            priority, tree, node = heapq.heappop(queue)
            planes = self.planes[tree]
            while node < num_leaves:
                margin = float(planes[node].dot(point))
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (priority + margin * margin, tree, node ^ 1))
            yield tree * num_leaves + node - num_leaves

    def members(self, leaf_ids: np.ndarray) -> np.ndarray:
        """Return the distinct point indices in the given leaves, in ascending order."""
        size = self.orders.shape[1]
        num_leaves = self.planes.shape[1]
        starts = leaf_ids * size // num_leaves
        ends = (leaf_ids + 1) * size // num_leaves
        is_member = np.zeros(size, bool)
        is_member[self.orders.ravel()[ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_member)

    def visits_to_find(self, query: np.ndarray, targets: np.ndarray) -> list[int]:
        """Return the number of leaf visits needed to find each target point, in discovery order."""
        size = self.orders.shape[1]
        num_leaves = self.planes.shape[1]
        remaining = set(targets.tolist())
        visit_counts = []
        for num_visited, leaf in enumerate(self.nearest_leaves(query), 1):
            if not remaining:
                break
            members = self.orders.ravel()[
                leaf * size // num_leaves : (leaf + 1) * size // num_leaves
            ]
            found = remaining.intersection(members.tolist())
            remaining -= found
            visit_counts += [num_visited] * len(found)
        return visit_counts
