"""A vantage-point tree (Yianilos, 1993) for exact Hamming searches among 64-bit fingerprints.

Each node splits its points into those inside and outside a radius around its vantage point. By the
triangle inequality, a query with a margin of g to the opposite side is at least g bits from every
point on that side.

Over all 64 bits nearly every distance is close to 32, so these bounds would prune little. Instead,
each level measures distance on a single byte, cycling through the bytes. Lower bounds from different
bytes are additive, and a branch is pruned once their sum exceeds the search distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

_QUERIES_PER_BATCH = 1024


class _Level(NamedTuple):
    """One tree level: each node's vantage point, radius, and inner and outer child (-1 if absent)."""

    shift: int
    vantage: np.ndarray
    radius: np.ndarray
    children: np.ndarray


class VantageTree:
    """A tree over one or more distinct unsigned points, with at most `leaf_size` points per leaf.

    With `keep_empty`, empty branches are kept as leaves, so every possible query maps to a home
    leaf. This is required to partition points that the tree was not built on.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int = 32, keep_empty: bool = False
    ) -> None:
        points = np.random.default_rng(0).permutation(np.sort(points))
        node = np.zeros(len(points), np.int64)
        sizes = np.array([len(points)])
        self._levels: list[_Level] = []
        # The leaf ID of each node at each depth, or -1 for internal nodes.
        self._leaf_numbers: list[np.ndarray] = []
        members, leaf_sizes = [], []
        while True:
            is_leaf = sizes <= leaf_size
            leaf_ids = np.cumsum(is_leaf) - 1 + sum(map(len, leaf_sizes))
            self._leaf_numbers.append(np.where(is_leaf, leaf_ids, -1))
            in_leaf = is_leaf[node]
            members.append(points[in_leaf][np.argsort(node[in_leaf], kind="stable")])
            leaf_sizes.append(sizes[is_leaf])
            if in_leaf.all():
                break
            points, node = points[~in_leaf], node[~in_leaf]
            level, node = _split_nodes(
                points, node, len(sizes), 8 * (len(self._levels) % 8), keep_empty
            )
            self._levels.append(level)
            sizes = np.bincount(node, minlength=level.children.max() + 1)
        self._members = np.concatenate(members)
        self._offsets = lengths_to_offsets(np.hstack(leaf_sizes))
        self.leaves = len(self._offsets) - 1

    def route(
        self, queries: np.ndarray, max_distance: int, one_way: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query, candidate leaf, whether it is the query's home leaf).

        With `one_way`, when two nearby queries are in different leaves, only one is routed to the
        other's leaf.
        """
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            query = queries[start : start + _QUERIES_PER_BATCH]
            # Each byte of `bounds` holds the lower bound on that byte's distance, encoded in unary.
            node = np.zeros(len(query), np.int64)
            bounds = np.zeros(len(query), np.uint64)
            candidates = []
            for depth, leaf_ids in enumerate(self._leaf_numbers):
                leaf = leaf_ids[node]
                in_leaf = leaf >= 0
                candidates.append((query[in_leaf], leaf[in_leaf], bounds[in_leaf] == 0))
                if in_leaf.all():
                    break
                query, node, bounds = _descend(
                    self._levels[depth],
                    query[~in_leaf],
                    node[~in_leaf],
                    bounds[~in_leaf],
                    max_distance,
                    one_way,
                )
            yield tuple(map(np.concatenate, zip(*candidates)))

    def near(self, queries: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
        """Yield batches of all (query, point) pairs that differ in at most `max_distance` bits."""
        for query, leaf, _ in self.route(queries, max_distance):
            yield self._compare(query, leaf, max_distance)

    def near_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield batches of all unique pairs of indexed points within `max_distance` bits."""
        for query, leaf, is_home in self.route(
            self._members, max_distance, one_way=True
        ):
            yield self._compare(query[~is_home], leaf[~is_home], max_distance)
            pairs = self._compare(query[is_home], leaf[is_home], max_distance)
            yield pairs[pairs[:, 0] < pairs[:, 1]]

    def _compare(
        self, query: np.ndarray, leaf: np.ndarray, max_distance: int
    ) -> np.ndarray:
        starts = self._offsets[leaf]
        sizes = self._offsets[leaf + 1] - starts
        query = np.repeat(query, sizes)
        member = self._members[concat_ranges(starts, sizes)]
        is_match = np.bitwise_count(query ^ member) <= max_distance
        return np.column_stack([query[is_match], member[is_match]])


def _byte_distance(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    return np.bitwise_count(((left ^ right) >> shift) & 0xFF).astype(np.int64)


def _split_nodes(
    points: np.ndarray, node: np.ndarray, num_nodes: int, shift: int, keep_empty: bool
) -> tuple[_Level, np.ndarray]:
    """Split each node around one of its points, using the radius that best balances the sides."""
    vantage = np.zeros(num_nodes, np.uint64)
    vantage[node] = points
    distances = _byte_distance(points, vantage[node], shift)
    cum_counts = (
        np.bincount(9 * node + distances, minlength=9 * num_nodes)
        .reshape(num_nodes, 9)
        .cumsum(axis=1)
    )
    radius = np.abs(2 * cum_counts - cum_counts[:, -1:]).argmin(axis=1)
    side = 2 * node + (distances > radius[node])
    is_used = np.bincount(side, minlength=2 * num_nodes) > 0
    if keep_empty:
        is_used = np.repeat(cum_counts[:, -1] > 0, 2)
    children = np.where(is_used, np.cumsum(is_used) - 1, -1)
    return _Level(shift, vantage, radius, children), children[side]


def _descend(
    level: _Level,
    query: np.ndarray,
    node: np.ndarray,
    bounds: np.ndarray,
    max_distance: int,
    one_way: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Route each query to the child that contains it, and to the sibling unless it is pruned."""
    signed_distance = (
        _byte_distance(query, level.vantage[node], level.shift) - level.radius[node]
    )
    is_outside = signed_distance > 0
    margin = np.where(is_outside, signed_distance, 1 - signed_distance)
    sibling_bounds = bounds | (((1 << margin) - 1).astype(np.uint64) << level.shift)
    visit_sibling = np.bitwise_count(sibling_bounds) <= max_distance
    if one_way:
        visit_sibling &= ~is_outside | (bounds > 0)
    side = 2 * node + is_outside
    child = level.children[np.concatenate([side, side[visit_sibling] ^ 1])]
    query = np.append(query, query[visit_sibling])
    bounds = np.append(bounds, sibling_bounds[visit_sibling])
    exists = child >= 0
    return query[exists], child[exists], bounds[exists]
