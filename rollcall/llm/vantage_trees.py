"""Vantage-point trees for exact range search over 64-bit fingerprints.

A node splits its points by their Hamming distance to a vantage point. By the triangle inequality, a
neighbour's distance to that point differs from the query's by at most the search radius. Branches
outside this range are pruned, and a query near the boundary descends into both.

Distances between random fingerprints cluster around 32, so a radius of 4 prunes little. Each tree
in the forest therefore measures distance on one slice of the bits. Two fingerprints within 4 bits
differ by at most 1 bit in one of three slices, and that tree finds them with a radius of 1. If a
slice cannot separate a node's points, the split falls back to all 64 bits and the full radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FINGERPRINT_BITS = 64
LEAF_SIZE = 256
QUERIES_PER_BLOCK = 512
VANTAGE_TRIALS = 8
TRIAL_SAMPLE_SIZE = 512
# Fall back to all bits if a slice cannot put this fraction of a node's points in the smaller branch.
MIN_BRANCH_FRACTION = 0.1


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with the search radius for those bits."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).view(np.int8)


class VantageSplit(NamedTuple):
    """A node split: points within ``boundary`` of the vantage point are inner, the rest outer."""

    metric: HammingMetric
    vantage: np.uint64
    boundary: int

    def part(
        self, points: np.ndarray, members: "Members"
    ) -> tuple["Members", "Members"]:
        """Partition ``members`` into the inner and outer branches.

        Points stored in the outer branch also query the inner one if they are near the boundary.
        """
        stored, queries = members
        radius = self.metric.radius
        stored_margin = (
            self.metric.distances(points[stored], self.vantage) - self.boundary
        )
        query_margin = (
            self.metric.distances(points[queries], self.vantage) - self.boundary
        )
        inner_queries = np.concatenate(
            [
                queries[query_margin <= radius],
                stored[(stored_margin > 0) & (stored_margin <= radius)],
            ]
        )
        outer = Members(stored[stored_margin > 0], queries[query_margin > -radius])
        return Members(stored[stored_margin <= 0], inner_queries), outer


class Members(NamedTuple):
    """Indices of the points stored in a branch (``residents``) or only querying it (``visitors``)."""

    residents: np.ndarray
    visitors: np.ndarray


class Search(NamedTuple):
    """A range search for pairs within ``max_distance``, using one tree and its bit slice."""

    own_slice: HammingMetric
    max_distance: int

    @classmethod
    def forest(cls, max_distance: int, num_trees: int | None = None) -> list["Search"]:
        """Create one search per tree, such that together they find every pair.

        By default, use enough trees for a radius of at most 1 in each.
        """
        num_trees = num_trees or max_distance // 2 + 1
        masks = (
            sum(1 << bit for bit in range(tree, FINGERPRINT_BITS, num_trees))
            for tree in range(num_trees)
        )
        return [
            cls(HammingMetric(mask, max_distance // num_trees), max_distance)
            for mask in masks
        ]

    def split(self, points: np.ndarray) -> VantageSplit:
        """Return the most balanced of several candidate splits. Needs at least two distinct points."""
        sample = points[:: -(-len(points) // TRIAL_SAMPLE_SIZE)]
        candidates = sample[:: -(-len(sample) // VANTAGE_TRIALS)]
        for metric in self.own_slice, HammingMetric(
            (1 << FINGERPRINT_BITS) - 1, self.max_distance
        ):
            distances = metric.distances(sample, candidates[:, None])
            inner_sizes = np.cumsum(
                [np.bincount(row, minlength=FINGERPRINT_BITS + 1) for row in distances],
                axis=1,
            )
            smaller_sizes = np.minimum(inner_sizes, len(sample) - inner_sizes)
            if smaller_sizes.max() >= MIN_BRANCH_FRACTION * len(sample):
                break
        best_index, boundary = np.unravel_index(
            smaller_sizes.argmax(), smaller_sizes.shape
        )
        return VantageSplit(metric, candidates[best_index], int(boundary))

    def pairs(self, points: np.ndarray, members: Members) -> Iterator[np.ndarray]:
        """Yield blocks of pairs within ``max_distance`` as 2 x N arrays of point indices.

        Every pair includes at least one point from ``members.residents``.
        """
        stack = [members]
        while stack:
            stored, query_only = branch = stack.pop()
            if len(stored) > LEAF_SIZE:
                stack += self.split(points[stored]).part(points, branch)
                continue
            queries = np.concatenate([stored, query_only])
            leaf_points = points[stored]
            for offset in range(0, len(queries), QUERIES_PER_BLOCK):
                block = queries[offset : offset + QUERIES_PER_BLOCK]
                is_close = (
                    np.bitwise_count(points[block, None] ^ leaf_points)
                    <= self.max_distance
                )
                rows, columns = np.divmod(
                    np.flatnonzero(is_close), max(len(leaf_points), 1)
                )
                yield np.stack([block[rows], stored[columns]])


class ShardTree(NamedTuple):
    """The upper levels of a tree, whose leaves are shards numbered from ``first_shard``."""

    first_shard: int
    split: VantageSplit | None = None
    branches: tuple["ShardTree", ...] = ()

    @classmethod
    def fit(
        cls, search: Search, sample: np.ndarray, per_shard: int, first: int
    ) -> "ShardTree":
        """Recursively split a sample of distinct points until each shard has at most ``per_shard``."""
        if len(sample) <= per_shard:
            return cls(first)
        split = search.split(sample)
        is_inner = split.metric.distances(sample, split.vantage) <= split.boundary
        inner = cls.fit(search, sample[is_inner], per_shard, first)
        outer = cls.fit(
            search, sample[~is_inner], per_shard, first + int(is_inner.sum())
        )
        return cls(first, split, (inner, outer))

    def route(self, points: np.ndarray) -> Iterator[tuple[int, Members]]:
        """Yield each shard id with the points assigned to it and those near enough to query it."""
        stack = [(self, Members(np.arange(len(points)), np.arange(0)))]
        while stack:
            node, members = stack.pop()
            if node.split is None:
                yield node.first_shard, members
            elif len(members.residents) or len(members.visitors):
                stack += zip(node.branches, node.split.part(points, members))


def label_connected_components(
    num_points: int, pairs: Iterator[np.ndarray]
) -> np.ndarray:
    """Label each point with the smallest index in its connected component, using union-find."""
    parents = np.arange(num_points)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while ((node_parents := parents[nodes]) != nodes).any():
            parents[nodes] = parents[node_parents]
            nodes = parents[nodes]
        return nodes

    for edges in pairs:
        while (edges := edges[:, edges[0] != edges[1]]).size:
            edges = find_roots(edges)
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
    return find_roots(np.arange(num_points))
