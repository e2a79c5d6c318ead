"""Evaluate decision trees on a batch of rows, returning raw margins or exact Shapley values."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.kernels.boxes import box_sums

# Process leaves in chunks whose working arrays have about this many elements, so they fit in the CPU cache.
_CHUNK_CELLS = 1 << 19
# Number of tree levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_SWEEP = 4
# Up to this depth, the root and one of its subtrees have at most eight splits, so their outcomes fit in one byte.
_TABULATED_DEPTH = 4
# Above this many features, enumerating all coalitions is too expensive.
_MAX_PLAYERS = 7
_CHUNK_ROWS = 20_000


class Tree(NamedTuple):
    """Compact tree representation for inference. ``number`` holds the split threshold or the leaf value."""

    feature: np.ndarray
    number: np.ndarray
    # Interleaved left and right child indices. A leaf points to itself.
    children: np.ndarray

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        feature = self.feature.astype(np.intp)
        children = self.children.astype(np.intp)
        flat_x = x.ravel()
        active_rows = np.arange(len(x))
        row_nodes = np.zeros(len(x), dtype=np.intp)
        while len(active_rows):
            node = row_nodes.take(active_rows)
            row_offsets = active_rows * x.shape[1]
            for _ in range(_LEVELS_PER_SWEEP):
                goes_left = flat_x.take(
                    row_offsets + feature.take(node)
                ) <= self.number.take(node)
                node = children.take(node + node + ~goes_left)
            row_nodes[active_rows] = node
            active_rows = active_rows.compress(children.take(node + node) != node)
        return self.number.take(row_nodes)


class Forest:
    """A tree ensemble stored as flat node arrays. A row goes left if its value is at most the threshold."""

    def __init__(self, trees: pa.Table, features: Sequence[str]) -> None:
        node_lists = trees["nodes"].combine_chunks()
        nodes = node_lists.flatten()
        tree_sizes = pc.list_value_length(node_lists).to_numpy()

        def read_field(name: str) -> np.ndarray:
            return pc.struct_field(nodes, name).fill_null(0).to_numpy()

        self.width = len(features)
        self.roots = np.cumsum(tree_sizes) - tree_sizes
        self.feature = (
            pc.index_in(pc.struct_field(nodes, "feature"), pa.array(features))
            .fill_null(-1)
            .to_numpy()
        )
        self.left = read_field("left_pos") + np.repeat(self.roots, tree_sizes)
        self.right = read_field("right_pos") + np.repeat(self.roots, tree_sizes)
        self.threshold = read_field("threshold")
        self.cover = read_field("cover")
        self.value = read_field("leaf_value")

    @cached_property
    def trees(self) -> list[Tree]:
        """The compact representation of each tree."""
        is_split = self.feature >= 0
        ends = [*self.roots[1:], len(self.feature)]
        feature = np.maximum(self.feature, 0)
        node_values = np.where(is_split, self.threshold, self.value)
        children = np.where(
            is_split, [self.left, self.right], np.arange(len(is_split))
        ).T
        return [
            Tree(
                feature[root:end],
                node_values[root:end],
                (children[root:end] - root).astype(np.int32).ravel(),
            )
            for root, end in zip(self.roots, ends)
        ]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees, as a single column."""
        return sum((tree.leaf_values(x) for tree in self.trees), np.zeros(len(x)))[
            :, None
        ]

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Compute Shapley values per row and feature, marginalizing unknown features by training cover."""
        if self._depth <= _TABULATED_DEPTH:
            return self._by_side(x)
        players = np.unique(self.feature[self.feature >= 0])
        # Across all coalitions, a leaf's box has up to 3 ** len(players) corners.
        if len(players) <= _MAX_PLAYERS and len(x) > 3 ** len(players):
            return self._by_coalition(x, players)
        return np.concatenate(
            [
                self._by_leaf(chunk)
                for chunk in np.split(x, range(_CHUNK_ROWS, len(x), _CHUNK_ROWS))
            ]
        )

    def _by_side(self, x: np.ndarray) -> np.ndarray:
        """Compute Shapley values for shallow trees from per-subtree lookup tables indexed by split outcomes."""
        columns = np.ascontiguousarray(x.T)
        result = np.zeros(x.shape[::-1])
        for splits, tables in self._sides:
            outcomes = np.zeros(len(x), dtype=np.uint8)
            for node in reversed(splits):
                outcomes += outcomes
                outcomes += (columns[self.feature[node]] <= self.threshold[node]).view(
                    np.uint8
                )
            lookup_idx = outcomes.astype(np.intp)
            for feature, table in tables.items():
                result[feature] += table.take(lookup_idx)
        return result.T

    def _by_coalition(self, x: np.ndarray, players: np.ndarray) -> np.ndarray:
        """Compute Shapley values for deep trees with few features by enumerating all coalitions.

        Each leaf is a box over the known features, weighted by its cover fractions on the others. A row's coalition
        value is the total weight of the boxes that contain it, computed without comparing every row to every leaf.
        """
        low, high, cover_frac, _, value = self._paths()
        thresholds = {
            player: np.unique(self.threshold[self.feature == player])
            for player in players
        }
        index_dtype = np.min_scalar_type(-2 - max(map(len, thresholds.values())))
        points, starts, ends = (
            np.array(
                [
                    np.searchsorted(thresholds[player], table[:, player])
                    for player in players
                ],
                dtype=index_dtype,
            )
            for table in (x, low, high)
        )
        starts += low.T[players] > -np.inf
        cover_frac = cover_frac.T[players]
        n_players = len(players)
        result = np.zeros(x.shape[::-1])
        for known in map(np.array, itertools.product((False, True), repeat=n_players)):
            payoff = box_sums(
                points[known],
                starts[known],
                ends[known],
                value * cover_frac[~known].prod(axis=0),
            )
            for player, is_known in zip(players, known):
                n_others = int(known.sum() - is_known)
                result[player] += payoff * (
                    (1 if is_known else -1)
                    / (n_players * math.comb(n_players - 1, n_others))
                )
        return result.T

    def _by_leaf(self, x: np.ndarray) -> np.ndarray:
        """Compute Shapley values for arbitrary trees by summing per-leaf contributions.

        A leaf's contribution depends only on which path conditions a row satisfies. When there are more rows than
        condition patterns, each pattern is precomputed once and looked up.
        """
        result = np.zeros(x.shape)
        for path_features, low, high, cover_frac, value in self._leaves:
            n_features = len(path_features)
            columns = np.ascontiguousarray(x[:, path_features].T)
            total = np.zeros((len(x), n_features))
            chunk_size = max(1, _CHUNK_CELLS // (len(x) * n_features))
            for start in range(0, len(value), chunk_size):
                chunk = slice(start, start + chunk_size)
                satisfied = (columns > low[chunk, :, None]) & (
                    columns <= high[chunk, :, None]
                )
                if 2**n_features >= len(x):
                    total += (
                        _leaf_shapley(satisfied, cover_frac[chunk], value[chunk])
                        .sum(axis=0)
                        .T
                    )
                    continue
                patterns = (
                    np.arange(2**n_features) >> np.arange(n_features)[:, None]
                ) & 1
                lookup_table = _leaf_shapley(
                    patterns[None], cover_frac[chunk], value[chunk]
                ).transpose(0, 2, 1)
                lookup_idx = np.arange(len(satisfied), dtype=np.int32)[:, None]
                for bit in reversed(range(n_features)):
                    lookup_idx = lookup_idx * 2 + satisfied[:, bit]
                total += (
                    lookup_table.reshape(-1, n_features)
                    .take(lookup_idx, axis=0)
                    .sum(axis=0)
                )
            result[:, path_features] += total
        return result

    @cached_property
    def _depth(self) -> int:
        level, depth = self.roots, 0
        while len(parents := level[self.feature[level] >= 0]):
            level = np.concatenate([self.left[parents], self.right[parents]])
            depth = depth + 1
        return depth

    @cached_property
    def _sides(self) -> list[tuple[list[int], dict[int, np.ndarray]]]:
        return [
            self._side(root, is_left)
            for root in self.roots
            if self.feature[root] >= 0
            for is_left in (1, 0)
        ]

    def _side(self, root: int, is_left: int) -> tuple[list[int], dict[int, np.ndarray]]:
        """Return the split nodes (including the root) and per-feature Shapley lookup tables for one subtree of a root.

        Tables are indexed by a one-byte bitmask in which bit n is set if the row goes left at the nth split.
        """
        splits = [root]
        tables = {}
        outcomes = np.arange(256)
        stack = [(0, is_left, {})]
        while stack:
            bit, is_left, path = stack.pop()
            parent = splits[bit]
            node = (self.left if is_left else self.right)[parent]
            feature = self.feature[parent]
            satisfied, cover_frac = path.get(feature, (True, 1.0))
            takes_branch = (outcomes >> bit) & 1 == is_left
            path = {
                **path,
                feature: (
                    satisfied & takes_branch,
                    cover_frac * self.cover[node] / self.cover[parent],
                ),
            }
            if self.feature[node] >= 0:
                stack += [(len(splits), 1, path), (len(splits), 0, path)]
                splits.append(node)
                continue
            satisfied, cover_frac = (
                np.array(part)[None] for part in zip(*path.values())
            )
            for feature, values in zip(
                path, _leaf_shapley(satisfied, cover_frac, self.value[[node]])[0]
            ):
                tables[feature] = tables.get(feature, 0.0) + values
        return splits, tables

    def _paths(self) -> tuple[np.ndarray, ...]:
        """Return the feature bounds, cover fractions, path feature mask and value of each non-root leaf."""
        shape = (len(self.feature), self.width)
        low = np.full(shape, -np.inf)
        high = np.full(shape, np.inf)
        cover_frac = np.ones(shape)
        on_path = np.zeros(shape, dtype=bool)
        level = self.roots
        while len(parents := level[self.feature[level] >= 0]):
            feature = self.feature[parents]
            threshold = self.threshold[parents]
            left = self.left[parents]
            right = self.right[parents]
            for children in (left, right):
                for table in (low, high, cover_frac, on_path):
                    table[children] = table[parents]
                cover_frac[children, feature] *= (
                    self.cover[children] / self.cover[parents]
                )
                on_path[children, feature] = True
            high[left, feature] = np.minimum(high[left, feature], threshold)
            low[right, feature] = np.maximum(low[right, feature], threshold)
            level = np.concatenate([left, right])

        leaves = np.flatnonzero((self.feature < 0) & on_path.any(axis=1))
        return (
            low[leaves],
            high[leaves],
            cover_frac[leaves],
            on_path[leaves],
            self.value[leaves],
        )

    @cached_property
    def _leaves(self) -> list[tuple[np.ndarray, ...]]:
        """Leaves grouped by the features on their path, with each feature's bounds and cover fraction."""
        low, high, cover_frac, on_path, value = self._paths()
        feature_masks, group_ids = np.unique(on_path, axis=0, return_inverse=True)
        groups = []
        for group_id, feature_mask in enumerate(feature_masks):
            leaves = np.flatnonzero(group_ids.ravel() == group_id)
            path_features = np.flatnonzero(feature_mask)
            idx = np.ix_(leaves, path_features)
            groups.append(
                (path_features, low[idx], high[idx], cover_frac[idx], value[leaves])
            )
        return groups


Measure = Callable[[Forest, np.ndarray], np.ndarray]


def evaluate_batches(
    batches: Iterable[pa.RecordBatch],
    trees: pa.Table,
    features: Sequence[str],
    measure: Measure,
) -> Iterator[pa.RecordBatch]:
    """Replace the feature vectors in each batch's last column with the output of ``measure``."""
    forest = Forest(trees, features)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        vectors = batch.columns[-1]
        values = measure(
            forest, vectors.flatten().to_numpy().reshape(-1, len(features))
        )
        offsets = np.arange(0, values.size + 1, values.shape[1])
        outputs = type(vectors).from_arrays(offsets, values.ravel(), type=vectors.type)
        yield pa.record_batch([*batch.columns[:-1], outputs], schema=batch.schema)


def make_tile_evaluator(
    features: Sequence[str], measure: Measure
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that runs :func:`evaluate_batches` on one block of rows and one subset of the trees."""

    def evaluate(rows: pa.Table, trees: pa.Table) -> pa.Table:
        batches = rows.combine_chunks().to_batches() if trees.num_rows else []
        return pa.Table.from_batches(
            evaluate_batches(batches, trees, features, measure), rows.schema
        )

    return evaluate


def _leaf_shapley(
    satisfied: np.ndarray, cover_frac: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """Compute Shapley values by leaf, feature and row for product games with one factor per feature.

    A known feature's factor indicates whether the row satisfies its condition; an unknown feature's factor is its
    cover fraction. The Shapley value is an integral along the diagonal of the game's multilinear extension
    (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.
    """
    delta = satisfied - cover_frac[:, :, None]
    integral = np.zeros(delta.shape)
    for point, weight in _QUADRATURE[(cover_frac.shape[1] + 1) // 2]:
        factors = cover_frac[:, :, None] + point * delta
        integral += weight * factors.prod(axis=1, keepdims=True) / factors
    return value[:, None, None] * delta * integral


class _QuadratureRules(dict):
    """Cache of Gauss-Legendre points and weights on [0, 1], keyed by number of points."""

    def __missing__(self, size: int) -> list[tuple[float, float]]:
        points, weights = np.polynomial.legendre.leggauss(size)
        return self.setdefault(size, list(zip((points + 1) / 2, weights / 2)))


_QUADRATURE = _QuadratureRules()
