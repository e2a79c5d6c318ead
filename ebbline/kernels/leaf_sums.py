"""Score tree ensembles by summing leaf values per row. Assumes the splits use few distinct thresholds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from ebbline.kernels.trees import Tree

# Past a tree's median depth, traverse this many levels between filtering out rows that have reached a leaf.
_LEVELS_PER_SWEEP = 3


class ThresholdRanks:
    """Encodes each feature value as its rank: the number of that feature's thresholds below the value."""

    def __init__(self, trees: Sequence[Tree], num_features: int) -> None:
        self.cuts = [np.empty(0)] * num_features
        for tree in trees:
            splits = _split_node_indices(tree)
            feature, threshold = tree.feature[splits], tree.number[splits]
            self.cuts = [
                np.union1d(cuts, threshold[feature == index])
                for index, cuts in enumerate(self.cuts)
            ]
        self.feature_bits, self.rank_bits = (
            num_features.bit_length(),
            max(map(len, self.cuts)).bit_length(),
        )

    def of_rows(self, features: np.ndarray) -> np.ndarray:
        """Return the rank of every value in a feature matrix."""
        return np.column_stack(
            [
                np.searchsorted(cuts, values)
                for cuts, values in zip(self.cuts, features.T)
            ]
        )

    def of_splits(self, tree: Tree) -> np.ndarray:
        """Return the highest rank routed to the left child at each split."""
        splits = _split_node_indices(tree)
        feature = tree.feature[splits]
        threshold = tree.number[splits]
        ranks = np.empty_like(splits)
        for index in np.unique(feature):
            ranks[feature == index] = np.searchsorted(
                self.cuts[index], threshold[feature == index]
            )
        return ranks


class PackedTree:
    """A tree with bit-packed integer nodes: left child index, complement of the threshold rank, and feature index.

    Siblings are stored adjacently, so adding a rank above the threshold carries into the child index and selects
    the right child. A leaf is its own left child and never produces a carry.
    """

    def __init__(self, tree: Tree, ranks: ThresholdRanks) -> None:
        splits = _split_node_indices(tree)
        order = np.append(0, tree.children.reshape(-1, 2)[splits])
        nodes = np.argsort(order)[tree.children[::2]] << ranks.rank_bits
        nodes[splits] += (1 << ranks.rank_bits) - 1 - ranks.of_splits(tree)
        self.nodes = (nodes << ranks.feature_bits | tree.feature)[order]
        self.values = tree.number[order]
        self.is_split = np.isin(order, splits)
        self.usual_depth = _median_depth(tree)
        self.feature_mask = (1 << ranks.feature_bits) - 1
        self.shift = ranks.feature_bits + ranks.rank_bits

    def leaf_values(self, flat_ranks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row.

        ``flat_ranks`` holds the ranks, left-shifted past the feature bits; ``offsets`` marks where each row starts.
        """
        node_ids = self._descend(
            np.zeros_like(offsets), flat_ranks, offsets, self.usual_depth
        )
        active_rows = np.flatnonzero(self.is_split.take(node_ids))
        while len(active_rows):
            node_ids[active_rows] = node = self._descend(
                node_ids.take(active_rows),
                flat_ranks,
                offsets.take(active_rows),
                _LEVELS_PER_SWEEP,
            )
            active_rows = active_rows.compress(self.is_split.take(node))
        return self.values.take(node_ids)

    def _descend(
        self, node: np.ndarray, flat_ranks: np.ndarray, offsets: np.ndarray, levels: int
    ) -> np.ndarray:
        # Indices are always in range; mode="wrap" is used only because it is faster than bounds checking.
        for _ in range(levels):
            node = self.nodes.take(node, mode="wrap")
            rank_indices = node & self.feature_mask
            rank_indices += offsets
            node += flat_ranks.take(rank_indices, mode="wrap")
            node >>= self.shift
        return node


def make_ensemble_scorer(
    trees: Sequence[Tree], num_features: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps each feature vector to the sum of its leaf values across all trees."""
    ranks = ThresholdRanks(trees, num_features)
    packed_trees = [PackedTree(tree, ranks) for tree in trees]

    def sum_leaf_values(vectors: pa.Array) -> pa.Array:
        flat_ranks = (
            ranks.of_rows(
                vectors.flatten().to_numpy().reshape(-1, num_features)
            ).ravel()
            << ranks.feature_bits
        )
        offsets = np.arange(0, len(flat_ranks), num_features)
        return pa.array(
            sum(
                (tree.leaf_values(flat_ranks, offsets) for tree in packed_trees),
                np.zeros(len(offsets)),
            )
        )

    return sum_leaf_values


def _split_node_indices(tree: Tree) -> np.ndarray:
    return np.flatnonzero(tree.children[::2] != tree.children[1::2])


def _median_depth(tree: Tree) -> int:
    """Return the smallest depth that covers more than half of the tree's nodes."""
    children = tree.children.reshape(-1, 2)
    frontier = np.zeros(1, dtype=np.intp)
    num_visited = 1
    depth = 0
    while 2 * num_visited <= len(children):
        frontier = children[frontier[children[frontier, 0] != frontier]].ravel()
        num_visited = num_visited + len(frontier)
        depth = depth + 1
    return depth
