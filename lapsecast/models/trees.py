"""A regression tree grown level-wise from gradient histograms (Chen and Guestrin, 2016).

Nodes use binary heap indexing: the root is 1, and node k has left child 2k (smaller values) and right child 2k + 1.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lapsecast.models.learners import RegularizedBoosting

# Gradients and Hessians are accumulated as integer multiples of this unit. Integer sums are order-independent, so
# the trees are deterministic regardless of how the rows are partitioned.
FIXED_POINT_UNIT = 2.0**-30


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays indexed by node ID.

    Each node has a split `feature` (-1 if it has no split), a `split` threshold below which rows go left, the split
    `gain`, the gradient and Hessian `sums` of its rows, and its leaf `value`.
    """

    feature: np.ndarray
    split: np.ndarray
    gain: np.ndarray
    sums: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, depth: int) -> "Tree":
        """Create a root-only tree with arrays preallocated for `depth` levels of splits."""
        size = 2 ** (depth + 1)
        return cls(
            np.full(size, -1),
            np.zeros(size),
            np.zeros(size),
            np.zeros((size, 2)),
            np.zeros(size),
        )

    def nodes(self) -> np.ndarray:
        """Return the IDs of all nodes in the tree."""
        return np.append(
            1, np.flatnonzero(self.feature.repeat(2)[: len(self.feature)] >= 0)
        )

    def leaves_of(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each row, given an array of shape (n_features, n_rows).

        Splits are applied top-down. Each one compares a whole feature vector and routes the rows at its node to a
        child. This is vectorised, so it is faster than a per-row feature lookup unless the tree is very deep.
        """
        node_ids = np.ones(
            feature_values.shape[1], np.min_scalar_type(len(self.feature) - 1)
        )
        for parent in np.flatnonzero(self.feature >= 0).tolist():
            goes_left = feature_values[
                self.feature[parent]
            ] < feature_values.dtype.type(self.split[parent])
            node_ids += (node_ids == parent).view(np.uint8) * (
                node_ids.dtype.type(parent + 1) - goes_left.view(np.uint8)
            )
        return node_ids


class Cells(NamedTuple):
    """The layout of a node's flattened histogram: the bins of all `features`, concatenated at the given `offsets`."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, n_bins: np.ndarray) -> "Cells":
        """Build the layout for a subset of features, given the bin counts of all features."""
        return cls(features, np.append(0, n_bins[features].cumsum()))


class TreeGrowthState:
    """A partially grown `tree` and the `wanted` nodes, whose histograms are needed to grow its next level.

    `wanted` is empty once the tree is complete. It holds only the sibling with the smaller Hessian sum, since the
    other's histogram is derived by subtraction from the parent's. A pair of siblings is skipped if neither has a
    large enough Hessian sum to be split.
    """

    def __init__(self, learner: RegularizedBoosting, layout: Cells):
        self._learner = learner
        self._cells = layout
        self._parents = None
        self.tree = Tree.unsplit(learner.depth)
        self.wanted = np.array([1])

    def _best_cuts(self, histograms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find the best split for each node, breaking ties by the lowest flattened bin index.

        Returns the flattened index of the last bin that goes left, the gain, and the left and right sums.
        """
        learner = self._learner
        offsets = self._cells.offsets
        cumulative_sums = histograms.cumsum(axis=2)
        totals = cumulative_sums[:, :, offsets[1] - 1, None]
        # Each feature's bins sum to the node total, so subtract one total per preceding feature.
        left_sums = cumulative_sums - totals * np.arange(len(offsets) - 1).repeat(
            np.diff(offsets)
        )
        left = left_sums * FIXED_POINT_UNIT
        right = (totals - left_sums) * FIXED_POINT_UNIT
        gains = (
            learner.score(*left)
            + learner.score(*right)
            - learner.score(*totals * FIXED_POINT_UNIT)
        )
        gains[
            np.minimum(left[1], right[1]) < max(learner.min_hessian, FIXED_POINT_UNIT)
        ] = -np.inf
        node_idx = np.arange(len(gains))
        best_bin = gains.argmax(axis=1)
        return (
            best_bin,
            gains[node_idx, best_bin],
            left[:, node_idx, best_bin].T,
            right[:, node_idx, best_bin].T,
        )

    def deepen(self, new_histograms: np.ndarray) -> None:
        """Grow one level by applying the best valid split, if any, to each `wanted` node and its sibling.

        `new_histograms` holds the gradient and then the Hessian sums, in multiples of `FIXED_POINT_UNIT`, by `wanted`
        node and flattened bin. A split is stored as the index of the feature's first bin that goes right.
        """
        tree, learner, (features, offsets) = self.tree, self._learner, self._cells
        if self._parents is None:
            nodes, histograms = self.wanted, new_histograms
            tree.sums[1] = (
                new_histograms[:, 0, : offsets[1]].sum(axis=1) * FIXED_POINT_UNIT
            )
        else:
            nodes = np.append(self.wanted, self.wanted ^ 1)
            histograms = np.hstack([new_histograms, self._parents - new_histograms])
        best_bin, gain, left, right = self._best_cuts(histograms)
        feature_idx = np.searchsorted(offsets, best_bin, "right") - 1
        should_split = gain >= learner.min_gain
        parents = nodes[should_split]
        tree.feature[parents], tree.gain[parents] = (
            features[feature_idx][should_split],
            gain[should_split],
        )
        tree.split[parents] = (best_bin - offsets[feature_idx] + 1)[should_split]
        tree.sums[2 * parents], tree.sums[2 * parents + 1] = (
            left[should_split],
            right[should_split],
        )
        tree.value[:] = learner.leaf_value(*tree.sums.T)

        has_splittable_child = (
            np.maximum(left[:, 1], right[:, 1]) >= 2 * learner.min_hessian
        )
        should_grow = (
            should_split & has_splittable_child & (2 * nodes < 2**learner.depth)
        )
        self.wanted, self._parents = (2 * nodes + (right[:, 1] < left[:, 1]))[
            should_grow
        ], histograms[:, should_grow]
