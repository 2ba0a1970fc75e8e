"""Candidate splits and histogram-based split selection for regression trees.

Each histogram bin is a complex number, so a single addition updates both of its sums: the real
part is the total row weight and the imaginary part is the weighted label sum.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Number of tree levels traversed bit-packed, eight rows per byte. Each row's path fits in a byte.
_PACKED_LEVELS = 8
# Relative tolerance below which the difference between two means is treated as rounding error.
_MEAN_TOLERANCE = 1e-11


def compute_bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values that form roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    bin_ends = np.searchsorted(
        np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(np.minimum(bin_ends, len(midpoints) - 1))]


class SplitCandidates:
    """Candidate splits ``feature > threshold``, built from each feature's sorted ``thresholds``.

    Features form consecutive groups of the given sizes. Within a group, such as a column's dummies,
    at most one feature per row exceeds any threshold, so one bin index per group encodes every
    split outcome: the one-based index of the last split that is true, or 0 if none is.
    """

    def __init__(self, thresholds: Sequence[np.ndarray], group_sizes: Sequence[int]):
        self.thresholds = thresholds
        bin_counts = [1] * len(group_sizes)
        self._places = []
        groups = np.repeat(range(len(bin_counts)), group_sizes)
        for group, edges in zip(groups, thresholds, strict=True):
            self._places.append(
                (group, bin_counts[group], bin_counts[group] + len(edges))
            )
            bin_counts[group] += len(edges)
        self.bin_count = sum(bin_counts)
        self.bin_type = np.min_scalar_type(max(bin_counts))
        self.first_bins = np.cumsum(bin_counts) - bin_counts
        self._first_size = bin_counts[0]
        self.feature = np.repeat(range(len(thresholds)), list(map(len, thresholds)))
        bin_ranges = [
            self.first_bins[group] + np.array([low - 1, end - 1])
            for group, start, end in self._places
            for low in range(start, end)
        ]
        self._before, self._last = np.array(bin_ranges, int).reshape(-1, 2).T

    def answers(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return a packed bitmask per candidate split, plus a final all-zero mask for leaves."""
        pairs = zip(features, self.thresholds, strict=True)
        return _stack_with_zero_row(
            [np.packbits(values > edges[:, None], axis=1) for values, edges in pairs]
        )

    def answers_of_bins(self, bins: np.ndarray) -> np.ndarray:
        """Return the same bitmasks as :meth:`answers`, computed from bin indices."""
        masks = []
        for group, start, end in self._places:
            lower_bounds = np.arange(start, end, dtype=self.bin_type)[:, None]
            masks.append(
                np.packbits((bins[group] >= lower_bounds) & (bins[group] < end), axis=1)
            )
        return _stack_with_zero_row(masks)

    def sums(self, histogram: np.ndarray) -> tuple[complex, np.ndarray]:
        """Return a node's total sums and the right-child sums for each candidate split."""
        cumulative = np.cumsum(histogram)
        return (
            cumulative[self._first_size - 1],
            cumulative[self._last] - cumulative[self._before],
        )


@dataclass(frozen=True)
class Tree:
    """A tree stored as per-node arrays: split index (``question``), left ``child`` and mean label.

    Rows that satisfy the split go right, to ``child + 1``. A leaf has split index -1 and is its
    own child.
    """

    question: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def descend(
        self, split_masks: np.ndarray, row_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route rows to leaves. Return an array of node IDs and each row's leaf index into it."""
        nodes = np.zeros(1, int)
        path = np.zeros(row_count, np.uint8)
        levels = min(self.depth, _PACKED_LEVELS)
        node_masks = np.empty((2**levels, split_masks.shape[1]), np.uint8)
        node_masks[0] = 255
        for _ in range(levels):
            splits = self.question[nodes]
            child = self.child[nodes]
            width = len(nodes)
            right = split_masks.take(
                splits, axis=0, out=node_masks[width : 2 * width], mode="wrap"
            )
            right &= node_masks[:width]
            if 2 * width < len(node_masks):
                node_masks[:width] ^= right
            path += np.unpackbits(
                np.bitwise_or.reduce(right), count=row_count
            ) * np.uint8(width)
            nodes = np.concatenate([child, child + (splits >= 0)])
        if self.depth == levels:
            return nodes, path
        nodes = nodes.take(path)
        row_indices = np.arange(row_count)
        byte, bit = row_indices // 8, 7 - row_indices % 8
        for _ in range(levels, self.depth):
            nodes = self.child[nodes] + (
                split_masks[self.question[nodes], byte] >> bit & 1
            )
        return np.arange(len(self.child)), nodes


class TreeBuilder:
    """Incremental tree builder. ``multiplier`` gives each tree a different bootstrap sample."""

    def __init__(
        self, candidates: SplitCandidates, max_depth: int, multiplier: np.uint64
    ):
        self.multiplier = multiplier
        self._questions = candidates
        self._max_depth = max_depth
        self._question = [-1]
        self._child = [0]
        self._value = [0.0]
        self._depth = [0]
        self._gains = []

    @property
    def gains(self) -> np.ndarray:
        """The total squared error reduction from the splits on each feature."""
        gains = np.zeros(len(self._questions.thresholds))
        for feature, gain in sorted(self._gains):
            gains[feature] += gain
        return gains

    def tree(self) -> Tree:
        """Return a snapshot of the tree built so far."""
        return Tree(
            *map(np.array, (self._question, self._child, self._value)), max(self._depth)
        )

    def split(self, node: int, histogram: np.ndarray) -> list["OpenNode"]:
        """Split a leaf to minimise squared error. Return the child needing a histogram, if any."""
        total, right_sums = self._questions.sums(histogram)
        self._value[node] = mean = total.imag / (total.real or 1)
        valid_splits = np.flatnonzero(
            (right_sums.real > 0) & (right_sums.real < total.real)
        )
        if not len(valid_splits) or self._depth[node] >= self._max_depth:
            return []
        child_sums = np.array(
            [total - right_sums[valid_splits], right_sums[valid_splits]]
        )
        means = child_sums.imag / child_sums.real
        gains = child_sums.real.prod(axis=0) / total.real * (means[0] - means[1]) ** 2
        best = gains.argmax()
        if abs(means[0, best] - means[1, best]) <= _MEAN_TOLERANCE * abs(mean):
            return []
        child = len(self._child)
        depth = self._depth[node] + 1
        self._question[node], self._child[node] = valid_splits[best], child
        self._gains.append((self._questions.feature[valid_splits[best]], gains[best]))
        self._question += [-1, -1]
        self._child += [child, child + 1]
        self._value += means[:, best].tolist()
        self._depth += [depth, depth]
        if depth == self._max_depth:
            return []
        smaller_side = int(child_sums.real[:, best].argmin())
        return [
            OpenNode(
                self, child + smaller_side, child + 1 - smaller_side, histogram.copy()
            )
        ]


@dataclass(frozen=True)
class OpenNode:
    """A node awaiting its histogram. Subtracting that from the parent's gives the sibling's."""

    sapling: TreeBuilder
    number: int = 0
    sibling: int | None = None
    parent_histogram: np.ndarray | None = None

    def split(self, histogram: np.ndarray) -> list["OpenNode"]:
        """Split the node and its sibling, and return the new open nodes."""
        open_nodes = self.sapling.split(self.number, histogram)
        if self.sibling is not None:
            open_nodes += self.sapling.split(
                self.sibling, self.parent_histogram - histogram
            )
        return open_nodes


def _stack_with_zero_row(masks: list[np.ndarray]) -> np.ndarray:
    return np.vstack([*masks, np.zeros(masks[0].shape[1], np.uint8)])
