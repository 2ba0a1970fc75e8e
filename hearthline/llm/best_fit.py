"""Best-fit-decreasing bin packing, run on executors for sequence packing and sharding."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Open bins are (remaining capacity, bin id) keys in an AVL tree of (left, key, right, height).
_EMPTY_TREE = (None, None, None, 0)


class BinPlacement(NamedTuple):
    """``count`` items of equal ``size`` placed contiguously in ``bin``, starting at ``offset``."""

    size: int
    count: int
    bin: int
    offset: int


def best_fit_decreasing(
    size_counts: Iterable[tuple[int, int]], capacity: int, max_bins: int | None = None
) -> Iterator[BinPlacement]:
    """Assign each item, largest first, to the bin with the least free space that can fit it.

    Items are given as (size, count) pairs with positive sizes. A bin remains the best fit for a
    size until no more fit, so equal-sized items are placed in bulk with the same result as placing
    them individually. Ties go to the oldest bin. An item that fits no bin opens a new one, even if
    it exceeds ``capacity``; once ``max_bins`` is reached, it overfills the least-loaded bin.
    """
    tree, num_bins = _EMPTY_TREE, 0
    for size, remaining in sorted(size_counts, reverse=True):
        while remaining:
            best_bin, tree = _pop_ceiling(tree, (size,))
            if best_bin:
                free_space, bin_id = best_bin
            elif num_bins != max_bins:
                free_space = capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            else:
                (free_space, bin_id), tree = _pop_ceiling(tree, _find_max(tree)[:1])
            count = max(1, min(remaining, free_space // size))
            yield BinPlacement(size, count, bin_id, capacity - free_space)
            remaining = remaining - count
            free_space = free_space - count * size
            if free_space > 0 or max_bins:
                tree = _insert(tree, (free_space, bin_id))


def _insert(tree: tuple, key: tuple) -> tuple:
    left, node_key, right, height = tree
    if not height:
        return _make_node(_EMPTY_TREE, key, _EMPTY_TREE)
    if key < node_key:
        return _rebalance(_insert(left, key), node_key, right)
    return _rebalance(left, node_key, _insert(right, key))


def _pop_ceiling(tree: tuple, lower_bound: tuple) -> tuple[tuple | None, tuple]:
    """Return the smallest key >= ``lower_bound`` (or ``None``) and the tree without that key."""
    left, node_key, right, height = tree
    if not height:
        return None, tree
    if node_key < lower_bound:
        ceiling, right = _pop_ceiling(right, lower_bound)
        return ceiling, _rebalance(left, node_key, right) if ceiling else tree
    ceiling, left = _pop_ceiling(left, lower_bound)
    if ceiling:
        return ceiling, _rebalance(left, node_key, right)
    successor, right = _pop_ceiling(right, lower_bound)
    return node_key, _rebalance(left, successor, right) if successor else left


def _find_max(tree: tuple) -> tuple:
    _, node_key, right, _ = tree
    return _find_max(right) if right[-1] else node_key


def _make_node(left: tuple, key: tuple, right: tuple) -> tuple:
    return left, key, right, 1 + max(left[-1], right[-1])


def _rebalance(left: tuple, key: tuple, right: tuple) -> tuple:
    if left[-1] > right[-1] + 1:
        outer, pivot, inner, _ = left
        if outer[-1] >= inner[-1]:
            return _make_node(outer, pivot, _make_node(inner, key, right))
        low, inner_key, high, _ = inner
        return _make_node(
            _make_node(outer, pivot, low), inner_key, _make_node(high, key, right)
        )
    if right[-1] > left[-1] + 1:
        inner, pivot, outer, _ = right
        if outer[-1] >= inner[-1]:
            return _make_node(_make_node(left, key, inner), pivot, outer)
        low, inner_key, high, _ = inner
        return _make_node(
            _make_node(left, key, low), inner_key, _make_node(high, pivot, outer)
        )
    return _make_node(left, key, right)
