"""Brute-force reference implementation of bin packing for the packing and sharding tests."""


def pack_sequentially(
    sizes: list[int], capacity: int, max_bins: int | None = None
) -> list[int]:
    """Return each item's bin index, using best fit with a linear scan of the open bins."""
    free_space, assignments = [], []
    for size in sizes:
        candidates = [
            (space, bin_index)
            for bin_index, space in enumerate(free_space)
            if space >= size
        ]
        if candidates:
            bin_index = min(candidates)[1]
        elif len(free_space) == max_bins:
            bin_index = free_space.index(max(free_space))
        else:
            bin_index = len(free_space)
            free_space.append(capacity)
        free_space[bin_index] -= size
        assignments.append(bin_index)
    return assignments
