"""Bin-packing plans computed from a histogram of item lengths.

Items of equal length are interchangeable, so a plan is a list of patterns, each with a bin count. The plan's size
depends on the bin capacity rather than on the number of items.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """``count`` bins with identical ``contents``, given as (length, multiplicity) pairs in packing order."""

    contents: tuple[tuple[int, int], ...]
    count: int


def plan_bins(counts: np.ndarray) -> list[Bins]:
    """Pack ``counts[length]`` items of each length into bins of capacity ``len(counts) - 1``."""
    fixed_bins, remaining = reduce_by_dominance(counts)
    return fixed_bins + best_fit_decreasing(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[Bins], np.ndarray]:
    """Return the bins guaranteed to appear in some optimal packing, and the remaining item counts.

    This is the reduction of Martello and Toth (1990): a set of up to three items is fixed if it dominates every
    other feasible set containing its first item. Removing items only eliminates competing sets, so the same set is
    fixed as many times as the item counts allow. Passes repeat until no new bin is fixed.
    """
    counts = counts.copy()
    fixed_bins = []
    prev_num_fixed = -1
    while prev_num_fixed < len(fixed_bins):
        prev_num_fixed = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (dominant_items := _find_dominant_items(counts, length)) is not None
            ):
                lengths, multiplicities = np.unique(
                    [length, *dominant_items], return_counts=True
                )
                num_bins = int((counts[lengths] // multiplicities).min())
                counts[lengths] -= num_bins * multiplicities
                fixed_bins.append(
                    Bins(
                        tuple(
                            zip(lengths[::-1].tolist(), multiplicities[::-1].tolist())
                        ),
                        num_bins,
                    )
                )
    return fixed_bins, counts


def _find_dominant_items(counts: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return the dominant set of items to pack with an item of ``length``, or None if no dominance test succeeds."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    # No dominance test needs more than four items of the same length.
    items = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 4))
    if not len(items):
        return ()
    largest = int(items[-1])
    if largest == free_space or len(items) == 1 or items[:2].sum() > free_space:
        return (largest,)
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each item with the largest preceding item that fits in the same bin.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_indices])[pair_indices >= 0].max() <= largest:
        return (largest,)
    competing_pair = items[items > items[pair_indices[-1]]][:2]
    if pair_indices[-1] >= 0 and (
        len(competing_pair) < 2 or competing_pair.sum() > free_space
    ):
        return largest, int(items[pair_indices[-1]])
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[Bins]:
    """Assign each item, longest first, to the fullest bin it fits in, updating identical bins as a group."""
    capacity = len(counts) - 1
    bins_by_space: list[tuple[int, Bins]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(bins_by_space, (length,))
            free_space, bins = (
                bins_by_space.pop(idx)
                if idx < len(bins_by_space)
                else (capacity, Bins((), remaining))
            )
            # A bin that receives an item remains the best fit until the next item no longer fits.
            per_bin = min(free_space // length, remaining)
            bins_used = min(bins.count, remaining // per_bin)
            insort(
                bins_by_space,
                (
                    free_space - per_bin * length,
                    Bins((*bins.contents, (length, per_bin)), bins_used),
                ),
            )
            if bins.contents and bins_used < bins.count:
                insort(
                    bins_by_space,
                    (free_space, bins._replace(count=bins.count - bins_used)),
                )
            remaining -= bins_used * per_bin
    return [bins for _, bins in bins_by_space]
