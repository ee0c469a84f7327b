"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002)."""

from collections import Counter
from collections.abc import Iterator, Mapping


def solve_subset_sum(
    remaining: Counter, available_mask: int, free_space: int
) -> list[int]:
    """Return the lengths from ``remaining`` with the largest sum that fits in ``free_space``.

    Bit n of ``available_mask`` is set if an item of length n remains, and bit n of ``reachable`` if
    a subset of the lengths tried so far sums to n. Lengths are tried longest first until there is
    an exact fit, so short items, which are easiest to fit, are saved for later bins.
    """
    capacity_mask = (2 << free_space) - 1
    candidates = available_mask & capacity_mask
    reachable = 1
    history = []
    while candidates and not reachable >> free_space:
        length = candidates.bit_length() - 1
        candidates ^= 1 << length
        for _ in range(min(remaining[length], free_space // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask

    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def fill_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern and the number of consecutive bins that use it.

    ``counts`` and each pattern map item lengths to counts. A bin gets the longest remaining item
    plus the subset that best fills the rest. The pattern repeats while enough items remain, so the
    running time depends on the capacity and not on the counts.
    """
    remaining = +Counter(counts)
    available_mask = sum(1 << length for length in remaining)

    def consume(length: int, count: int = 1) -> int:
        nonlocal available_mask
        remaining[length] -= count
        if not remaining[length]:
            available_mask &= ~(1 << length)
        return length

    while available_mask:
        longest = consume(available_mask.bit_length() - 1)
        best_subset = solve_subset_sum(remaining, available_mask, capacity - longest)
        pattern = Counter([longest, *map(consume, best_subset)])
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            consume(length, repeats * copies)
        yield pattern, 1 + repeats


def plan_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield item placements as (length, first, last, copies, start_bin, offset).

    Items of each length are numbered from 1. Items ``first`` to ``last`` are assigned, ``copies``
    per bin, to consecutive bins from ``start_bin``, and are placed contiguously from ``offset``.
    """
    placed_counts, start_bin = Counter(), 0
    for pattern, num_bins in fill_bins(counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            first = placed_counts[length] + 1
            placed_counts[length] += num_bins * copies
            yield length, first, placed_counts[length], copies, start_bin, offset
            offset += length * copies
        start_bin += num_bins
