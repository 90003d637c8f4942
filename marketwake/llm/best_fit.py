"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal free space, so the plan assigns whole ranges of both
at once. The result is identical to placing items one by one, but the plan size depends only on the bin capacity and
not on the number of items.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of `count` items of one `length`, starting at `first_item`, to consecutive bins, `per_bin` each."""

    length: int
    first_item: int
    count: int
    per_bin: int
    first_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins indexed by free space, with a segment tree for logarithmic-time best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting bin range for `length` and return (free space, bins), or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield placements for `counts[length]` items of each length, longest first, each into the best-fitting bin."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    open_bins, num_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        num_placed = 0
        while remaining := counts[length] - num_placed:
            free_space, bins = open_bins.take_tightest(length) or (
                capacity,
                range(num_bins, num_bins + remaining),
            )
            # A bin that receives an item remains the best fit for as long as another item of this length fits.
            per_bin = min(free_space // length, remaining)
            used_bins = bins[: remaining // per_bin]
            yield Placement(
                length,
                num_placed,
                per_bin * len(used_bins),
                per_bin,
                used_bins.start,
                capacity - free_space,
            )
            open_bins.add(free_space - per_bin * length, used_bins)
            if free_space < capacity:
                open_bins.add(free_space, bins[len(used_bins) :])
            num_placed = num_placed + per_bin * len(used_bins)
            num_bins = max(num_bins, used_bins.stop)
