"""Byte-pair merging of one piece with a heap of adjacent pairs and a linked list of symbols."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush

CACHE_ENTRIES = 500_000
# A pair of symbols and what it becomes are each packed into one integer: fast to look up and to order.
BITS = 24
_POSITION = (1 << 40) - 1


def pair_table(merges) -> dict[int, int]:
    """Table for :func:`merge` from ``(left symbol, right symbol, rank, merged symbol)`` rows."""
    return {a << BITS | b: rank << BITS | merged for a, b, rank, merged in merges}


def merge(symbols: list[int], pairs: dict[int, int]) -> int:
    """Merge the adjacent pair of lowest rank (the leftmost of equals) until no pair has a rank.

    Changes ``symbols`` in place, with -1 for symbols merged away, and returns the number of merges.
    """
    n, get = len(symbols), pairs.get
    heap = [
        found << 40 | i
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if (found := get(a << BITS | b)) is not None
    ]
    if not heap:
        return 0
    heapify(heap)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    merges = 0
    while heap:
        top = heappop(heap)
        i, found = top & _POSITION, top >> 40
        j, a = right[i], symbols[i]
        if j >= n or a < 0 or get(a << BITS | symbols[j]) != found:
            continue  # one of the two has been merged since
        symbols[i] = new = found & (1 << BITS) - 1
        symbols[j] = -1
        merges += 1
        right[i] = k = right[j]
        if k < n:
            left[k] = i
            if (found := get(new << BITS | symbols[k])) is not None:
                heappush(heap, found << 40 | i)
        if (h := left[i]) >= 0 and (found := get(symbols[h] << BITS | new)) is not None:
            heappush(heap, found << 40 | h)
    return merges


class Cache(dict):
    """Results by piece; emptied when full, so that a worker's memory stays bounded.

    Workers live through many steps. The cache of an earlier step is emptied when another one fills.
    """

    filling: Cache | None = None

    def __init__(self, make: Callable[[str], object], entries: int = CACHE_ENTRIES):
        super().__init__()
        self.make, self.entries = make, entries

    def __missing__(self, piece: str):
        if Cache.filling is not self:
            if Cache.filling is not None:
                Cache.filling.clear()
            Cache.filling = self
        if len(self) >= self.entries:
            self.clear()
        found = self.make(piece)
        if len(piece) <= 64:
            self[piece] = found
        return found
