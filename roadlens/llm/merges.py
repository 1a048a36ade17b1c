"""Byte-pair merging shared by the tokenizing operators."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush

# Distinct words whose result a Python worker remembers. At about 250 bytes each this bounds
# the memory; words met after that are merged every time they occur.
REMEMBERED_WORDS = 300_000
REMEMBERED_LENGTH = 64


def merge_symbols(symbols: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply the merges ``pairs`` ((left, right) -> (rank, merged)) to a symbol sequence.

    The lowest rank goes first and, among equal ranks, the leftmost pair. Symbols form a
    doubly linked list. A queue entry is a rank with a position; it is stale, and skipped,
    when the pair at that position has changed since it was queued.
    """
    n = len(symbols)
    shift = n.bit_length()
    of_pair = pairs.get
    merge_at = [*map(of_pair, zip(symbols, symbols[1:])), None, None]
    queue = [found[0] << shift | i for i, found in enumerate(merge_at) if found]
    if not queue:
        return symbols
    heapify(queue)
    position = (1 << shift) - 1
    symbols = [*symbols, -1]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    while queue:
        entry = heappop(queue)
        i = entry & position
        found = merge_at[i]
        if found is None or found[0] != entry >> shift:
            continue
        merged = symbols[i] = found[1]
        gone = after[i]
        symbols[gone] = -1
        merge_at[gone] = None
        k = after[i] = after[gone]
        before[k] = i
        found = merge_at[i] = of_pair((merged, symbols[k]))
        if found:
            heappush(queue, found[0] << shift | i)
        h = before[i]
        if h >= 0:
            found = merge_at[h] = of_pair((symbols[h], merged))
            if found:
                heappush(queue, found[0] << shift | h)
    return [s for s in symbols if s >= 0]


class Remembered(dict):
    """Results by word: a missing one is worked out and kept while there is room."""

    def __init__(self, work_out: Callable[[str], object]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, word: str):
        found = self.work_out(word)
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_LENGTH:
            self[word] = found
        return found
