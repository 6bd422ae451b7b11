"""A compressed full-text index over word sequences: wavelet matrix and backward search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Order suffixes by at least this many symbols more than the longest search needs to tell apart.
_SORTED_SYMBOLS = 64


def _suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols, by doubling the ranked length."""
    rank, length, n = symbols.astype(np.int64), 1, len(symbols)
    order = np.argsort(rank, kind="stable")
    while length < depth:
        follow = np.zeros(n, dtype=np.int64)
        follow[: n - length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        fresh = np.empty(n, dtype=np.int64)
        fresh[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        rank, length = fresh, 2 * length
        if rank.max() == n - 1:
            break
    return order


class FMIndex:
    """Counts occurrences of symbol sequences in a text of symbols 0, 1, 2, ...

    The Burrows-Wheeler transform of the text is kept as a wavelet matrix: one packed bit per
    symbol and level, with a running count for each 64 bits.
    """

    def __init__(self, symbols: np.ndarray, depth: int = _SORTED_SYMBOLS):
        transform = symbols[_suffix_order(symbols, depth) - 1]
        kinds = int(symbols.max()) + 1
        self.size = len(symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])[:-1]
        self.levels = []
        for bit in range(max(1, (kinds - 1).bit_length()) - 1, -1, -1):
            ones = (transform >> bit & 1).astype(bool)
            packed = np.zeros(self.size // 64 + 1, dtype=np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(raw)] = raw
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.levels.append((bit, packed, counts, self.size - int(ones.sum())))
            transform = np.concatenate([transform[~ones], transform[ones]])
        # Where each symbol's run begins after the last level.
        begins = np.zeros(kinds, dtype=np.int64)
        found, at = np.unique(transform, return_index=True)
        begins[found] = at
        self.begins = begins

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one symbol before each pattern; patterns are given by their suffix intervals."""
        places = np.stack([low, high])
        for bit, packed, counts, zeros in self.levels:
            word = places >> 6
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(packed[word] & mask)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        low, high = places - self.begins[symbols] + self.before[symbols]
        return low, high


def repeated_windows(
    index: FMIndex, symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find the windows of ``width`` symbols that the index holds twice or more.

    Queries are the stretches ``begins`` to ``ends`` of ``symbols``; all advance together, one
    backward step at a time.  Yields (query, first window, last window), counted from 0 within
    each query.  A search that dies at a place rules out every window over that place, so unique
    text is skipped nearly a window at a time; a search over a longer stretch that survives
    settles all its windows at once.
    """
    query = np.flatnonzero(ends - begins >= width)
    start, reach = begins[query].copy(), ends[query] - begins[query] - width
    stop = ends[query]
    end = start + width + reach
    place = end.copy()
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.size, np.int64)
    while len(query):
        place -= 1
        low, high = index.extend(symbols[place], low, high)
        alive = high - low > 1
        won = alive & (place == start)
        if won.any():
            yield query[won], start[won] - begins[query[won]], end[won] - width - begins[query[won]]
        lost = ~alive
        if not (won.any() or lost.any()):
            continue
        single = end - start == width
        # After a loss on a longer stretch, its first window is tried alone; otherwise move on.
        longer = lost & ~single
        reach = np.where(longer, 0, np.where(won, 2 * (end - start - width) + 1, reach))
        start = np.where(won, end - width + 1, np.where(lost & single, place + 1, start))
        # A loss beyond the first window's start also rules out what lies over it.
        anew = won | lost
        end = np.where(anew, np.minimum(start + width + reach, stop), end)
        place = np.where(anew, end, place)
        low, high = np.where(anew, 0, low), np.where(anew, index.size, high)
        keep = start + width <= stop
        if not keep.all():
            query, start, stop, end, place, low, high, reach = (
                x[keep] for x in (query, start, stop, end, place, low, high, reach)
            )
