"""Find stretches of words that repeat with a period, and collapse them to one period.

A run is a stretch of words in which words one period apart are equal, at least two periods long, and
which cannot be extended.  The search works on the words of many documents at once:

1. Suffixes are sorted by doubling the compared length.  Blocks of 1, 2, 4, ... words thereby get the
   interval of the suffix array that holds their occurrences.
2. A run of period q holds such a block, no shorter than about a quarter of q, with another occurrence q
   words on.  Range successor queries on a wavelet matrix over the suffix array find the occurrences in
   the four windows that follow the block.  Those of one window form an arithmetic progression.
3. Each distance is a candidate period.  It is extended to both sides by comparing blocks, and the least
   period of every stretch counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import Words, map_texts, mix, random_words, word_hashes, words_of

_WINDOWS = 4


class WaveletMatrix:
    """Order statistics over ranges of an array of numbers below its length, many queries at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, len(values).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(values) // 64 + 1, dtype=np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(raw)] = raw
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.levels.append((bit, packed, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(level: tuple, place: np.ndarray) -> np.ndarray:
        _, packed, before, _ = level
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & mask)

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers at places ``low`` to ``high`` are less than ``bound``."""
        top = 1 << len(self.levels)
        count, capped = np.zeros(len(low), np.int64), np.minimum(bound, top - 1)
        first, last = low, high
        for level in self.levels:
            bit, _, _, zeros = level
            a, b = self._ones(level, first), self._ones(level, last)
            up = (capped >> bit & 1).astype(bool)
            count += np.where(up, (last - b) - (first - a), 0)
            first, last = np.where(up, zeros + a, first - a), np.where(up, zeros + b, last - b)
        return np.where(bound >= top, high - low, count)

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th least number, from 0, at places ``low`` to ``high``."""
        value = np.zeros(len(low), np.int64)
        for level in self.levels:
            bit, _, _, zeros = level
            a, b = self._ones(level, low), self._ones(level, high)
            small = (high - b) - (low - a)
            up = n >= small
            value |= up.astype(np.int64) << bit
            n = np.where(up, n - small, n)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return value


class _Blocks:
    """Ranks of the blocks of 1, 2, 4, ... symbols that start at each place of a text.

    Two places have the same rank at level k when their next 2**k symbols are equal.  A rank is also the
    first place of these blocks in the suffix array ``order``; ``sizes`` tells how many there are.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        order = np.argsort(symbols, kind="stable")
        rank, size = np.empty(n, np.int32), np.empty(n, np.int32)
        self._number(rank, size, order, np.zeros(n, np.int64), symbols[order], None)
        self.ranks, self.sizes = [rank], [size]
        active = np.flatnonzero(size > 1)
        while len(active):
            length = 1 << (len(self.ranks) - 1)
            # A block that occurs twice ends before its document does, so a symbol follows.
            first, second = rank[active].astype(np.int64), rank[active + length].astype(np.int64)
            sort = np.argsort(first * n + second, kind="stable")
            active, first, second = active[sort], first[sort], second[sort]
            rank, size = rank.copy(), size.copy()
            self._number(rank, size, active, first, second, first)
            self.ranks.append(rank), self.sizes.append(size)
            active = active[size[active] > 1]
        self.order = np.empty(n, np.int64)
        self.order[rank] = np.arange(n)

    @staticmethod
    def _number(rank, size, places, first, second, base) -> None:
        """Rank sorted places: equal pairs share the place of their first one in the suffix array."""
        at = np.arange(len(places))
        fresh = np.ones(len(places), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        heads = np.flatnonzero(fresh)
        counts = np.diff(np.append(heads, len(places)))
        if base is not None:
            outer = np.ones(len(places), bool)
            outer[1:] = first[1:] != first[:-1]
            at = base + at - np.maximum.accumulate(np.where(outer, at, 0))
        rank[places] = np.repeat(at[heads], counts)
        size[places] = np.repeat(counts, counts)

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` and ``b`` on are equal."""
        a, b, begun = a.copy(), b.copy(), a
        for level in range(len(self.ranks) - 1, -1, -1):
            step = (self.ranks[level][a] == self.ranks[level][b]).astype(np.int64) << level
            a += step
            b += step
        return a - begun

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` and ``b`` are equal; ``a`` is less than ``b``."""
        a, b, begun = a.copy(), b.copy(), a
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, length = self.ranks[level], 1 << level
            step = ((a >= length) & (rank[np.maximum(a - length, 0)] == rank[np.maximum(b - length, 0)])).astype(np.int64) << level
            a -= step
            b -= step
        return begun - a


def _candidates(blocks: _Blocks, index: WaveletMatrix, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks, and distances at which they occur again within the next windows."""
    length = 1 << level
    place = np.arange(0, len(blocks.order), length)
    place = place[blocks.sizes[level][place] > 1]
    low = blocks.ranks[level][place].astype(np.int64)
    high = low + blocks.sizes[level][place]
    before, all_before = index.below(low, high, place + 1), index.below(low, high, place + 1 + _WINDOWS * length)
    near = all_before > before
    place, low, high, before = place[near], low[near], high[near], before[near]
    if not len(place):
        return place, place
    # The least distance is a period of the stretch around the block; its multiples say nothing new there.
    least = index.nth(low, high, before) - place
    stretch = place + least + blocks.equal_after(place, place + least)
    found = []
    for window in range(_WINDOWS):
        after = index.below(low, high, place + 1 + (window + 1) * length)
        counts = after - before
        some = counts > 0
        first = index.nth(low[some], high[some], before[some])
        step = np.zeros(len(first), np.int64)
        more = counts[some] > 1
        step[more] = index.nth(low[some][more], high[some][more], before[some][more] + 1) - first[more]
        counts = counts[some]
        member = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owner = np.repeat(np.flatnonzero(some), counts)
        distance = np.repeat(first, counts) + member * np.repeat(step, counts) - place[owner]
        known = (distance > least[owner]) & (distance % least[owner] == 0) & (place[owner] + distance + length <= stretch[owner])
        found.append((place[owner[~known]], distance[~known]))
        before = after
    return tuple(np.concatenate(part) for part in zip(*found))


def find_runs(symbols: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and least period of every run of at least ``shortest`` symbols, by start, then period.

    Documents stand one after the other, each followed by a symbol that occurs nowhere else.
    """
    blocks = _Blocks(symbols)
    index = WaveletMatrix(blocks.order)
    found = [np.zeros((0, 3), np.int64)]
    # A run has half its length or more before its last period, and this part holds a whole block.
    for level in range(max(0, ((shortest + 1) // 2 + 1).bit_length() - 2), len(blocks.ranks)):
        place, period = _candidates(blocks, index, level)
        start = place - blocks.equal_before(place, place + period)
        end = place + period + blocks.equal_after(place, place + period)
        long = end - start >= np.maximum(shortest, 2 * period)
        found.append(np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    least = np.ones(len(runs), bool)
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    start, end, period = runs[least].T
    order = np.lexsort([period, start])
    return start[order], (end - start)[order], period[order]


@dataclass(frozen=True)
class Periods:
    """Settings: the fewest words of a run."""

    shortest: int = 12


def _document_runs(words: Words, settings: Periods) -> tuple[np.ndarray, ...]:
    """Row, start within the row, length and period of the runs of some rows."""
    counts = np.diff(words.rows)
    # Each document has words of its own, so documents that resemble each other cost no further sorting.
    symbols = mix(word_hashes(words, fold_case=False) ^ np.repeat(random_words(len(counts), 5), counts))
    ends = np.cumsum(counts)
    symbols = np.insert(symbols, ends, random_words(len(counts), 6))
    start, length, period = find_runs(symbols, settings.shortest)
    begins = ends - counts + np.arange(len(counts))
    row = np.searchsorted(begins, start, side="right") - 1
    return row, start - begins[row], length, period


def _collapse(settings: Periods):
    names = ["doc_id", "n_words", "runs", "collapsed_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                row, start, length, period = _document_runs(words, settings)
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, words.rows[row] + start + period, 1)
                np.add.at(depth, words.rows[row] + start + length, -1)
                kept = np.cumsum(depth[:-1]) == 0
                texts = []
                for at in range(len(words)):
                    first, last = words.rows[at], words.rows[at + 1]
                    found = words.data[words.starts[first] : words.ends[last - 1]].tobytes().split() if last > first else []
                    if not kept[first:last].all():
                        found = [found[i] for i in np.flatnonzero(kept[first:last])]
                    texts.append(b" ".join(found))
                offsets = np.searchsorted(row, np.arange(len(words) + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first_row, len(words)),
                        pa.array(np.diff(words.rows)),
                        pa.ListArray.from_arrays(pa.array(offsets), runs),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    names=names,
                )

    return run


def collapse_periodic_runs(docs: DataFrame, settings: Periods = Periods()) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with its runs and without their repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (start as a word number from 0, length, period; by start, then
    period) and ``collapsed_text``: the words outside every run's part after its first period, joined by
    single spaces.  Words are compared exactly.  A null text has no words.  Repeated rows are treated alike,
    other columns are ignored, and an empty table gives no rows.  Documents are independent: no shuffle.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(
        known,
        _collapse(settings),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string",
    )
