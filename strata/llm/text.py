"""Words and shingles of whole texts as 64-bit hashes, computed on Arrow columns.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  All functions work on the UTF-8 bytes of many documents at once, so a
document costs no Python objects and texts of any length are taken whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Texts are taken in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 20
#: Words are hashed in blocks of so many bytes, which bounds the temporary arrays.
BLOCK_BYTES = 1 << 19
#: Rows go to Python in batches of about so many bytes, or one longer row.
BATCH_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C13
_MASK = (1 << 64) - 1


def map_texts(
    rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: object
) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` in batches of about ``BATCH_BYTES``, for the rest of the session.

    Spark's usual batches hold up to 64 MB of text, which both the JVM and Python keep several times.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_EXACT = random_words(256, 11)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """The words of consecutive rows: byte spans, and where each row's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first_row: int

    def __len__(self) -> int:
        """Number of rows."""
        return len(self.rows) - 1


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; nulls count as empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_groups(offsets: np.ndarray, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``most`` bytes each, or one longer row."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def words_of(column: pa.Array, word_bytes: np.ndarray = _IS_WORD) -> Iterator[Words]:
    """Find the words of a string column, group of rows by group of rows.

    ``word_bytes`` marks the 256 byte values that words consist of.
    """
    data, offsets = string_buffers(column)
    for first, last in row_groups(offsets):
        part = data[offsets[first] : offsets[last]]
        begins = offsets[first : last + 1] - offsets[first]
        inside = word_bytes[part]
        edge = np.ones(len(part) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[begins] = True
        cuts = np.flatnonzero(edge)
        starts = cuts[:-1]
        keep = inside[starts] if len(part) else np.zeros(0, dtype=bool)
        starts, ends = starts[keep], cuts[1:][keep]
        yield Words(part, starts, ends, np.searchsorted(starts, begins), first)


def word_hashes(words: Words, fold_case: bool) -> np.ndarray:
    """One 64-bit hash per word; ``fold_case`` treats A-Z as a-z."""
    table = _FOLDED if fold_case else _EXACT
    out = np.empty(len(words.starts), dtype=np.uint64)
    first = 0
    while first < len(out):
        origin = words.starts[first]
        last = int(np.searchsorted(words.ends, origin + BLOCK_BYTES, side="right"))
        last = max(last, first + 1)
        block = words.data[origin : words.ends[last - 1]]
        up, down = _powers(max(BLOCK_BYTES, 1 << (len(block) - 1).bit_length()))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(table[block] * up[: len(block)], out=sums[1:])
        s, e = words.starts[first:last] - origin, words.ends[first:last] - origin
        out[first:last] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words; shorter sequences count as one run."""
    size = min(size, len(hashes))
    if size == 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k, factor in enumerate(random_words(size, 23) | np.uint64(1)):
        total += hashes[k : len(hashes) - size + 1 + k] * factor
    return mix(total)


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash runs of words of any length from the words' hashes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(max(BLOCK_BYTES, 1 << len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct word shingles as sorted hashes, A-Z read as a-z."""
    for words in words_of(column):
        hashes = word_hashes(words, fold_case=True)
        for row in range(len(words)):
            yield np.unique(shingle_hashes(hashes[words.rows[row] : words.rows[row + 1]], size))
