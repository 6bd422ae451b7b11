"""Put documents into an order in which lexically similar ones are close.

A document is the sum of its terms' random directions, rarer terms counting more.  A tree splits a
sample of all documents again and again along the direction in which they differ most, at the place
that gives each side its share.  Equal documents are told apart by a hash, so a large group of copies
spreads over several leaves.  Inside a leaf the sides of fixed planes through its middle order the
documents, so tree and sample need not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_DIRECTIONS = 32
#: Planes that order the documents of one leaf.
_PLANES = 16
#: Weight of the hash: it decides only between documents that are all but equal.
_TIE = 1e-4


@dataclass
class TermStatistics:
    """How many documents there are, their mean length, and how many hold each term."""

    documents: int
    mean_length: float
    holders: np.ndarray

    def rarity(self) -> np.ndarray:
        """BM25's weight of every term."""
        return np.log1p((self.documents - self.holders + 0.5) / (self.holders + 0.5))


def term_directions(statistics: TermStatistics) -> np.ndarray:
    """A random direction for each term, as long as the term is rare; the same in every process."""
    drawn = np.random.default_rng(17).standard_normal((len(statistics.holders), _DIRECTIONS), dtype=np.float32)
    return drawn * statistics.rarity().astype(np.float32)[:, None]


def document_vectors(documents: list[np.ndarray], ties: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """One row per document: its direction, of length 1, and its hash (``ties``, 0 to 1)."""
    out = np.empty((len(documents), _DIRECTIONS + 1), dtype=np.float32)
    for row, ids in enumerate(documents):
        out[row, :-1] = directions[np.unique(ids)].sum(axis=0)
    out[:, :-1] /= np.maximum(np.linalg.norm(out[:, :-1], axis=1, keepdims=True), 1e-9)
    out[:, -1] = _TIE * ties
    return out


class ShardTree:
    """Splits the space of document vectors into ``shards`` parts with about as many documents each."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.directions = np.zeros((max(1, shards - 1), _DIRECTIONS + 1), dtype=np.float32)
        self.borders = np.zeros(len(self.directions), dtype=np.float32)
        # Where each side of a split leads: to another split, or to shard -1 - x.
        self.sides = np.full((len(self.directions), 2), -1, dtype=np.int64)
        self.middles = np.zeros((shards, _DIRECTIONS), dtype=np.float32)
        waiting, splits = [(sample, 0, shards, None)], 0
        while waiting:
            rows, first, count, parent = waiting.pop()
            if parent is not None:
                self.sides[parent] = splits if count > 1 else -1 - first
            if count == 1:
                self.middles[first] = rows[:, :-1].mean(axis=0) if len(rows) else 0
                continue
            self.directions[splits] = _widest(rows)
            places, low = rows @ self.directions[splits], count // 2
            self.borders[splits] = np.quantile(places, low / count) if len(rows) else 0
            right = places > self.borders[splits]
            waiting += [(rows[~right], first, low, (splits, 0)), (rows[right], first + low, count - low, (splits, 1))]
            splits += 1
        self.splits = splits

    def shards_of(self, vectors: np.ndarray) -> np.ndarray:
        """The shard of each document."""
        node = np.zeros(len(vectors), dtype=np.int64) if self.splits else np.full(len(vectors), -1)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.borders[at]
            node[inner] = self.sides[at, right.astype(np.int64)]
        return -1 - node

    def places_of(self, vectors: np.ndarray) -> np.ndarray:
        """A number for each document; similar documents have close numbers."""
        leaf = self.shards_of(vectors)
        planes = np.random.default_rng(19).standard_normal((_DIRECTIONS, _PLANES), dtype=np.float32)
        sides = (vectors[:, :-1] - self.middles[leaf]) @ planes > 0
        return (leaf << _PLANES) + sides @ (1 << np.arange(_PLANES)[::-1])


def _widest(rows: np.ndarray) -> np.ndarray:
    """The direction in which the rows differ most, with the hash added."""
    out = np.zeros(_DIRECTIONS + 1, dtype=np.float32)
    out[-1] = 1
    if len(rows) > 1:
        out[:-1] = np.linalg.eigh(np.cov(rows[:, :-1], rowvar=False))[1][:, -1]
    return out
