"""Near-duplicate documents: MinHash signatures, banding, verification, connected components.

Documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold.  The steps, each a distributed job:

1. Every text becomes its set of shingle hashes and, from many universal hash functions, the
   minima of that set.  Equal sets collapse to one node, so exact copies cost nothing further.
2. Groups of minima (bands) are bucket keys.  Two sets at the threshold share a bucket with a
   probability of ``1 - (1 - t**rows)**bands``, above 0.9999999 with the defaults at t = 0.8.
3. Inside a bucket, packed signatures estimate all similarities.  Members that may be linked, also by
   way of others, form a cluster; only one edge for each member leaves the bucket.
4. A cluster's full sets meet and every pair in it is compared exactly, as one matrix product over
   the shingles that members share.  Again one edge for each linked member is enough.
5. Clusters and components come from alternating large-star and small-star steps.

Buckets and clusters above ``block`` members are split into pairs of blocks, so that no task holds more
than two blocks of one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import connected_components
from strata.llm.text import map_texts, random_words, shingle_sets
from strata.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class NearDuplicates:
    """Settings of the search; similarities are percentages so that comparisons are exact."""

    shingle_words: int = 5
    similarity_percent: int = 80
    minima: int = 256
    bands: int = 32
    band_rows: int = 4
    block: int = 4096
    #: Standard deviations below the threshold at which a signature still counts as a candidate.
    slack: float = 4.2

    def least_agreement(self) -> int:
        """Signature positions (two bits each) that must agree for a full comparison."""
        chance = self.similarity_percent / 100
        chance += (1 - chance) / 4
        spread = (self.minima * chance * (1 - chance)) ** 0.5
        return int(self.minima * chance - self.slack * spread)


def _signatures(settings: NearDuplicates):
    """Map (doc_id, text) to its set's size, identity, packed signature and band keys."""
    factors = (random_words(settings.minima, 31) | np.uint64(1))[:, None]
    terms = random_words(settings.minima, 37)[:, None]
    banded = settings.bands * settings.band_rows
    weights = random_words(banded, 41).reshape(settings.bands, settings.band_rows) | np.uint64(1)
    numbers = random_words(settings.bands, 43)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, packed, keys = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), settings.shingle_words):
                sizes.append(len(shingles))
                if len(shingles) == 0:
                    first.append(0), second.append(0), packed.append(None), keys.append(None)
                    continue
                minima = np.full(settings.minima, (1 << 64) - 1, dtype=np.uint64)
                for at in range(0, len(shingles), 256):
                    block = factors * shingles[None, at : at + 256] + terms
                    np.minimum(minima, block.min(axis=1), out=minima)
                first.append(int(shingles.sum().view(np.int64)))
                second.append(int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum().view(np.int64)))
                bits = (minima >> np.uint64(20)).astype(np.uint8)
                packed.append(np.packbits([bits & 1, bits >> 1 & 1]).tobytes())
                bands = (minima[:banded].reshape(weights.shape) >> np.uint64(8)) * weights
                keys.append((bands.sum(axis=1) + numbers).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(second, pa.int64()),
                    pa.array(packed, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "k1", "k2", "signature", "keys"],
            )

    return run


def _complete_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, dtype=bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            last &= column == column[-1]
        first = int(batch.num_rows - np.argmin(last[::-1])) if not last.all() else 0
        if first == 0 and held:
            same = all(held[-1].column(k)[-1].as_py() == batch.column(k)[-1].as_py() for k in keys)
            if same:
                held.append(batch)
                continue
        if held or first:
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
        held = [batch.slice(first)]
    if held:
        yield pa.Table.from_batches(held)


def _groups(table: pa.Table, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the two sides to compare in each run of equal ``keys`` (the last two: blocks)."""
    columns = [table.column(k).to_numpy() for k in keys]
    change = np.ones(table.num_rows + 1, dtype=bool)
    change[1:-1] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    cuts, side, (*_, low, high) = np.flatnonzero(change), table.column("side").to_numpy(), columns
    for s, e in zip(cuts[:-1], cuts[1:]):
        rows = np.arange(s, e)
        first = rows[side[s:e] == low[s]]
        second = rows[side[s:e] == high[s]]
        if len(first) and len(second) and e - s > 1:
            yield first, second


def _spanning_edges(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tie the nodes that a matrix of links connects to the least of them.

    ``near[i, j]`` links ``left[i]`` to ``right[j]``; the two sides may be the same nodes.
    """
    seen = np.zeros(len(left), dtype=bool)
    for start in np.flatnonzero((near & (left[:, None] != right[None, :])).any(axis=1)):
        if seen[start]:
            continue
        fresh, reached = np.array([start]), np.zeros(len(right), dtype=bool)
        own = np.zeros(len(left), dtype=bool)
        while len(fresh):
            own[fresh] = True
            new = near[fresh].any(axis=0) & ~reached
            reached |= new
            fresh = np.flatnonzero(near[:, new].any(axis=1) & ~own)
        seen |= own
        nodes = np.unique(np.concatenate([left[own], right[reached]]))
        yield nodes[1:], np.full(len(nodes) - 1, nodes[0])


def _edge_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _likely_edges(settings: NearDuplicates):
    """Edges (a, b) between members of a bucket whose signatures agree well enough."""
    least, half = settings.least_agreement(), settings.minima // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_runs(batches, ["key", "low", "high"]):
            nodes, found = table.column("node").to_numpy(), []
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(table.num_rows, -1)
            for first, second in _groups(table, ["key", "low", "high"]):
                near = np.empty((len(first), len(second)), dtype=bool)
                for at in range(0, len(first), 64):
                    differ = signs[first[at : at + 64]][:, None, :] ^ signs[second][None, :, :]
                    differ = np.bitwise_count(differ[..., :half] | differ[..., half:]).sum(axis=2, dtype=np.int64)
                    near[at : at + 64] = settings.minima - differ >= least
                found.extend(_spanning_edges(near, nodes[first], nodes[second]))
            yield _edge_batch(found)

    return run


def _shared_sizes(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of one list with all of another."""
    out = np.zeros((len(first), len(second)), dtype=np.int64)
    both = first + second
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, column, often = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        s, e = np.searchsorted(column, [start, start + 2048])
        holds = np.zeros((len(both), 2048), dtype=np.float32)
        holds[owner[s:e], column[s:e] - start] = 1
        out += (holds[: len(first)] @ holds[len(first) :].T).astype(np.int64)
    return out


def _true_edges(settings: NearDuplicates):
    """Edges (a, b) between members of a cluster whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_runs(batches, ["cluster", "low", "high"]):
            nodes, found = table.column("node").to_numpy(), []
            texts = table.column("text")
            for first, second in _groups(table, ["cluster", "low", "high"]):
                sides = [
                    [s for chunk in texts.take(pa.array(rows)).chunks for s in shingle_sets(chunk, settings.shingle_words)]
                    for rows in (first, second)
                ]
                shared = _shared_sizes(*sides)
                sizes = [np.array([len(s) for s in side]) for side in sides]
                union = sizes[0][:, None] + sizes[1][None, :] - shared
                found.extend(_spanning_edges(100 * shared >= settings.similarity_percent * union, nodes[first], nodes[second]))
            yield _edge_batch(found)

    return run


def _in_blocks(rows: DataFrame, key: str, content: str, settings: NearDuplicates) -> DataFrame:
    """Bring together every two blocks of each group; ``rows`` has ``key``, its size ``n``, and ``node``."""
    blocks = F.ceil(F.col("n") / settings.block).cast("int")
    rows = rows.withColumn("side", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")
    return rows.select(key, low, high, "side", "node", content).repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def near_duplicate_components(docs: DataFrame, settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Each document's component under the near-duplicate links.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its shingle set), ``component_id``
    (least doc_id reachable over links, itself included) and ``kept`` (the row leads its component).

    A null or wordless text has an empty set and is linked with nothing.  A text with fewer words
    than a shingle is one shingle.  Rows that repeat a doc_id are one document: links of any of
    them count for all.  A row without doc_id is linked with nothing, has a null component and is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    schema = "doc_id long, n_shingles long, k1 long, k2 long, signature binary, keys array<long>"
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = map_texts(known, _signatures(settings), schema).checkpoint()

    # Exact copies: the least doc_id of each different set stands for all of them.
    full = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = full.groupBy("k1", "k2", "n_shingles").agg(F.min("doc_id").alias("b"))
    copies = full.select("k1", "k2", "n_shingles", F.col("doc_id").alias("a")).join(leaders, ["k1", "k2", "n_shingles"])
    same = copies.where("a > b").select("a", "b", "k1").distinct().checkpoint()
    # A repeated doc_id may hold several sets, so a set is told apart by its hash as well.
    nodes = full.join(same.select(F.col("a").alias("doc_id"), "k1"), ["doc_id", "k1"], "left_anti")
    nodes = nodes.withColumnRenamed("doc_id", "node")

    banded = nodes.select("node", "k1", F.explode("keys").alias("key")).distinct()
    buckets = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(buckets, "key").join(nodes.select("node", "k1", "signature").dropDuplicates(["node", "k1"]), ["node", "k1"])
    likely = _in_blocks(members, "key", "signature", settings).mapInArrow(_likely_edges(settings), "a long, b long")

    clusters = connected_components(likely).withColumnRenamed("component", "cluster")
    clusters = clusters.unionByName(clusters.select(F.col("cluster").alias("node"), "cluster").distinct())
    clusters = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("n")), "cluster")
    texts = known.withColumnRenamed("doc_id", "node")
    held = _in_blocks(clusters.join(texts, "node"), "cluster", "text", settings)
    links = held.mapInArrow(_true_edges(settings), "a long, b long")

    whole = connected_components(links.unionByName(same.select("a", "b")))
    out = sets.select("doc_id", "n_shingles").join(whole, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def keep_one_per_component(docs: DataFrame, settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """``docs`` with one document of every near-duplicate component: the one with the least doc_id.

    Rows without doc_id stay; of rows that repeat a doc_id, one stays.
    """
    found = near_duplicate_components(docs, settings).where("kept AND doc_id IS NOT NULL")
    chosen = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
