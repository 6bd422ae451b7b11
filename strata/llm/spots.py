"""Spot signatures: document fingerprints anchored at common words.

Wherever a common word stands, the next few content words form a chain.  Running prose has such
spots everywhere, while menus and other boilerplate have few, so the set of a document's chains
describes its prose and changes little when other parts are edited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_texts, mix, random_words, word_hashes, words_of

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his i in is it not of on or said she that the there they this
to was were which will with you
als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von war wie zu
au avec ce dans de du elle en est et il la le les mais ne ou par pas pour que qui se sont sur un une
al con del el era las lo los más no para pero por su una y
""".split()

_LETTERS = np.zeros(256, dtype=bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    _LETTERS[ord(_first) : ord(_last) + 1] = True
_LETTERS[0x80:] = True


@dataclass(frozen=True)
class SpotSettings:
    """Content words in a chain, and the anchors."""

    chain: int = 2
    anchors: tuple[str, ...] = tuple(COMMON_WORDS)


def spot_sets(column: pa.Array, settings: SpotSettings = SpotSettings()) -> Iterator[np.ndarray]:
    """Each text's distinct chains as sorted 32-bit hashes.

    Words are runs of letters and digits, A-Z read as a-z.  A text without an anchor, or too short
    for a chain after one, gives the chains after every word, and a shorter one its bytes as a whole; an
    empty or null text gives the empty set.
    """
    listed = next(words_of(pa.array([" ".join(settings.anchors)])))
    common = np.unique(word_hashes(listed, fold_case=True))
    factors = random_words(settings.chain + 1, 53) | np.uint64(1)
    for words in words_of(column, _LETTERS):
        hashes = word_hashes(words, fold_case=True)
        near = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        anchored = common[near] == hashes
        bounds = words.rows
        for row in range(len(words)):
            own, is_anchor = (x[bounds[row] : bounds[row + 1]] for x in (hashes, anchored))
            content, spots = np.flatnonzero(~is_anchor), np.flatnonzero(is_anchor)
            chains = _chains(own, spots, content, factors)
            if not len(chains):
                chains = _chains(own, np.arange(len(own)), np.arange(len(own)), factors)
            if not len(chains) and len(own):
                chains = mix(np.array([np.sum(own * random_words(len(own), 59))]))
            yield np.unique((chains >> np.uint64(32)).astype(np.uint32))


def _chains(own: np.ndarray, spots: np.ndarray, content: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Hash each spot with the content words that follow it."""
    following = np.searchsorted(content, spots, side="right")
    whole = following + len(factors) - 1 <= len(content)
    spots, following = spots[whole], following[whole]
    total = own[spots] * factors[0]
    for k, factor in enumerate(factors[1:]):
        total += own[content[following + k]] * factor
    return mix(total)


def likeness(left: np.ndarray, right: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sets, or 0 where it must lie below ``least``.

    The sizes alone bound the similarity, so sets of too different sizes are not compared.
    Two empty sets are alike.
    """
    small, large = sorted((len(left), len(right)))
    if large == 0:
        return 1.0
    if small < least * large:
        return 0.0
    shared = len(np.intersect1d(left, right, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def _write(chains: np.ndarray) -> str:
    return chains.astype(">u4").tobytes().hex()


def with_next_document(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (doc_id, text) out in descending doc_id so that every task sees neighbours.

    Returns ``block, guest, key, doc_id, text``, partitioned by block and sorted.  A block holds a range of
    doc_ids; its last row is a guest, a copy of the first document of the block after it (of the
    first block, after the last).  Only one number per block reaches the driver, and each text
    moves once.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = 8 * partitions
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cuts = rows.agg(F.percentile_approx("key", [k / blocks for k in range(1, blocks)] or [0.5], 10000)).first()[0] or []
    bounds = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts)))) if cuts else F.array().cast("array<long>")
    rows = rows.withColumn("block", F.size(F.filter(bounds, lambda b: b < F.col("key"))))
    tops = sorted((r.block, r.top) for r in rows.groupBy("block").agg(F.max("key").alias("top")).collect())
    # Descending order: a block's guest is the top of the next lower block, around the ring.
    guests = [(tops[i - 1][1], tops[i][0]) for i in range(len(tops))]
    guests = spark.createDataFrame(guests, "top long, host int")
    hosted = rows.join(F.broadcast(guests), rows["key"] == guests["top"], "left")
    places = F.array(F.struct("block", F.lit(False).alias("guest")), F.struct(F.col("host").alias("block"), F.lit(True).alias("guest")))
    placed = hosted.withColumn("place", F.explode(places)).where("place.block IS NOT NULL")
    return (
        placed.select("place.block", "place.guest", "key", "doc_id", "text")
        .repartition(partitions, "block")
        .sortWithinPartitions("block", "guest", F.desc("key"), "text")
    )


def _describe(settings: SpotSettings):
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("block", "guest", "doc_id", "text"))
            rows = held + [(block, guest, doc, text or "") for block, guest, doc, text in zip(*columns)]
            held = rows[-1:]
            pairs = [
                (i, i + 1) for i in range(len(rows) - 1) if rows[i][0] == rows[i + 1][0] and not rows[i][1]
            ]
            edited = []
            for i, after in pairs:
                text, cut = rows[i][3], len(rows[i][3]) // 3
                edited.append(text[: len(text) - cut] + rows[after][3][:cut])
            own = list(spot_sets(pa.array([r[3] for r in rows], pa.string()), settings))
            changed = list(spot_sets(pa.array(edited, pa.string()), settings))
            out = [
                (
                    rows[i][2], len(rows[i][3]), text, _write(own[i]), _write(new),
                    likeness(own[i], new), likeness(own[i], own[after]),
                )
                for (i, after), text, new in zip(pairs, edited, changed)
            ]
            types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            columns = zip(*out) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def fingerprint_documents(docs: DataFrame, settings: SpotSettings = SpotSettings()) -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they are.

    The edited text has its last third (rounded down, in code points) replaced by the beginning of
    the next document in descending doc_id; the first follows the last.  Returns ``doc_id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited, near_next``: the likeness of a
    document's fingerprint to the edited text's and to the next document's.  Null texts are empty;
    rows without doc_id come last, and rows with one doc_id follow each other by text.
    """
    schema = (
        "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return map_texts(with_next_document(docs), _describe(settings), schema)
