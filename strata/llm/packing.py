"""Pack documents into fixed token windows next to lexically similar ones.

Documents are sorted so that lexically similar ones are close, and each run of ``shard_documents`` of them
is a shard; so neighbours meet however many shards there are.  Each shard builds a BM25 inverted index over the token ids of its documents, with the
term statistics of the whole corpus.  A seed document opens a window, its most telling terms query the index, and
the best unused neighbours fill what is left; the last one is cut at the border and its rest opens
the next window.  Every token lies in exactly one piece, and only a shard's last tokens fail to
fill a window: they form sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.lexical_shards import ShardTree, TermStatistics, document_vectors, term_directions
from strata.llm.text import map_texts, word_hashes, words_of
from strata.session import fresh_dir


@dataclass(frozen=True)
class Packing:
    """Settings of the packing."""

    window: int = 4096
    end_of_text: int = 2
    shard_documents: int = 2048
    #: The tree that sorts documents has at most so many leaves, each made from so many sampled documents.
    leaves: int = 1024
    sampled_documents: int = 32
    query_terms: int = 48
    saturation: float = 1.2
    length_weight: float = 0.75
    #: Words whose token ids a Python worker remembers at most; beyond that it starts anew.
    remembered_words: int = 1_000_000


_PUNCTUATED = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]+)")


class WordIds:
    """Token ids of whole batches of texts, put together from the ids of their words.

    Holds for tokenizers that drop white space, as their tokens never span two words.  Words are known by
    their 64-bit hashes: a table has one place for each value of a hash's last bits, and words whose place
    is taken stand in a sorted list.  Words that differ only in what the tokenizer ignores (case) share
    their ids, and those that it splits after their letters (punctuation) share the work; a sample word
    tells whether it does.
    """

    def __init__(self, path: str, settings: Packing):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = _id_type(self.tokenizer.get_vocab_size())
        plain = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.folds = plain("Word") == plain("word")
        self.splits = plain("word.,") == plain("word") + plain(".,")
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.settings = settings
        self._forget()

    def _forget(self) -> None:
        places = 1 << max(10, (2 * self.settings.remembered_words).bit_length())
        self.hashes, self.numbers = np.zeros(places, np.uint64), np.full(places, -1, np.int32)
        self.more_hashes, self.more_numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.parts: dict[bytes, bytes] = {}
        # Word 0 is the end of a text.
        self.ids, self.begins = np.array([self.settings.end_of_text], self.kind), np.array([0, 1], np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 if it is not known."""
        place = (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        found = np.where(self.hashes[place] == hashes, self.numbers[place], -1)
        if len(self.more_hashes):
            rest = np.flatnonzero(found < 0)
            at = np.minimum(np.searchsorted(self.more_hashes, hashes[rest]), len(self.more_hashes) - 1)
            found[rest] = np.where(self.more_hashes[at] == hashes[rest], self.more_numbers[at], -1)
        return found

    def _learn(self, words: list[bytes], hashes: np.ndarray) -> None:
        cut = [m.groups() if self.splits and (m := _PUNCTUATED.fullmatch(w)) else (w,) for w in words]
        missing = list({p for parts in cut for p in parts if p not in self.parts})
        found = self.tokenizer.encode_batch_fast([p.decode() for p in missing], add_special_tokens=False)
        self.parts.update((p, array(self.kind.char, e.ids).tobytes()) for p, e in zip(missing, found))
        ids = [b"".join(map(self.parts.__getitem__, parts)) for parts in cut]
        numbers = np.arange(len(self.begins) - 1, len(self.begins) - 1 + len(words), dtype=np.int32)
        ends = np.cumsum([len(i) // self.kind.itemsize for i in ids], dtype=np.int64) + len(self.ids)
        self.begins, self.ids = np.append(self.begins, ends), np.append(self.ids, np.frombuffer(b"".join(ids), self.kind))
        place = (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        # Of words that want the same free place the first gets it.
        first = np.zeros(len(words), bool)
        first[np.unique(place, return_index=True)[1]] = True
        first &= self.numbers[place] < 0
        self.hashes[place[first]], self.numbers[place[first]] = hashes[first], numbers[first]
        more = np.append(self.more_hashes, hashes[~first])
        order = np.argsort(more)
        self.more_hashes, self.more_numbers = more[order], np.append(self.more_numbers, numbers[~first])[order]

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, with the end of the text."""
        for words in words_of(texts):
            data = words.data.tobytes()
            # Folding A-Z must not turn ordinary text into a special token.
            folds = self.folds and not any(token in data.lower() for token in self.special)
            hashes = word_hashes(words, fold_case=folds)
            numbers = self._find(hashes)
            if (numbers < 0).any():
                if len(self.begins) > self.settings.remembered_words:
                    self._forget()
                    numbers = self._find(hashes)
                unknown = np.flatnonzero(numbers < 0)
                new, at = np.unique(hashes[unknown], return_index=True)
                spelled = [data[words.starts[i] : words.ends[i]] for i in unknown[at]]
                self._learn([w.lower() for w in spelled] if folds else spelled, new)
                numbers[unknown] = self._find(hashes[unknown])
            numbers = np.insert(numbers, words.rows[1:], 0)
            begins = self.begins[numbers]
            ends = np.cumsum(self.begins[numbers + 1] - begins)
            lengths = np.diff(ends, prepend=0)
            ids = self.ids[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1])]
            last = ends[words.rows[1:] + np.arange(len(words))]
            yield from np.split(ids, last[:-1])


@lru_cache(maxsize=1)
def _word_ids(path: str, settings: Packing) -> WordIds:
    """Lives as long as the Python worker and serves all its tasks."""
    return WordIds(path, settings)


def _id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def token_rows(docs: DataFrame, tokenizer_file: str, settings: Packing = Packing()) -> DataFrame:
    """Tokenize whole texts and cut off full windows: ``doc_id, start, length, doc_tokens, crc, ids``.

    A document's ids are its text's, then the end-of-text id; a null text is empty.  Full windows
    come with their checksum and without ids, as nothing can be added to them; the last row of a
    document holds the ids that do not fill a window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer_file, settings)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), known.of(batch.column(1))):
                whole = len(ids) - len(ids) % settings.window
                for at in range(0, whole, settings.window):
                    rows.append((doc, at, settings.window, len(ids), _crc(ids[at : at + settings.window]), None))
                if whole < len(ids):
                    rows.append((doc, whole, len(ids) - whole, len(ids), None, ids[whole:].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ROW.types)] if rows else [pa.array([], t) for t in _ROW.types], schema=_ROW)

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(known, run, "doc_id long, start long, length long, doc_tokens long, crc long, ids binary")


_ROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("crc", pa.int64()), ("ids", pa.binary())])


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


class LexicalIndex:
    """BM25 over the token ids of one shard's documents, by default with their own term statistics."""

    def __init__(self, documents: list[np.ndarray], settings: Packing, corpus: TermStatistics | None = None):
        self.settings, self.size = settings, len(documents)
        lengths = np.array([len(d) for d in documents], dtype=np.float64)
        owner = np.repeat(np.arange(self.size, dtype=np.int64), lengths.astype(np.int64))
        joined = np.concatenate(documents).astype(np.int64) * self.size + owner
        pairs, often = np.unique(joined, return_counts=True)
        terms, self.owner = np.divmod(pairs, self.size)
        self.terms, self.begins, found = np.unique(terms, return_index=True, return_counts=True)
        self.ends = self.begins + found
        corpus = corpus or TermStatistics(self.size, lengths.mean(), np.bincount(terms))
        rarity = corpus.rarity()[self.terms]
        norm = 1 - settings.length_weight + settings.length_weight * lengths / corpus.mean_length
        self.weights = often * (settings.saturation + 1) / (often + settings.saturation * norm[self.owner])
        self.weights *= np.repeat(rarity, found)
        self.telling = np.where(found > 1, rarity, 0)

    def order(self, document: np.ndarray) -> Iterator[int]:
        """All documents of the shard, the most similar to this one first.

        The most telling terms rank the documents that they reach, all other terms the rest.
        """
        scores = self.scores(document, slice(self.settings.query_terms))
        ranked = np.argsort(-scores, kind="stable")
        reached = np.count_nonzero(scores)
        yield from ranked[:reached].tolist()
        others = self.scores(document, slice(self.settings.query_terms, None))[ranked[reached:]]
        yield from ranked[reached:][np.argsort(-others, kind="stable")].tolist()

    def scores(self, document: np.ndarray, chosen: slice) -> np.ndarray:
        """Similarity of every document of the shard to this one, by some of its terms, the most telling first."""
        places = np.searchsorted(self.terms, np.unique(document))
        places = places[np.argsort(-self.telling[places], kind="stable")[chosen]]
        places = places[self.telling[places] > 0]
        if not len(places):
            return np.zeros(self.size)
        spans = [slice(b, e) for b, e in zip(self.begins[places], self.ends[places])]
        owners, weights = (np.concatenate([x[s] for s in spans]) for x in (self.owner, self.weights))
        return np.bincount(owners, weights=weights, minlength=self.size)


def fill_windows(
    documents: list[np.ndarray], settings: Packing, corpus: TermStatistics | None = None
) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of one shard, each a list of pieces (document, first id, end)."""
    index = LexicalIndex(documents, settings, corpus)
    begun, free = np.zeros(len(documents), dtype=np.int64), np.ones(len(documents), dtype=bool)
    lengths = np.array([len(d) for d in documents])
    waiting = iter(np.argsort(-lengths, kind="stable").tolist())
    left, seed = int(lengths.sum()), None
    while left:
        room = min(settings.window, left)
        if room < settings.window:
            room = 1 << (room.bit_length() - 1)
        if seed is None:
            seed = next(d for d in waiting if free[d])
        window, order = [], None
        while room:
            take = min(room, lengths[seed] - begun[seed])
            window.append((seed, int(begun[seed]), int(begun[seed] + take)))
            begun[seed] += take
            room, left = room - int(take), left - int(take)
            if begun[seed] < lengths[seed]:
                break
            free[seed] = False
            if order is None:
                order = index.order(documents[seed])
            if left and room:
                seed = next(d for d in order if free[d])
        if not free[seed]:
            seed = None
        yield window


def _ids_of(lengths: pa.Array, ids: pa.Array) -> list[np.ndarray]:
    """Token ids of rows that ``token_rows`` made."""
    return [np.frombuffer(b, "<u4" if len(b) == 4 * n else "<u2") for n, b in zip(lengths.to_pylist(), ids.to_pylist())]


def term_statistics(rest: DataFrame, vocabulary: int) -> TermStatistics:
    """Term statistics of all rows with ``length, ids``; their size is that of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in _ids_of(batch.column(0), batch.column(1)):
                holders[np.unique(ids)] += 1
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holders[used])], names=["term", "holders"])

    documents, tokens = rest.agg(F.count("*"), F.sum("length")).first()
    holders = np.zeros(vocabulary, dtype=np.int64)
    for term, found in map_texts(rest.select("length", "ids"), count, "term long, holders long").groupBy("term").sum("holders").collect():
        holders[term] = found
    return TermStatistics(documents, (tokens or 0) / max(1, documents), holders)


def _with_places(rest: DataFrame, corpus: TermStatistics, settings: Packing) -> DataFrame:
    """Append ``place`` to rows of ``token_rows`` that have ids: similar documents have close places."""
    leaves = min(settings.leaves, -(-corpus.documents // settings.shard_documents))
    names = rest.columns
    tie = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(1 << 20)) / (1 << 20)

    def vectors(batch: pa.RecordBatch, directions: np.ndarray) -> np.ndarray:
        documents = _ids_of(batch.column(names.index("length")), batch.column(names.index("ids")))
        return document_vectors(documents, batch.column(len(names)).to_numpy(), directions)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = term_directions(corpus)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors(batch, directions)], pa.binary())], names=["vector"])

    rows = rest.withColumn("tie", tie)
    # Another hash than the one that breaks ties, which must be spread evenly in the sample.
    share = min(1.0, leaves * settings.sampled_documents / max(1, corpus.documents))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(1), "doc_id", "start"), F.lit(1 << 40)) < share * (1 << 40))
    seen = [np.frombuffer(r.vector, np.float32) for r in map_texts(chosen, sample, "vector binary").collect()]
    tree = ShardTree(np.array(seen, np.float32).reshape(len(seen), -1), leaves) if seen else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = term_directions(corpus)
        for batch in batches:
            places = tree.places_of(vectors(batch, directions)) if tree else np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(places)], names=[*names, "place"])

    return map_texts(rows, place, rest.withColumn("place", F.lit(0).cast("long")).schema)


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows in runs of ``size``; the last run is shorter."""
    waiting, rows = [], 0
    for batch in batches:
        while rows + batch.num_rows >= size:
            yield pa.Table.from_batches([*waiting, batch.slice(0, size - rows)])
            batch, waiting, rows = batch.slice(size - rows), [], 0
        if batch.num_rows:
            waiting.append(batch)
            rows += batch.num_rows
    if rows:
        yield pa.Table.from_batches(waiting)


def pack_documents(docs: DataFrame, tokenizer_file: str, settings: Packing = Packing()) -> DataFrame:
    """Pack every token of ``docs`` (doc_id, text) into sequences of at most one window.

    Returns one row per piece: ``doc_id, start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (over the ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps).  Rows that repeat a
    document are packed each; a null or empty text is its end-of-text id alone.
    """
    from tokenizers import Tokenizer

    # Stored, as tokenizing costs more than all that follows and the ids are read several times.
    path = fresh_dir(docs.sparkSession, "token-ids")
    token_rows(docs, tokenizer_file, settings).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    rest = rows.where("ids IS NOT NULL")
    corpus = term_statistics(rest, Tokenizer.from_file(tokenizer_file).get_vocab_size() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << _SHARD_BITS
        for number, shard in enumerate(_shards(batches, settings.shard_documents)):
            if number >> _SHARD_BITS:
                raise ValueError("Too many documents in one partition; raise spark.sql.shuffle.partitions")
            ids = _ids_of(shard.column("length"), shard.column("ids"))
            doc, start, tokens = (shard.column(n).to_pylist() for n in ("doc_id", "start", "doc_tokens"))
            pieces = []
            for sequence, window in enumerate(fill_windows(ids, settings, corpus), task + number << 32):
                offset = 0
                for d, s, e in window:
                    pieces.append((doc[d], start[d] + s, e - s, _crc(ids[d][s:e]), tokens[d], sequence, offset))
                    offset += e - s
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], names=_PIECE)

    order = ["place", "doc_id", "start", "length"]
    placed = _with_places(rest, corpus, settings).repartitionByRange(*order).sortWithinPartitions(*order)
    packed = map_texts(placed, run, ", ".join(f"{name} long" for name in _PIECE))
    # Full windows are sequences of their own, numbered after all others.
    alone = F.lit(1 << 62) + F.monotonically_increasing_id()
    full = rows.where("ids IS NULL").withColumn("sequence_id", alone).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(full.withColumnRenamed("crc", "ids_crc32").select(*_PIECE))


_PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
#: A sequence's number holds those of its task, of the shard in the task, and of the sequence in the shard.
_SHARD_BITS = 13
