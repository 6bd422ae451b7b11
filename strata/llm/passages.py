"""Remove word passages that occur more than once in a corpus.

A window is a run of consecutive words of one document.  Each window belongs to its anchor, the
short word gram in it with the least hash; equal windows have equal anchors.  Consecutive windows
with one anchor form a segment.

1. Every document's segments are listed and counted by anchor.  A segment whose anchor occurs
   once in the corpus has no repeated window.
2. The others meet in shards by anchor, each different segment once.  A shard puts its segments
   into a compressed FM-index; backward search over its wavelet matrix reports the stretches of
   every segment that match twice or more.
3. An anchor with very many different segments is dealt to several shards.  Windows that one
   shard saw once are then compared between shards by a hash of their words.
4. Documents drop the words that a reported window covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FMIndex, repeated_windows
from strata.llm.text import Words, map_texts, range_hashes, shingle_hashes, word_hashes, words_of
from strata.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class RepeatedPassages:
    """Settings of the search: words in a window, words in an anchor, segments in a shard."""

    window: int = 35
    anchor: int = 8
    shard_segments: int = 8192


def _segments(words: Words, hashes: np.ndarray, settings: RepeatedPassages) -> tuple[np.ndarray, ...]:
    """Row, anchor, first window, number of windows and content hash of all segments of some rows."""
    nothing = np.zeros(0, np.int64)
    windows = len(hashes) - settings.window + 1
    if windows < 1:
        return (nothing,) * 5
    # Keys hold a gram's hash above its place, so the least key is the leftmost least gram.  Only a
    # single text of over 2**24 words leaves fewer bits to the hash.
    bits = np.uint64(max(24, len(hashes).bit_length()))
    grams = shingle_hashes(hashes, settings.anchor)
    keys = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
    span, done = settings.window - settings.anchor + 1, 1
    while 2 * done <= span:
        keys, done = np.minimum(keys[:-done], keys[done:]), 2 * done
    keys = np.minimum(keys[:windows], keys[span - done : span - done + windows])
    row = np.repeat(np.arange(len(words)), np.diff(words.rows))[:windows]
    at = np.flatnonzero(np.arange(windows) + settings.window <= words.rows[row + 1])
    if not len(at):
        return (nothing,) * 5
    row, keys = row[at], keys[at]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])]))
    counts, row, start = np.diff(np.append(first, len(at))), row[first], at[first]
    place = (keys[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    content = range_hashes(hashes, start, start + counts + settings.window - 1)
    return row, grams[place].view(np.int64), start - words.rows[row], counts, content.view(np.int64)


def _list_segments(settings: RepeatedPassages):
    names = ["row", "anchor", "first", "windows", "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                row, *rest = _segments(words, word_hashes(words, fold_case=False), settings)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[words.first_row + row], *rest)], names=names)

    return run


def _cut_segments(settings: RepeatedPassages):
    """Write out the words of the wanted segments of each document."""
    names = ["anchor", "content", "windows", "copies", "parts", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1).to_pylist()
            for words in words_of(batch.column(0)):
                out = []
                for row in range(len(words)):
                    at = words.rows[row]
                    for s in wanted[words.first_row + row]:
                        first = at + s["first"]
                        last = first + s["windows"] + settings.window - 2
                        text = words.data[words.starts[first] : words.ends[last]].tobytes().decode()
                        out.append((s["anchor"], s["content"], s["windows"], s["copies"], s["parts"], text))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    return run


def _search_shard(settings: RepeatedPassages):
    """Report a shard's repeated windows, and what other shards need to know of split anchors.

    ``check`` is null for stretches found repeated.  For split anchors it is the hash of one
    window that this shard saw ``seen`` times (2: twice or more).
    """
    names = ["anchor", "content", "from", "to", "check", "seen"]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("anchor", "ascending"), ("content", "ascending"), ("windows", "ascending")])
        anchors, contents, windows, copies, parts = (
            table.column(n).to_numpy() for n in ("anchor", "content", "windows", "copies", "parts")
        )
        column = table.column("words").combine_chunks()
        groups = list(words_of(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column))
        hashes = np.concatenate([word_hashes(g, fold_case=False) for g in groups])
        lengths = np.concatenate([np.diff(g.rows) for g in groups])
        ends = np.cumsum(lengths)
        begins = ends - lengths
        _, kinds = np.unique(hashes, return_inverse=True)
        # Symbol 0 stands between segments and is in no query.
        symbols = np.insert(kinds + 1, ends, 0)
        shift = np.arange(len(lengths))
        index = FMIndex(symbols)
        once = copies == 1
        found = [(np.flatnonzero(~once), np.zeros((~once).sum(), np.int64), windows[~once] - 1)]
        queries = np.flatnonzero(once)
        for query, first, last in repeated_windows(index, symbols, (begins + shift)[once], (ends + shift)[once], settings.window):
            found.append((queries[query], first, last))
        row, first, last = (np.concatenate(c) for c in zip(*found))
        nothing = np.zeros(len(row), np.int64)
        out = [(anchors[row], contents[row], first, last, nothing, nothing)]
        if (parts > 1).any():
            known = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(known, begins[row] + first, 1)
            np.add.at(known, begins[row] + last + 1, -1)
            known = np.cumsum(known) > 0
            owner = np.repeat(np.arange(len(lengths)), windows)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            split = parts[owner] > 1
            owner, offset = owner[split], offset[split]
            place = begins[owner] + offset
            check = shingle_hashes(hashes, settings.window)[place]
            repeated = known[place]
            _, example = np.unique(check, return_index=True)
            keep = ~repeated
            keep[example] = True
            out.append((anchors[owner], contents[owner], offset, offset, check.view(np.int64), 1 + repeated))
            out[-1] = tuple(c[keep] for c in out[-1])
        a, c, f, t, check, seen = (np.concatenate(x) for x in zip(*out))
        return pa.Table.from_arrays([pa.array(x.astype(np.int64)) for x in (a, c, f, t, check, seen)], names=names)

    return run


def find_repeated_passages(rows: DataFrame, settings: RepeatedPassages = RepeatedPassages()) -> DataFrame:
    """Stretches of repeated windows: ``row, first_word, end_word``.

    ``rows`` has a number ``row`` for each text and the ``text``; equal numbers mean equal rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    listed = map_texts(rows, _list_segments(settings), "row long, anchor long, first long, windows long, content long")
    often = listed.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = listed.join(often, "anchor").checkpoint()
    kinds = found.groupBy("anchor", "content", "windows").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first")).alias("place")
    )
    kinds = kinds.checkpoint()
    per_anchor = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    parts = F.ceil(F.col("kinds") / settings.shard_segments)
    # One kind of segment alone is repeated as a whole if it has copies, and needs no index.
    alone = kinds.join(per_anchor.where("kinds = 1"), "anchor").where("copies > 1")
    alone = alone.select("anchor", "content", F.lit(0).cast("long").alias("from"), (F.col("windows") - 1).alias("to"))
    meeting = kinds.join(per_anchor.where("kinds > 1").select("anchor", parts.alias("parts")), "anchor").checkpoint()
    shards = max(1, -(-meeting.count() // settings.shard_segments))
    wanted = meeting.groupBy(F.col("place.row").alias("row")).agg(
        F.collect_list(F.struct("anchor", "content", "windows", "copies", "parts", F.col("place.first").alias("first"))).alias("wanted")
    )
    cut = (
        rows.join(wanted, "row")
        .select("text", "wanted")
        .mapInArrow(_cut_segments(settings), "anchor long, content long, windows long, copies long, parts long, words string")
    )
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("content"), F.col("parts"))).otherwise(0)
    reported = (
        cut.withColumn("shard", F.pmod(F.xxhash64("anchor", part), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_search_shard(settings), "anchor long, content long, from long, to long, check long, seen long")
        .checkpoint()
    )
    between = reported.where("seen > 0")
    shared = between.groupBy("check").agg(F.sum("seen").alias("n")).where("n > 1").select("check")
    spans = (
        reported.where("seen = 0")
        .unionByName(between.join(shared, "check"))
        .select("anchor", "content", "from", "to")
        .unionByName(alone)
    )
    return found.join(spans, ["anchor", "content"]).select(
        "row",
        (F.col("first") + F.col("from")).alias("first_word"),
        (F.col("first") + F.col("to") + settings.window).alias("end_word"),
    )


def _drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_words", "n_removed", "kept_text"]
    for batch in batches:
        spans = batch.column(2).to_pylist()
        for words in words_of(batch.column(1)):
            counts, removed, texts = [], [], []
            for row in range(len(words)):
                starts, ends = (x[words.rows[row] : words.rows[row + 1]] for x in (words.starts, words.ends))
                text = words.data[starts[0] : ends[-1]].tobytes() if len(starts) else b""
                kept, gone = text.split(), 0
                if found := spans[words.first_row + row]:
                    depth = np.zeros(len(starts) + 1, np.int64)
                    np.add.at(depth, [s["first_word"] for s in found], 1)
                    np.add.at(depth, [s["end_word"] for s in found], -1)
                    left = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                    gone = len(kept) - len(left)
                    kept = [kept[i] for i in left]
                counts.append(len(starts)), removed.append(gone), texts.append(b" ".join(kept))
            part = batch.column(0).slice(words.first_row, len(words))
            yield pa.RecordBatch.from_arrays(
                [part, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=names,
            )


def remove_repeated_passages(docs: DataFrame, settings: RepeatedPassages = RepeatedPassages()) -> DataFrame:
    """Every document without its repeated passages: ``doc_id, n_words, n_removed, kept_text``.

    A word goes when a window over it starts anywhere else too, in the same document or another;
    windows are judged on the given texts.  ``kept_text`` joins the other words with single spaces.
    A null text has no words.  Rows that repeat a text repeat its windows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    spans = find_repeated_passages(rows.select("row", "text"), settings)
    gathered = spans.groupBy("row").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    return (
        rows.join(gathered, "row", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_drop_words, "doc_id long, n_words long, n_removed long, kept_text string")
    )
