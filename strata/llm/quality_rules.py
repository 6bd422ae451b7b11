"""Quality rules: plain text statistics, and how much a text resembles trusted documents.

Resemblance is the log-likelihood ratio of a text's hashed byte n-grams between two
multinomials, one counted over trusted documents and one over the whole corpus, divided by the
number of n-grams.  Both give every language the same weight.  A text stays when the trusted
distribution explains it about as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_texts, row_groups, shingle_hashes, string_buffers, word_hashes, words_of
from strata.session import ensure_checkpoint_dir

#: A task holds the counts of about so many strata at once.
_HELD_STRATA = 32
_IS_SYMBOL = np.zeros(256, dtype=np.int64)
_IS_SYMBOL[list(b"#*$%&|<>")] = 1


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Settings of the rules."""

    gram: int = 4
    bucket_bits: int = 16
    #: Below 0, as the corpus counts hold each text itself and the trusted ones mostly do not.
    least_ratio: float = -0.03
    #: Columns whose values have n-grams of their own; those that the documents lack are left out.
    strata: tuple[str, ...] = ("lang",)
    least_words: int = 20
    repeat_window: int = 8
    most_repeat_percent: int = 30


def _buckets(data: np.ndarray, rules: QualityRules) -> np.ndarray:
    """The bucket of the n-gram at each byte."""
    places = max(0, len(data) - rules.gram + 1)
    value = np.zeros(places, dtype=np.uint64)
    for k in range(rules.gram):
        value = value << np.uint64(8) | data[k : k + places]
    return (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - rules.bucket_bits)).astype(np.int64)


def _inner(offsets: np.ndarray, rules: QualityRules) -> tuple[np.ndarray, np.ndarray]:
    """First and end place of the n-grams that lie within each row."""
    return offsets[:-1], np.maximum(offsets[1:] - rules.gram + 1, offsets[:-1])


def _count_buckets(rules: QualityRules):
    """Occurrences of each n-gram bucket per stratum: in all rows, and in trusted ones."""
    size = 1 << rules.bucket_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def listed() -> Iterator[pa.RecordBatch]:
            for name, (rest, good) in totals.items():
                used = np.flatnonzero(rest + good)
                columns = [pa.array([name] * len(used), pa.string()), *map(pa.array, (used, (rest + good)[used], good[used]))]
                yield pa.RecordBatch.from_arrays(columns, names=["stratum", "bucket", "corpus", "trusted"])
            totals.clear()

        for batch in batches:
            data, offsets = string_buffers(batch.column(0))
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            strata = batch.column(2).dictionary_encode()
            names, codes = strata.dictionary.to_pylist(), strata.indices.to_numpy()
            for first, last in row_groups(offsets):
                found = _buckets(data[offsets[first] : offsets[last]], rules)
                begins, ends = _inner(offsets[first : last + 1] - offsets[first], rules)
                here, side = np.unique(codes[first:last], return_inverse=True)
                side = 2 * side + good[first:last]
                lengths = ends - begins
                place = np.arange(lengths.sum()) + np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)
                counts = np.bincount(np.repeat(side, lengths) * size + found[place], minlength=2 * len(here) * size)
                for code, both in zip(here, counts.reshape(-1, 2, size)):
                    totals[names[code]] = totals.get(names[code], 0) + both
            if len(totals) > _HELD_STRATA:
                yield from listed()
        yield from listed()

    return run


def ngram_ratios(docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket: trusted documents against the whole corpus.

    ``trusted`` lists the doc_ids of trusted documents.  Each stratum (language) weighs as much among
    the trusted documents as in the corpus, so a language is not rated by how many of its documents
    are trusted.  Its trusted counts are smoothed towards its share of the corpus: the fewer trusted
    documents it has, the closer its ratios are to zero.  Copies of a text under several doc_ids
    count once, and are trusted if one of them is.  The result has one number per bucket, however
    large the corpus is.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = 1 << rules.bucket_bits
    strata = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rules.strata if c in docs.columns]
    known = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.concat_ws("\n", *strata).alias("stratum"))
    known = known.withColumn("content", F.xxhash64("text"))
    # The lists of trusted and of different documents grow with the corpus, so they are never broadcast.
    chosen = trusted.select(F.col("doc_id").alias("__trusted")).where("__trusted IS NOT NULL").distinct().hint("merge")
    marked = known.select("doc_id", "content").join(chosen, F.col("doc_id") == F.col("__trusted"), "left")
    different = marked.groupBy("content").agg(
        F.min("doc_id").alias("__first"), F.max(F.col("__trusted").isNotNull()).alias("good")
    )
    once = F.col("doc_id").eqNullSafe(F.col("__first")) & (known["content"] == different["content"])
    texts = known.join(different.hint("merge"), once).select("text", "good", "stratum")
    schema = "stratum string, bucket long, corpus long, trusted long"
    counts = map_texts(texts, _count_buckets(rules), schema).groupBy("stratum", "bucket")
    counts = counts.agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).checkpoint()

    whole = counts.groupBy("stratum").agg(F.sum("corpus").alias("all_corpus"), F.sum("trusted").alias("all_trusted"))
    expected = (F.col("all_corpus") * F.col("trusted") + size * F.col("corpus")) / (F.col("all_trusted") + size)
    sums = counts.join(whole, "stratum").groupBy("bucket").agg(F.sum("corpus"), F.sum(expected.cast("double")))
    ratios = np.zeros(size)
    for bucket, corpus, good in sums.collect():
        ratios[bucket] = np.log(good / corpus)
    return ratios


def _repeated_words(hashes: np.ndarray, size: int) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the text."""
    if len(hashes) <= size:
        return 0
    _, which, counts = np.unique(shingle_hashes(hashes, size), return_inverse=True, return_counts=True)
    often = counts[which] > 1
    if not often.any():
        return 0
    depth = np.zeros(len(hashes) + 1, dtype=np.int64)
    depth[: len(often)] += often
    depth[size : size + len(often)] -= often
    return int((np.cumsum(depth[:-1]) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(text: pa.Array, ratios: np.ndarray, rules: QualityRules) -> np.ndarray:
    """One row of statistics for each text: the columns of ``STATISTICS``, then the mean ratio."""
    out = [np.zeros((0, len(STATISTICS) + 1))]
    for words in words_of(text):
        _, offsets = string_buffers(text.slice(words.first_row, len(words)))
        data, rows = words.data, words.rows
        hashes = word_hashes(words, fold_case=False)
        # Code points begin at bytes that do not continue a character; white space is ASCII.
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(begun[words.ends] - begun[words.starts])])
        symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])
        found = np.concatenate([[0.0], np.cumsum(ratios[_buckets(data, rules)])])
        begins, ends = (np.minimum(x, len(found) - 1) for x in _inner(offsets, rules))
        whole = data.tobytes()
        lines = [_repeated_lines(whole[s:e]) for s, e in zip(offsets[:-1], offsets[1:])]
        repeats = [_repeated_words(hashes[s:e], rules.repeat_window) for s, e in zip(rows[:-1], rows[1:])]
        ratio = (found[ends] - found[begins]) / np.maximum(1, ends - begins)
        out.append(np.column_stack([np.diff(rows), np.diff(chars[rows]), np.diff(symbols[offsets]), lines, repeats, ratio]))
    return np.concatenate(out)


def _verdict(table: np.ndarray, rules: QualityRules) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the plain rules, and which pass everything."""
    words, repeated, ratio = table[:, 0], table[:, 4], table[:, 5]
    failed = (words < rules.least_words) | (100 * repeated > rules.most_repeat_percent * words)
    return failed, ~failed & (ratio >= rules.least_ratio)


def apply_quality_rules(docs: DataFrame, ratios: np.ndarray, rules: QualityRules = QualityRules()) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text), each read whole.

    Returns ``doc_id``, the columns of ``STATISTICS``, ``base_failed`` (too few words, or too many in
    repeated windows), ``kept`` and ``ratio`` (mean log-likelihood ratio, 0 for texts shorter than an
    n-gram).  A null text is empty.
    """
    names = ["doc_id", *STATISTICS, "base_failed", "kept", "ratio"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _measure(batch.column(1), ratios, rules)
            counts = [pa.array(table[:, k].astype(np.int64)) for k in range(len(STATISTICS))]
            verdict = map(pa.array, _verdict(table, rules))
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *verdict, pa.array(table[:, -1])], names=names)

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = ", ".join(f"{n} long" for n in STATISTICS)
    return map_texts(known, run, f"doc_id long, {counts}, base_failed boolean, kept boolean, ratio double")


def keep_good_documents(docs: DataFrame, ratios: np.ndarray, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass all quality rules, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, kept = _verdict(_measure(batch.column(at), ratios, rules), rules)
            yield batch.filter(pa.array(kept))

    return map_texts(docs, run, docs.schema)
