"""Mix document sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots of equal word counts.  Slot ``k`` falls on the point
``k * golden ratio modulo 1``; the sources' cumulative target shares cut that line into one
stretch per source.  Every source therefore turns up evenly all along the sequence, and after
any number of slots each is within a few slots of its share.  A source's ``j``-th slot takes the
``j``-th block of its shuffled documents, beginning anew when they are used up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import words_of
from strata.session import ensure_checkpoint_dir

_GOLDEN = 0x9E3779B97F4A7C15  # the golden ratio's fraction, times 2**64


@dataclass(frozen=True)
class MixPlan:
    """Settings of the mix.  Sources take ``weights`` in turn, by their names' code points."""

    weights: tuple[int, ...] = (1, 2, 3)
    most_repeats: int = 3
    slot_words: int = 64
    slots_per_task: int = 1 << 16
    shuffle_buckets: int = 1024


def count_words(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Target words of every source: ``source_no, source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  All sources together get as many words as they hold,
    shared by weight; no target exceeds ``most_repeats`` times its source, and the excess goes to
    the others by weight.  The level at which that settles is found among the sources ordered by
    how soon they fill up.  One row per source is handled here, not the documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1).alias("source_no")
    ranked = totals.select(turn, "source", "source_size").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, plan.weights)), F.col("source_no") % len(plan.weights) + 1).cast("double")
    )
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    full = plan.most_repeats * F.col("source_size")
    everything = F.sum("source_size").over(Window.partitionBy())
    levelled = ranked.withColumn(
        "level",
        (everything - plan.most_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / F.sum("weight").over(onward),
    )
    first = F.min(
        F.when(F.col("level") * F.col("weight") <= full, F.struct(F.col("source_size") / F.col("weight"), "source_no", "level"))
    ).over(Window.partitionBy())
    return levelled.withColumn("settled", first["level"]).select(
        "source_no", "source", "source_size", F.least(full.cast("double"), F.col("settled") * F.col("weight")).alias("target")
    )


def _slot_sources(chunk: int, slots: int, per_task: int, bounds: np.ndarray) -> np.ndarray:
    """The source number of each slot of one chunk of the schedule."""
    places = np.arange(chunk * per_task, min(slots, (chunk + 1) * per_task), dtype=np.uint64)
    return np.searchsorted(bounds, places * np.uint64(_GOLDEN), side="right")


def slot_schedule(targets: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as slots: ``slot, source_no, block`` (the slot's rank within its source, from 0).

    The driver holds one share per source.  Slots are dealt out in chunks; each chunk counts its
    sources, running totals of the counts tell each chunk where its ranks begin.
    """
    spark = targets.sparkSession
    wanted = [(r.source_no, r.target) for r in targets.select("source_no", "target").orderBy("source_no").collect()]
    total = sum(target for _, target in wanted)
    slots = -(-round(total) // plan.slot_words)
    shares = np.cumsum([target for _, target in wanted]) / max(total, 1)
    bounds = np.minimum(shares[:-1] * 2.0**64, 2.0**64 - 2048).astype(np.uint64)
    per_task = plan.slots_per_task

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.column(0).to_pylist():
                numbers, found = np.unique(_slot_sources(chunk, slots, per_task, bounds), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(numbers), pa.int64()), pa.array(numbers, pa.int64()), pa.array(found, pa.int64())],
                    names=["chunk", "source_no", "n"],
                )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, begins in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                numbers = _slot_sources(chunk, slots, per_task, bounds)
                order = np.argsort(numbers, kind="stable")
                ranks = np.empty(len(numbers), dtype=np.int64)
                kinds, at, found = np.unique(numbers[order], return_index=True, return_counts=True)
                start = np.array([dict((b["source_no"], b["before"]) for b in begins)[k] for k in kinds.tolist()])
                ranks[order] = np.arange(len(numbers)) + np.repeat(start - at, found)
                slot = np.arange(len(numbers)) + chunk * per_task
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot), pa.array(numbers.astype(np.int64)), pa.array(ranks)], names=["slot", "source_no", "block"]
                )

    chunks = spark.range(-(-slots // per_task)).withColumnRenamed("id", "chunk")
    counts = chunks.mapInArrow(count, "chunk long, source_no long, n long")
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("chunk", F.struct("source_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).alias("b"))
    return begins.groupBy("chunk").agg(F.collect_list("b")).mapInArrow(place, "slot long, source_no long, block long")


def _shuffled_streams(counted: DataFrame, plan: MixPlan) -> DataFrame:
    """Give each document with words its place in its source's shuffled stream: ``first_word``.

    The order is a hash of the document's number.  Buckets of that hash are summed on their own
    and then offset, so a source with most of the documents is not ordered in one task.
    """
    key = F.xxhash64("doc_id", F.lit("mix"))
    rows = counted.where("size > 0").withColumn("order", key).withColumn("bucket", F.pmod("order", F.lit(plan.shuffle_buckets)))
    inner = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    outer = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(outer), F.lit(0)).alias("offset"))
    placed = rows.withColumn("within", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(offsets, ["source_no", "bucket"])
    return placed.withColumn("first_word", F.col("offset") + F.col("within")).drop("order", "bucket", "within", "offset")


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """How many words the mix takes from every document.

    ``docs`` has ``doc_id, text, source``.  Returns one row per document: ``doc_id, source, size``
    (its words), ``source_size``, ``target`` (words wanted from its source) and ``taken`` (words
    taken, repeats counted; at most ``most_repeats`` times its size).  A null text has no words; a
    null source is a source of its own, last in order.  Reruns give the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), count_words("text").alias("size"))
    sizes = sizes.checkpoint()
    targets = source_targets(sizes, plan).checkpoint()
    counted = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    streams = _shuffled_streams(counted, plan)

    # Cut each document's stretch of the stream, on every pass over it, at the blocks' borders.
    per = F.lit(plan.slot_words)
    begin = F.col("pass") * F.col("source_size") + F.col("first_word")
    pieces = (
        streams.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(plan.most_repeats - 1))))
        .withColumn("begin", begin)
        .withColumn("end", F.col("begin") + F.col("size"))
        .where(F.col("begin") < F.col("target") + 64 * per)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / per), F.floor((F.col("end") - 1) / per))))
        .withColumn("words", F.least("end", (F.col("block") + 1) * per) - F.greatest("begin", F.col("block") * per))
    )
    whole = ["doc_id", "source", "size", "source_size", "target"]
    # The schedule grows with the corpus, but Spark takes it for small, as it comes from a few chunk numbers.
    slots = slot_schedule(targets, plan).select("source_no", "block").hint("merge")
    taken = (
        pieces.join(slots, ["source_no", "block"])
        .groupBy("source_no", "first_word")
        .agg(F.sum("words").alias("taken"))
    )
    mixed = streams.join(taken, ["source_no", "first_word"], "left").select(*whole, F.coalesce("taken", F.lit(0)).alias("taken"))
    return mixed.unionByName(counted.where("size = 0").select(*whole, F.lit(0).cast("long").alias("taken")))


def _first_words(text: pa.Array, wanted: pa.Array) -> pa.Array:
    """Each text up to the end of its given number of words."""
    out, counts = [], wanted.to_numpy(zero_copy_only=False)
    for words in words_of(text):
        rows = words.rows
        for row in range(len(words)):
            n = int(counts[words.first_row + row])
            last = rows[row] + n - 1
            first_byte = words.starts[rows[row]] if n else 0
            out.append(words.data[first_byte : words.ends[last]].tobytes().decode() if n else "")
    return pa.array(out, pa.string())


def apply_mix(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mixed documents, with the columns of ``docs``.

    A document taken several times is repeated; where the mix takes only its first words the last
    copy ends there.  Documents of which nothing is taken are left out.  Rows that repeat a doc_id,
    source and size are taken alike.  ``n_chars``, if there, follows the text.
    """
    mixed = mix_sources(docs, plan).where("taken > 0")
    mixed = mixed.groupBy("doc_id", "source", "size").agg(F.max("taken").alias("__taken"))
    mixed = mixed.select(F.col("doc_id").alias("__doc"), F.col("source").alias("__source"), F.col("size").alias("__size"), "__taken")
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & F.col("source").eqNullSafe(F.col("__source"))
    rows = docs.withColumn("__words", count_words("text")).join(mixed, same & (F.col("__words") == F.col("__size")))
    copies = F.sequence(F.lit(0).cast("long"), F.floor((F.col("__taken") - 1) / F.col("__size")))
    rows = rows.withColumn("__copy", F.explode(copies))
    rows = rows.withColumn("__left", F.least("__size", F.col("__taken") - F.col("__copy") * F.col("__size")))

    @F.pandas_udf("string")
    def cut(text: pd.Series, wanted: pd.Series) -> pd.Series:
        return _first_words(pa.array(text, pa.string()), pa.array(wanted)).to_pandas()

    part = F.col("__left") < F.col("__size")
    done = rows.where(~part).unionByName(rows.where(part).withColumn("text", cut("text", "__left")))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(docs.columns)
