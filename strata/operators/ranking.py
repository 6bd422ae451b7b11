"""Ranking transforms within groups, meant for ``DataFrame.transform``.

A window partitioned by a coarse column such as the order year sends each year to a single
task.  Here rows are dealt out by ranges of (group, value) instead, so a large group spans many
tasks and equal values stay together.  Each range ranks its own rows; the counts of the ranges
before it in the same group, one row per range and group, are added.  All ranks come from this one
pass, whatever the size of a group.

Values are ordered descending with NULL last; NULL values tie with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_RANGE = "__strata_range"
TIE_BREAK = ("order_id", "line_no", "updated_at", "batch_id")


def group_ranks(
    partition: Sequence[str] = ("Year",),
    by: str = "total_amount",
    tie_break: Sequence[str] = TIE_BREAK,
    dense: str | None = "flag",
    rank: str | None = "rank_flag",
    number: str | None = "row_number",
) -> Callable[[DataFrame], DataFrame]:
    """Dense rank, rank and row number by ``by`` descending, under the given names (None: left out).

    The row number breaks ties by ``tie_break``, ascending.
    """

    def apply(df: DataFrame) -> DataFrame:
        ensure_checkpoint_dir(df.sparkSession)
        value = F.col(by).desc_nulls_last()
        ranges = df.repartitionByRange(*[F.col(p).asc_nulls_last() for p in partition], value)
        # Kept, as sampling anew could draw other ranges.
        ranges = ranges.withColumn(_RANGE, F.spark_partition_id()).checkpoint()
        sizes = ranges.groupBy(_RANGE, *partition, by).agg(F.count("*").alias("n")).groupBy(_RANGE, *partition)
        before = Window.partitionBy(*partition).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
        total = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
        offsets = sizes.agg(F.sum("n").alias("rows"), F.count("*").alias("values")).select(
            *[F.col(c).alias(f"__strata_{i}") for i, c in enumerate((_RANGE, *partition))],
            total("rows").alias("__strata_rows"),
            total("values").alias("__strata_values"),
        )
        own = Window.partitionBy(_RANGE, *partition)
        numbered = own.orderBy(value, *[F.col(c).asc_nulls_last() for c in tie_break])
        ranked = {
            number: F.row_number().over(numbered) + F.col("__strata_rows"),
            dense: F.dense_rank().over(own.orderBy(value)) + F.col("__strata_values"),
            rank: F.rank().over(own.orderBy(value)) + F.col("__strata_rows"),
        }
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__strata_{i}")) for i, c in enumerate((_RANGE, *partition))])
        placed = ranges.join(offsets, same)
        # The row number first: its order also serves the ranks, so each task sorts, and holds, its rows once.
        for name, column in ranked.items():
            if name:
                placed = placed.withColumn(name, column.cast("int"))
        return placed.select(*df.columns, *[name for name in (dense, rank, number) if name])

    return apply


def dense_rank_by(
    partition: Sequence[str] = ("Year",), by: str = "total_amount", name: str = "flag"
) -> Callable[[DataFrame], DataFrame]:
    """Dense rank (no gaps after ties) by ``by`` descending, NULLs last."""
    return group_ranks(partition, by, (), dense=name, rank=None, number=None)


def rank_by(
    partition: Sequence[str] = ("Year",), by: str = "total_amount", name: str = "rank_flag"
) -> Callable[[DataFrame], DataFrame]:
    """Rank (gaps after ties) by ``by`` descending, NULLs last and tied with each other."""
    return group_ranks(partition, by, (), dense=None, rank=name, number=None)


def row_number_by(
    partition: Sequence[str] = ("Year",),
    by: str = "total_amount",
    tie_break: Sequence[str] = TIE_BREAK,
    name: str = "row_number",
) -> Callable[[DataFrame], DataFrame]:
    """Position 1, 2, 3 by ``by`` descending, NULLs last, ties broken by ``tie_break``."""
    return group_ranks(partition, by, tie_break, dense=None, rank=None, number=name)
