"""Surrogate keys: dense, ordered and independent of partitioning.

A global ``row_number()`` would pull every new row into one task.  Instead the rows
are range-partitioned and sorted by the natural key, each row is tagged with its
partition and its position inside it, and the tagged rows are checkpointed so both
passes below see exactly the same partitioning.  The per-partition row counts (one
row per partition -- a bound that does not grow with the data) become running
offsets that are broadcast back.  A key is ``start + offset(partition) + position +
1``: dense, in natural-key order, whatever the partitioning was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

_ID = "__strata_mid"
_PART = "__strata_part"
_OFF = "__strata_off"
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def max_key(dim: DataFrame | None, key: str) -> DataFrame:
    """One row, ``max_key``: the highest key in use, 0 for a missing or empty dimension."""
    if dim is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.range(1).select(F.lit(0).cast("bigint").alias("max_key"))
    return dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("max_key"))


def max_key_value(dim: DataFrame | None, key: str) -> int:
    """The highest key as a Python int (a single scalar reaches the driver)."""
    return int(max_key(dim, key).first()[0])


def assign_dense_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key: str,
    start: int | Column = 0,
    group: Sequence[str] = (),
) -> DataFrame:
    """Append ``key`` = ``start`` + rank of the row in ``order`` (1, 2, ... without gaps).

    ``order`` (column names, ascending, or sort expressions) must identify rows uniquely
    (e.g. the natural key after deduplication) for the keys to be repeatable.  With
    ``group``, numbering restarts at ``start`` + 1 in every group (NULL is a group), like
    ``row_number()`` over a window partitioned by ``group`` -- but a large group is
    spread over many tasks by the range partitioning instead of landing in one.  The
    result keeps the input columns and appends ``key`` last.
    """
    sort = [F.col(g).asc_nulls_last() for g in group]
    sort += [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    start_col = start if isinstance(start, Column) else F.lit(start)
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*sort).withColumn(_ID, F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col(_ID), _POSITION_BITS)
    position = F.col(_ID).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    if not group:
        counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("n"))
        before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFF))
        return (
            tagged.withColumn(_PART, part)
            .join(F.broadcast(offsets), _PART)
            .withColumn(key, (start_col + F.col(_OFF) + position + F.lit(1)).cast("bigint"))
            .drop(_ID, _PART, _OFF)
        )
    # Rows of one group are contiguous inside a partition: a row's number is the count of
    # the group's rows in earlier partitions plus its distance from the group's first row
    # in its own partition.  The statistics hold one row per (partition, group).
    names = [f"__strata_g{i}" for i in range(len(group))]
    stats = tagged.groupBy(part.alias(_PART), *[F.col(g).alias(n) for g, n in zip(group, names)]).agg(
        F.count(F.lit(1)).alias("n"), F.min(_ID).alias("__strata_first")
    )
    before = Window.partitionBy(*names).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(_PART, *names, "__strata_first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFF))
    tagged = tagged.withColumn(_PART, part)
    cond = tagged[_PART] == offsets[_PART]
    for g, n in zip(group, names):
        cond = cond & tagged[g].eqNullSafe(offsets[n])
    joined = tagged.join(offsets, cond).drop(offsets[_PART])
    number = start_col + F.col(_OFF) + (F.col(_ID) - F.col("__strata_first")) + F.lit(1)
    return joined.withColumn(key, number.cast("bigint")).drop(_ID, _PART, _OFF, "__strata_first", *names)


def sorted_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` sorted by ``order`` and cut into ranges, for :func:`with_neighbour`.

    ``order`` should tell rows apart, so that a large group spans many ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn(_ID, F.monotonically_increasing_id()).checkpoint(eager=True)
    return tagged.withColumn(_PART, F.shiftright(F.col(_ID), _POSITION_BITS))


def with_neighbour(ranges: DataFrame, group: Sequence[str], values: Sequence[str], name: str, following: bool = False) -> DataFrame:
    """Append ``name``: the ``values`` of the row before (or after) this one in its group, as a struct.

    ``ranges`` comes from :func:`sorted_ranges`, sorted by ``group`` first; rows may have been dropped since.
    NULL is a group, and a row without a neighbour gets NULL.  Rows find their neighbour inside their own range;
    only the row at a range's border takes it from the next range that has rows.  Those border rows,
    one per range, are all that is broadcast.
    """
    step, outermost = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    names = [f"g{i}" for i in range(len(group))]
    row = F.struct(*[F.col(g).alias(n) for g, n in zip(group, names)], F.struct(*values).alias("values"))
    borders = ranges.groupBy(_PART).agg(outermost(row, _ID).alias("__border"))
    # Every range is listed, as its neighbour may be any later or earlier one.
    carried = borders.select(_PART, step("__border").over(Window.orderBy(_PART)).alias("__border"))
    within = Window.partitionBy(_PART, *group).orderBy(_ID)
    near = ranges.withColumn(name, step(F.struct(*values)).over(within)).join(F.broadcast(carried), _PART)
    same = F.col("__border").isNotNull()
    for g, n in zip(group, names):
        same = same & F.col(g).eqNullSafe(F.col(f"__border.{n}"))
    return near.withColumn(name, F.coalesce(name, F.when(same, F.col("__border.values")))).drop("__border")
