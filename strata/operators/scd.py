"""Slowly changing dimensions.

Type 1 keeps one row per natural key and overwrites its attributes; the surrogate key
and creation time survive.  Type 2 keeps every version with a half-open validity range
``[valid_from, valid_to)``; the open version has ``valid_to`` NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.keys import assign_dense_keys, max_key_value, sorted_ranges, with_neighbour


def scd1_upsert(
    incoming: DataFrame,
    stored: DataFrame | None,
    key: str,
    surrogate: str,
    run_ts: dt.datetime,
    created: str = "create_date",
    updated: str = "update_date",
) -> DataFrame:
    """The type 1 dimension after applying ``incoming`` (one row per ``key``).

    * a stored key keeps its surrogate key and ``created``; its other columns come from
      the incoming row, and ``updated`` becomes ``run_ts``;
    * a new key gets the next dense surrogate keys above the stored maximum, in
      ascending natural-key order, with ``created`` = ``updated`` = ``run_ts``;
    * stored keys absent from ``incoming`` are kept untouched; nothing is deleted.

    ``stored`` is None on the first load (the table does not exist yet).  Columns come
    out as ``surrogate, key, <incoming attributes>, created, updated``.
    """
    changed = scd1_changes(incoming, stored, key, surrogate, run_ts, created=created, updated=updated)
    if stored is None:
        return changed
    untouched = stored.join(incoming.select(key), key, "left_anti").select(*changed.columns)
    return untouched.unionByName(changed)


def scd1_changes(
    incoming: DataFrame,
    stored: DataFrame | None,
    key: str,
    surrogate: str,
    run_ts: dt.datetime,
    highest: int | None = None,
    newer: str | None = None,
    created: str = "create_date",
    updated: str = "update_date",
) -> DataFrame:
    """The rows that :func:`scd1_upsert` would add or replace, by one join with the stored ones.

    ``highest`` is the highest surrogate key in use, looked up in ``stored`` if not given.  With ``newer``, a
    column such as the delivery number, incoming rows whose stored value is greater are left out.
    """
    ts = F.lit(run_ts).cast("timestamp")
    attrs = [c for c in incoming.columns if c not in (key, surrogate, created, updated)]
    out_cols = [surrogate, key, *attrs, created, updated]
    if stored is None:
        new = assign_dense_keys(incoming, [key], surrogate, 0)
        return new.withColumn(created, ts).withColumn(updated, ts).select(*out_cols)
    carried = {key: "__old_key", surrogate: "__old_sk", created: "__old_created", **({newer: "__old_newer"} if newer else {})}
    known = stored.select(*[F.col(c).alias(n) for c, n in carried.items()])
    joined = incoming.join(known, incoming[key] == known["__old_key"], "left")
    if newer:
        joined = joined.where(F.col("__old_newer").isNull() | (F.col("__old_newer") <= F.col(newer)))
    existing = joined.where(F.col("__old_sk").isNotNull()).select(
        F.col("__old_sk").alias(surrogate), key, *attrs, F.col("__old_created").alias(created), ts.alias(updated)
    )
    start = max_key_value(stored, surrogate) if highest is None else highest
    fresh = assign_dense_keys(joined.where(F.col("__old_sk").isNull()).select(key, *attrs), [key], surrogate, start)
    return existing.unionByName(fresh.withColumn(created, ts).withColumn(updated, ts).select(*out_cols))


def one_change_per_sequence(
    changes: DataFrame, keys: Sequence[str], sequence: str, tie_order: Sequence[Column]
) -> DataFrame:
    """Changes sharing key and sequence value are one change: the first in ``tie_order``."""
    return latest_per_key(changes, [*keys, sequence], tie_order)


def scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    tie_order: Sequence[Column] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current: str = "is_current",
) -> DataFrame:
    """Type 2 history built from a full change log.

    In sequence order per key, a change whose tracked values equal the previous
    change's (NULL equals NULL) opens no version; any other change opens one, which
    closes the version before it.  Because the history is derived from the change log,
    a late change lands in its place by sequence, and applying the same changes twice
    gives the same history.

    The changes are sorted by key and sequence and cut into ranges, so a busy key spans many tasks; only the
    rows at the ranges' borders are carried over to find the change before and the version after.

    Output: ``keys``, ``tracked``, ``valid_from``, ``valid_to``, ``current``.
    """
    order = list(tie_order) or [F.col(c).asc_nulls_last() for c in tracked]
    one = one_change_per_sequence(changes, keys, sequence, order).select(*keys, *tracked, sequence)
    compared = with_neighbour(sorted_ranges(one, [*keys, sequence]), keys, tracked, "__previous")
    # A struct of NULLs is a change like any other; only a missing struct means that there is none before.
    opens = ~F.col("__previous").eqNullSafe(F.struct(*tracked))
    versions = with_neighbour(compared.where(opens).drop("__previous"), keys, [sequence], "__next", following=True)
    return versions.select(
        *keys, *tracked, F.col(sequence).alias(valid_from), F.col(f"__next.{sequence}").alias(valid_to)
    ).withColumn(current, F.col(valid_to).isNull())


def mark_versions(
    one: DataFrame, keys: Sequence[str], sequence: str, tracked: Sequence[str], valid_to: str = "valid_to", current: str = "is_current"
) -> DataFrame:
    """Every change (one per key and sequence value) with ``_opens``: whether it opens a version.

    Opening changes get ``valid_to``, the next version's sequence value, and ``current``; the others get
    NULL and false.
    """
    by_seq = Window.partitionBy(*keys).orderBy(sequence)
    same = F.lag(F.lit(True), 1, False).over(by_seq)
    for c in tracked:
        same = same & F.lag(c).over(by_seq).eqNullSafe(F.col(c))
    marked = one.withColumn("_opens", ~same)
    later = by_seq.rowsBetween(1, Window.unboundedFollowing)
    following = F.min(F.when(F.col("_opens"), F.col(sequence))).over(later)
    return marked.withColumn("__next", following).select(
        *one.columns,
        "_opens",
        F.when(F.col("_opens"), F.col("__next")).alias(valid_to),
        (F.col("_opens") & F.col("__next").isNull()).alias(current),
    )


def current_versions(history: DataFrame, current: str = "is_current") -> DataFrame:
    """The open version of every key in a type 2 history."""
    return history.where(F.col(current))


def attach_stored(
    incoming: DataFrame, stored: DataFrame, key: str, carried: Sequence[str], prefix: str = "old_"
) -> DataFrame:
    """Each incoming row with the stored row of its key (columns renamed with ``prefix``).

    A left equi-join: every incoming row appears once (stored keys are unique); no stored
    row gives NULLs.  The stored key itself is carried as ``prefix + key``.
    """
    side = stored.select(*[F.col(c).alias(prefix + c) for c in [key, *[c for c in carried if c != key]]])
    return incoming.join(side, incoming[key] == side[prefix + key], "left")


def split_new_existing(joined: DataFrame, stored_key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows joined to the stored dimension into (new, existing) by the looked-up key."""
    return joined.where(F.col(stored_key).isNull()), joined.where(F.col(stored_key).isNotNull())


def stamp_audit_times(
    stored: DataFrame,
    incoming_keys: DataFrame,
    key: str,
    run_ts: dt.datetime,
    created: str = "create_date",
    updated: str = "update_date",
) -> DataFrame:
    """Audit times after a run, one row per key stored or incoming.

    New keys get ``created`` = ``updated`` = ``run_ts``; matched keys keep ``created``
    and take ``updated`` = ``run_ts``, changed or not; stored-only keys keep both.
    """
    ts = F.lit(run_ts).cast("timestamp")
    arriving = incoming_keys.select(key).distinct().withColumn("__arrived", F.lit(True))
    both = stored.select(key, created, updated).join(arriving, key, "full")
    return both.select(
        key,
        F.coalesce(F.col(created), ts).alias(created),
        F.when(F.col("__arrived"), ts).otherwise(F.col(updated)).alias(updated),
    )
