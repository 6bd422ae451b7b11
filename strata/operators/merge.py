"""Keyed merges (upserts) expressed as joins.

Parquet files cannot be updated in place, so a merge computes the whole new table:
target rows whose key is not in the source, plus every source row.  This equals a
``MERGE ... WHEN MATCHED UPDATE ALL WHEN NOT MATCHED INSERT ALL`` exactly when source
keys are unique, which is checked first.  Writers place the result in a new folder and
only then repoint the table (see :mod:`strata.sources.tables`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The merge source holds one key more than once, so a merge would be ambiguous."""


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def check_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice (NULL parts compare equal).

    A partial-then-final count per key; only whether a repeat exists reaches the driver.
    """
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeyError(f"merge source repeats a key over {list(keys)}")


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    check_keys: bool = True,
) -> DataFrame:
    """The target after merging the source on ``keys``.

    Matched target rows are replaced whole by their source row, new source rows are
    inserted and target-only rows are kept.  With ``null_safe`` a NULL key part matches
    a NULL; without it a key with a NULL part never matches, so such source rows are
    always inserted.  Result columns follow the target's order; columns new in the source come
    last.  A column that one side lacks is NULL in its rows.
    """
    if check_keys:
        check_unique_keys(source, keys)
    src_keys = source.select(*keys)
    kept = target.join(src_keys, key_condition(target, src_keys, keys, null_safe), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)
