"""Column-level operators: pick, rename, drop and derive columns.

These are thin on purpose: each compiles to one ``Project`` that Catalyst collapses
with its neighbours and prunes down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_alias(df: DataFrame, columns: Mapping[str, str] | list[tuple[str, str]]) -> DataFrame:
    """Keep only the given columns, each under its new name (``{source: alias}``)."""
    pairs = list(columns.items()) if isinstance(columns, Mapping) else list(columns)
    return df.select(*[F.col(src).alias(alias) for src, alias in pairs])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns; a name that is not present is ignored."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place (``{old: new}``); other columns keep name and order."""
    return df.withColumnsRenamed(dict(mapping))


def prefix_columns(df: DataFrame, prefix: str, names: list[str]) -> DataFrame:
    """Rename the given columns to ``prefix + name``, e.g. ``old_`` before a self-join."""
    return df.withColumnsRenamed({n: prefix + n for n in names})


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns in their own position and append new ones, in order."""
    return df.withColumns(dict(exprs))


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack row sets whose columns differ in order (and, by default, letter case).

    Columns are matched by name -- case-insensitively unless the session is
    case-sensitive -- and take the first input's names.  Repeats are kept (UNION ALL).
    """
    out = first
    for other in others:
        out = out.unionByName(other)
    return out
