"""Conforming a layer to a declared schema: types, defaults, required columns, one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def conform_column(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert a column to ``target``; a value that does not convert becomes NULL.

    Text becomes a date only in the ISO ``yyyy-MM-dd`` layout (a real calendar date);
    other conversions use ``try_cast``, which returns NULL instead of failing.
    """
    if source == target:
        return col
    if isinstance(source, T.StringType) and isinstance(target, T.DateType):
        return F.when(col.rlike(ISO_DATE), F.to_date(F.try_to_timestamp(col, F.lit("yyyy-MM-dd"))))
    return col.try_cast(target)


def conform(
    df: DataFrame,
    schema: T.StructType,
    keys: Sequence[str],
    order: Sequence[Column],
    defaults: Mapping[str, object] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Conform ``df`` to ``schema`` and keep one row per key.

    Columns are converted to the declared types (missing columns become typed NULLs),
    NULLs are replaced by ``defaults``, rows with a NULL ``required`` column are
    dropped, and the first row per key in ``order`` is kept.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = conform_column(F.col(field.name), present[field.name], field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    out = df.select(*cols)
    if defaults:
        out = out.fillna(dict(defaults))
    if required:
        out = out.dropna(subset=list(required))
    return latest_per_key(out, keys, order)
