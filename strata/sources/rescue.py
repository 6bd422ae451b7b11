"""Fitting landed rows to a bronze schema without failing or losing values.

A landed column whose type differs from the bronze column is converted; a value that
does not convert becomes NULL and its text as sent is kept in ``_rescued_data``, a JSON
object keyed by column name.  ``_rescued_data`` is NULL when every value fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUED = "_rescued_data"

# Text that reads as a decimal number: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def text_to_number(text: Column, target: T.DataType) -> Column:
    """A number from text when the text, ignoring surrounding spaces, is a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(target))


def convert(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """The value of ``col`` as ``target``, NULL when it does not convert."""
    if source == target:
        return col
    if isinstance(source, T.StringType) and isinstance(target, _NUMERIC):
        return text_to_number(col, target)
    value = col.try_cast(target)
    if isinstance(source, (T.StringType, T.ArrayType, T.MapType, T.StructType)):
        return value
    # A cast can lose a part (3.7 to 3, a time of day): the value fits only if casting back restores it.
    return F.when(value.try_cast(source) == col, value)


def widen_schema(bronze: T.StructType | None, landed: T.StructType) -> T.StructType:
    """The bronze schema after a landing: known columns keep their type, new ones are appended.

    Names that differ only in case are one column, as they are for Spark.
    """
    if bronze is None:
        fields = [f for f in landed.fields if f.name != RESCUED]
        return T.StructType([*fields, T.StructField(RESCUED, T.StringType(), True)])
    known = {f.name.lower() for f in bronze.fields}
    data = [f for f in bronze.fields if f.name != RESCUED]
    added = [T.StructField(f.name, f.dataType, True) for f in landed.fields if f.name.lower() not in known]
    return T.StructType([*data, *added, T.StructField(RESCUED, T.StringType(), True)])


def fit_to_schema(df: DataFrame, bronze: T.StructType) -> DataFrame:
    """Rows of ``df`` in the ``bronze`` schema, with unconvertible values rescued.

    Columns absent from ``df`` become NULL.  For each converted column, a non-NULL value
    that converts to NULL is recorded in ``_rescued_data`` as its text exactly as sent.
    """
    landed = {f.name.lower(): f.dataType for f in df.schema.fields}
    out: list[Column] = []
    rescued: list[Column] = []
    for field in bronze.fields:
        if field.name == RESCUED:
            continue
        sent = landed.get(field.name.lower())
        if sent is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        value = convert(src, sent, field.dataType)
        out.append(value.alias(field.name))
        if sent != field.dataType:
            lost = src.isNotNull() & value.isNull()
            rescued.append(F.when(lost, src.cast("string")).alias(field.name))
    if rescued:
        as_json = F.to_json(F.struct(*rescued))
        rescue_col = F.when(as_json != F.lit("{}"), as_json)
    else:
        rescue_col = F.lit(None).cast("string")
    return df.select(*out, rescue_col.alias(RESCUED))
