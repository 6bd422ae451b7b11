"""Deduplication: keep one row per key, chosen by an explicit order.

A ``row_number() = 1`` filter over the key lets Spark insert a partial group limit
before the shuffle, so every map task already keeps just one row per key.  A key that
holds a third of all rows therefore reaches the shuffle as one row per map task, not
as a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__strata_pick"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct key: the first row in ``order``.

    Keys compare NULL-safely (all NULLs of a key column are one group), as grouping
    does.  Rows left tied by ``order`` must be identical for the result to be exact;
    callers give a full tie-break.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_version_order(ts: str = "updated_at", delivery: str = "batch_id") -> list[Column]:
    """The usual 'latest delivered version' order: newest time, then newest delivery."""
    return [F.col(ts).desc_nulls_last(), F.col(delivery).desc_nulls_last()]


ORDER_LINE_KEY = ["order_id", "customer_id", "product_id"]


def order_line_order() -> list[Column]:
    """Which order line wins for one (order, customer, product) key.

    Latest time, then latest delivery, then the larger amount and quantity (NULL
    lowest), then the lower line number: a corrected amount beats the original, and of
    two lines holding the same product the larger survives.
    """
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("batch_id").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        F.col("quantity").desc_nulls_last(),
        F.col("line_no").asc_nulls_last(),
    ]


def dedup_order_lines(df: DataFrame, *more: str) -> DataFrame:
    """One order line per (order_id, customer_id, product_id) and value of ``more`` columns, NULLs equal."""
    return latest_per_key(df, [*ORDER_LINE_KEY, *more], order_line_order())
