"""Point-in-time lookups against a versioned (type 2) table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_lookup(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    take: Sequence[tuple[str, str]],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Attach to each event the columns of the version valid at its time.

    A version covers ``valid_from <= at < valid_to`` (open-ended when ``valid_to`` is
    NULL); versions of one key do not overlap, so at most one matches.  Events with no
    covering version keep NULLs.  This is an equi-join on the key with a range filter:
    a key's versions are few, so the join fans out by the version count only before
    the filter, and a hot key on the event side is split by adaptive skew handling.
    """
    v = versions.select(
        F.col(key).alias("__v_key"),
        F.col(valid_from).alias("__v_from"),
        F.col(valid_to).alias("__v_to"),
        *[F.col(src).alias(alias) for src, alias in take],
    )
    cond = (
        (events[key] == v["__v_key"])
        & (v["__v_from"] <= events[at])
        & (v["__v_to"].isNull() | (events[at] < v["__v_to"]))
    )
    return events.join(v, cond, "left").drop("__v_key", "__v_from", "__v_to")
