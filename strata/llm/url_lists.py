"""Filter web captures by dated URL lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str) -> Column:
    """Host of a URL in lower case, without user name, port or a final dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals: ``entry, valid_from, valid_to`` (exclusive, null: open).

    ``changes`` has ``entry`` (a host), ``changed_at`` and ``listed`` (true: put on the list, false: taken off).
    Of changes at one time being listed wins; changes that leave the state as it was are merged.  Rows with
    a null are ignored.
    """
    known = changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
    states = known.groupBy(F.lower("entry").alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("entry").orderBy("changed_at")
    turns = states.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed != before")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(order))
        .where("listed")
        .select("entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Append ``blocked``, ``entry`` and ``listed_since`` to every capture (url, fetched_at, ...).

    A capture is blocked if its host, or a domain above it, was listed at fetch time; the longest such
    entry is named.  Hosts are judged once per fetch time, however many captures share them.  Captures
    without a host or time are not blocked.  The new columns replace any of the same names.
    """
    asked = captures.select(url_host("url").alias("__host"), F.col("fetched_at").alias("__at")).where("__host IS NOT NULL AND __at IS NOT NULL")
    parts = F.split("__host", r"\.")
    size = F.size(parts)
    domains = F.transform(F.sequence(F.lit(1), size), lambda k: F.array_join(F.slice(parts, k, size), "."))
    asked = asked.distinct().withColumn("entry", F.explode(domains))
    active = (F.col("__at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    hits = asked.join(validity_intervals(changes), "entry").where(active)
    longest = F.max_by(F.struct("entry", "valid_from"), F.length("entry"))
    hits = hits.groupBy("__host", "__at").agg(longest.alias("__hit"))
    own = captures.withColumn("__own", url_host("url"))
    same = (F.col("__own") == F.col("__host")) & (F.col("fetched_at") == F.col("__at"))
    return own.join(hits, same, "left").select(
        *[captures[c] for c in captures.columns if c not in ("blocked", "entry", "listed_since")],
        F.col("__hit").isNotNull().alias("blocked"),
        F.col("__hit.entry").alias("entry"),
        F.col("__hit.valid_from").alias("listed_since"),
    )
