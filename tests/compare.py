"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ["regions", "shopper_feed", "product_feed", "product_feed_v2", "order_feed"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for feed in FEEDS:
        con.sql(f"CREATE VIEW {feed} AS SELECT * FROM '{source_dir}/{feed}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str) -> None:
    expected_rel = con.sql(sql)
    expected_cols = [c for c in expected_rel.columns]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_cols], (spark_df.columns, expected_cols)
    got = normalise(spark_df.collect())
    want = normalise(expected_rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
