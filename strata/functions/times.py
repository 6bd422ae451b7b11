"""Time expressions for order records.

Order times arrive as text in three layouts.  Anything else -- other layouts, empty
text, impossible dates such as 2023-02-30 -- becomes NULL rather than an error, so a
few bad source rows never stop a load.  Parsing is done with Spark's strict
formatters, so it stays inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-time layouts: a regular expression that recognises the text, and the
# Spark datetime pattern that reads it.
ORDER_TIME_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
]


def parse_order_time(text: Column | str) -> Column:
    """Read order-time text as a timestamp in the session time zone; NULL if not a time."""
    col = F.col(text) if isinstance(text, str) else text
    expr = None
    for pattern, fmt in ORDER_TIME_LAYOUTS:
        parsed = F.try_to_timestamp(col, F.lit(fmt))
        expr = F.when(col.rlike(pattern), parsed) if expr is None else expr.when(col.rlike(pattern), parsed)
    return expr


def order_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp as an int; NULL for a NULL time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.year(col).cast("int")


def quarter_start_after(delivery: int, first_year: int = 2021) -> dt.datetime:
    """Start of the quarter after a delivery, the moment its load runs.

    Deliveries are quarterly: delivery 1 covers the first quarter of ``first_year``, so
    delivery ``n`` is loaded at the first day of the quarter ``n`` quarters later.
    """
    months = 3 * delivery
    return dt.datetime(first_year + months // 12, months % 12 + 1, 1, tzinfo=dt.timezone.utc)
