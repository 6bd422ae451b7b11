"""Daily sales under shuffled deliveries, corrections and a broken-off run; all orders are made up."""

import datetime as dt
import random

import pytest

from strata.session import fresh_dir, fresh_namespace, use_utc
from strata.sources.keyed import KeyedTable
from strata.sources.tables import Lakehouse
from strata.streaming.files import stream_parquet_files
from strata.streaming.sales import DailySales

SCHEMA = "order_id long, line_no int, order_date string, currency string, total_amount double, updated_at timestamp, batch_id int"
DAYS = ["2024-01-01", "2024-01-02 23:59:59", "2024-01-02T00:00:00", "31/12/2023", None]


def made_up_rows(count):
    rng, rows = random.Random(4), []
    for i in range(count):
        order, line, at = rng.randrange(40), rng.randrange(1, 3), dt.datetime(2024, 1, rng.randrange(1, 20))
        amount = random.Random(f"{order} {line} {at}").choice([None, 0.1, 0.2, 10.07, -3.5])
        rows.append((order, line, DAYS[(order + at.day) % 5], [" usd", "USD", "EUR", None][(line + at.day) % 4], amount, at, i % 7))
    return rows + rows[:30]


def plain_totals(rows):
    latest, out = {}, {}
    for row in rows:
        if row[:2] not in latest or row[5:] > latest[row[:2]][5:]:
            latest[row[:2]] = row
    for _, _, day, currency, amount, _, _ in latest.values():
        try:
            day = dt.date.fromisoformat((day or "")[:10])
        except ValueError:
            day = None
        lines, cents = out.get((day, currency and currency.strip().upper()), (0, None))
        out[day, currency and currency.strip().upper()] = lines + 1, cents if amount is None else (cents or 0) + round(amount * 100)
    return {k: (n, None if c is None else c / 100) for k, (n, c) in out.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_of_deliveries(spark, monkeypatch, seed):
    use_utc(spark)
    rows = made_up_rows(400)
    random.Random(seed).shuffle(rows)
    sales = DailySales(Lakehouse(fresh_dir(spark, "sales"), fresh_namespace("sales")))
    folder = fresh_dir(spark, "landing")
    cuts = [0, 20, 150, 390, len(rows)]
    for number, (first, last) in enumerate(zip(cuts, cuts[1:])):
        data = spark.createDataFrame(rows[first:last], SCHEMA)
        data.write.parquet(f"{folder}/{number}")
        orders = stream_parquet_files(spark, folder, data.schema)
        if number == 2:  # The totals are stored, the lines are not.
            whole = KeyedTable.upsert
            with monkeypatch.context() as broken:
                broken.setattr(KeyedTable, "upsert", lambda t, *a, **k: whole(t, *a, **k) if t.name == sales.sums.name else 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    sales.update(orders)
        sales.update(orders)
        sales.update(orders)
        got = {(r.order_day, r.currency): (r.order_lines, r.revenue) for r in sales.totals(spark).collect()}
        assert got == plain_totals(rows[:last])


def test_stored_lines_are_joined_in_place(spark):
    """Made-up lines, some without an order id."""
    sales = DailySales(Lakehouse(fresh_dir(spark, "sales"), fresh_namespace("sales")))
    sales.lake.create_layers(spark, ["gold"])
    at = dt.datetime(2024, 1, 1)
    batch = lambda number, orders: spark.createDataFrame([(o, 1, "2024-01-01", "EUR", 1.0, at, number) for o in orders], SCHEMA)
    sales.apply(batch(1, [None, *range(9)]), 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        newer = sales.newer_lines(batch(2, [None, 3, 20]))
        assert {r.order_id: r.old is not None for r in newer.collect()} == {None: True, 3: True, 20: False}
        assert "Bucketed: true" in newer._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
