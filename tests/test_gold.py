"""The gold loads: incremental replay against the one-pass rebuild, and load laws."""

import re

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.session import fresh_dir, fresh_namespace, use_utc
from strata.sources import feeds, keyed
from strata.sources.tables import Lakehouse, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def replayed(spark):
    use_utc(spark)
    src = data_dir("sf0.01")
    lake = Lakehouse(fresh_dir(spark, "gold_test"), fresh_namespace("gold_test"))
    customers = silver.customers(feeds.read_feed(spark, src, feeds.CUSTOMERS))
    orders = silver.orders(feeds.read_feed(spark, src, feeds.ORDERS))
    changes = feeds.product_changes(spark, src)
    gold.replay_star(spark, lake, customers, orders, changes, gold.Schedule())
    return lake, customers, orders, changes


def _rows(df):
    return sorted(df.collect(), key=str)


def test_rebuilt_dimension_equals_replayed(spark, replayed):
    lake, customers, _, _ = replayed
    stored = read_table(spark, lake.table("gold", gold.CUSTOMER_DIM))
    rebuilt = gold.rebuild_customer_dimension(customers, gold.Schedule())
    assert rebuilt.columns == stored.columns
    assert _rows(rebuilt) == _rows(stored)


def test_rebuilt_fact_equals_replayed(spark, replayed):
    lake, customers, orders, changes = replayed
    stored = gold.read_fact(spark, lake)
    dim = gold.rebuild_customer_dimension(customers, gold.Schedule())
    rebuilt = gold.rebuild_fact(orders, dim, changes, gold.Schedule())
    assert rebuilt.columns == stored.columns
    assert _rows(rebuilt) == _rows(stored)


def test_fact_rows_move_whole_lines_once(spark, capsys):
    lines = spark.createDataFrame(
        [(o, n, c, p, 1.0 * n, 1) for o, c in [(1, 7), (2, 8), (3, None), (None, 7)] for n, p in enumerate([5, 6, None, 5])],
        "order_id long, line_no int, customer_id long, product_id long, total_amount double, batch_id int",
    ).withColumns({"updated_at": F.lit("2024-01-01").cast("timestamp"), "quantity": F.lit(1)})
    customers = spark.createDataFrame([(7, 1), (9, 2)], f"customer_id long, {gold.CUSTOMER_SK} long")
    products = spark.createDataFrame([(5,), (4,)], f"{gold.PRODUCT_SK} long")
    rows = gold.fact_rows(lines, customers, products)
    expected = gold.dedup_order_lines(gold.lookup_keys(lines, customers, products))
    assert rows.columns == expected.columns and _rows(rows) == _rows(expected)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        gold.fact_rows(lines, customers, products).explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(moved) > 1 and sum("total_amount" in columns for columns in moved) == 1


def test_fact_rows_sort_whole_lines_once(spark, capsys):
    lines = spark.createDataFrame(
        [(1, 1, 7, 5, 1.0, 1, 1)],
        "order_id long, line_no int, customer_id long, product_id long, total_amount double, quantity int, batch_id int",
    ).withColumn("updated_at", F.lit("2024-01-01").cast("timestamp"))
    customers = spark.createDataFrame([(7, 1)], f"customer_id long, {gold.CUSTOMER_SK} long")
    products = spark.createDataFrame([(5,)], f"{gold.PRODUCT_SK} long")
    gold.fact_rows(lines, customers, products).explain("formatted")
    sorts = re.findall(r"\) Sort\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("total_amount" in columns for columns in sorts) == 1


def test_large_first_fact_load_gets_more_buckets(spark, monkeypatch):
    use_utc(spark)
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 10)
    lake = Lakehouse(fresh_dir(spark, "gold_test"), fresh_namespace("gold_test"))
    lake.create_layers(spark, ["gold"])
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = 10 * usual + 1
    lines = spark.range(rows).selectExpr(
        "id AS order_id", "1 AS line_no", "7L AS customer_id", "5L AS product_id", "1.0D AS total_amount", "1 AS quantity",
        "timestamp '2024-01-01' AS updated_at", "1 AS batch_id", "2024 AS Year",
    )
    customers = spark.createDataFrame([(7, 1)], f"customer_id long, {gold.CUSTOMER_SK} long")
    products = spark.createDataFrame([(5,)], f"{gold.PRODUCT_SK} long")
    state = gold.load_fact(spark, lake, lines, customers, products)
    assert state.dealt == usual + 1 and gold.read_fact(spark, lake).count() == rows
    later = lines.selectExpr("* EXCEPT (batch_id)", "2 AS batch_id").limit(3)
    assert gold.load_fact(spark, lake, later, customers, products).dealt == usual + 1


def test_dimension_keys_are_dense_and_unique(spark, replayed):
    lake = replayed[0]
    dim = read_table(spark, lake.table("gold", gold.CUSTOMER_DIM))
    stats = dim.agg(F.count("*"), F.countDistinct("customer_id"), F.min(gold.CUSTOMER_SK), F.max(gold.CUSTOMER_SK)).first()
    assert stats[0] == stats[1] == stats[3] and stats[2] == 1


def test_rerunning_a_delivery_changes_nothing(spark, replayed):
    lake, customers, orders, changes = replayed
    before = _rows(gold.read_fact(spark, lake))
    rows = orders.where(F.col("batch_id") == 16)
    dim = read_table(spark, lake.table("gold", gold.CUSTOMER_DIM))
    gold.load_fact(spark, lake, rows, dim, gold.product_keys(changes))
    assert _rows(gold.read_fact(spark, lake)) == before


def test_rerunning_a_customer_load_moves_only_update_date(spark, replayed):
    import datetime as dt

    lake, customers, _, _ = replayed
    name = lake.table("gold", gold.CUSTOMER_DIM)
    before = {r.customer_id: r.asDict() for r in read_table(spark, name).collect()}
    later = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    gold.load_customer_dimension(spark, lake, customers.where(F.col("batch_id") == 16), later)
    after = {r.customer_id: r.asDict() for r in read_table(spark, name).collect()}
    assert after.keys() == before.keys()
    delivered = {r.customer_id for r in customers.where(F.col("batch_id") == 16).select("customer_id").collect()}
    for cid, row in after.items():
        old = dict(before[cid])
        if cid in delivered:
            assert row["update_date"] == dt.datetime(2025, 6, 1)
            old["update_date"] = row["update_date"]
        assert row == old


def test_product_history_has_one_open_version_and_no_gaps(spark):
    from strata.plans import jobs

    history = jobs.scd2_apply_changes(spark, data_dir("sf0.01"))
    rows = sorted(history.collect(), key=lambda r: (r.product_id, r.valid_from))
    by_key = {}
    for r in rows:
        by_key.setdefault(r.product_id, []).append(r)
    for versions in by_key.values():
        assert sum(v.is_current for v in versions) == 1 and versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and a.valid_from < b.valid_from
