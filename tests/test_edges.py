"""Edge cases of conforming, point-in-time lookups and rescued landing values."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import as_of_lookup, conform
from strata.operators.dedup import latest_version_order
from strata.operators.quality import row_kinds
from strata.plans.reports import delivery_quality
from strata.sources.rescue import fit_to_schema, widen_schema


def _day(n):
    return dt.datetime(2024, 1, n)


def test_conform_dates_defaults_required_and_latest(spark):
    rows = [
        (1, "2024-02-29", None, _day(1), 1),
        (1, "2024-02-30", 7, _day(2), 1),
        (2, "", None, _day(1), 1),
        (3, "2024-1-5", 5, _day(1), 1),
        (None, "2024-01-01", 1, _day(1), 1),
    ]
    df = spark.createDataFrame(rows, "customer_id long, signup_date string, region_id long, updated_at timestamp, batch_id int")
    declared = T.StructType(
        [T.StructField(f.name, T.DateType() if f.name == "signup_date" else f.dataType) for f in df.schema.fields]
    )
    out = conform(df, declared, ["customer_id"], latest_version_order(), {"region_id": 0}, ["customer_id"])
    got = {r.customer_id: (r.signup_date, r.region_id) for r in out.collect()}
    assert got == {1: (None, 7), 2: (None, 0), 3: (None, 5)}
    first = conform(df.where("updated_at = '2024-01-01'"), declared, ["customer_id"], latest_version_order(), {"region_id": 0}, ["customer_id"])
    assert {r.customer_id: r.signup_date for r in first.collect()}[1] == dt.date(2024, 2, 29)


def test_as_of_lookup_boundaries(spark):
    versions = spark.createDataFrame(
        [(1, _day(2), _day(5), 10.0), (1, _day(5), None, 12.0), (2, _day(3), None, 7.0)],
        "product_id long, valid_from timestamp, valid_to timestamp, price double",
    )
    events = spark.createDataFrame(
        [(1, 1, _day(1)), (2, 1, _day(2)), (3, 1, _day(4)), (4, 1, _day(5)), (5, 1, _day(9)), (6, 3, _day(9)), (7, 2, _day(2))],
        "id long, product_id long, at timestamp",
    )
    out = as_of_lookup(events, versions, "product_id", "at", [("price", "price_at")])
    got = {r.id: r.price_at for r in out.collect()}
    assert got == {1: None, 2: 10.0, 3: 10.0, 4: 12.0, 5: 12.0, 6: None, 7: None}


def test_rescue_keeps_every_unfit_value_as_sent(spark):
    bronze = widen_schema(None, T.StructType([T.StructField("qty", T.IntegerType()), T.StructField("price", T.DoubleType())]))
    # Landed text values made up for the test, including quotes and a backslash.
    landed = spark.createDataFrame(
        [("3", " 1.5 "), ('two "2"', "n/a"), ("4", "1\\2"), (None, None), ("-7", "+0.25")], "qty string, price string"
    )
    out = fit_to_schema(landed, bronze).collect()
    assert [(r.qty, r.price) for r in out] == [(3, 1.5), (None, None), (4, None), (None, None), (-7, 0.25)]
    rescued = [json.loads(r._rescued_data) if r._rescued_data else None for r in out]
    assert rescued == [None, {"qty": 'two "2"', "price": "n/a"}, {"price": "1\\2"}, None, None]


def test_positions_break_count_ties_by_domain_with_null_last(spark):
    from strata.plans.reports import positioned

    counts = spark.createDataFrame(
        [("b.example", 3), (None, 3), ("A.example", 3), ("c.example", 9), ("a.example ", 1)],
        "domain string, total_customers long",
    )
    got = [(r.position, r.domain) for r in positioned(counts, "total_customers").orderBy("position").collect()]
    assert got == [(1, "c.example"), (2, "A.example"), (3, "b.example"), (4, None), (5, "a.example ")]


def test_values_that_a_cast_would_change_are_rescued(spark):
    from pyspark.sql import types as T

    from strata.sources.rescue import RESCUED, fit_to_schema, widen_schema

    bronze = widen_schema(None, T.StructType.fromDDL("n int, day date, price double"))
    landed = spark.sql(
        "SELECT 3.7D AS n, timestamp'2024-01-02 10:00:00' AS day, '12.5\\n' AS Price "
        "UNION ALL SELECT 3D, timestamp'2024-01-02 00:00:00', '12.5'"
    )
    assert widen_schema(bronze, landed.schema) == bronze
    lost, kept = fit_to_schema(landed, bronze).orderBy("n").collect()
    assert (lost.n, lost.day, lost.price) == (None, None, None) and all(k in lost[RESCUED] for k in ("3.7", "10:00", "12.5"))
    assert (kept.n, str(kept.day), kept.price, kept[RESCUED]) == (3, "2024-01-02", 12.5, None)


def test_delivery_quality_counts_repeats_without_grouping_whole_lines(spark, capsys):
    rows = [("a", "2021-02-01 10:00:00", b) for b in (1, 1, 2, 2, 3)] + [("b", None, 2), (None, "2020-12-31 10:00:00", 1), (None, "2020-12-31 10:00:00", 2)]
    quality = delivery_quality(spark.createDataFrame(rows, "line string, order_date string, batch_id int"))
    assert sorted(map(tuple, quality.collect())) == [(1, 3, 1, 0, 1, 0), (2, 4, 1, 3, 3, 1), (3, 1, 0, 1, 1, 0)]
    quality.explain("formatted")
    assert not re.search(r"Aggregate\nInput.*\nKeys.*: \[.*line#", capsys.readouterr().out)


def test_row_kinds_counts_different_rows_without_grouping_them(spark, capsys):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (None, "a"), (None, "a"), (None, None)], "k long, v string")
    assert row_kinds(table).collect() == [(6, 4)] and row_kinds(table.limit(0)).collect() == [(0, 0)]
    row_kinds(table).explain("formatted")
    assert not re.search(r"Aggregate\nInput.*\nKeys.*: \[.*v#", capsys.readouterr().out)
