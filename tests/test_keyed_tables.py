"""Keyed tables: merged reads against a dictionary, single switches, and the rows that loads write."""

import random
import uuid

import pytest

from strata.sources import keyed
from strata.sources.keyed import KeyedTable, TableState, newest_of_similar_size
from strata.sources.tables import Lakehouse

SCHEMA = "k long, v string, Year int"


@pytest.fixture()
def lake(spark, scratch_dir):
    lake = Lakehouse(scratch_dir, f"keyed_{uuid.uuid4().hex[:8]}_")
    lake.create_layers(spark, ["gold"])
    return lake


@pytest.mark.parametrize("layout", [{}, {"cluster": "Year"}, {"buckets": 3}])
def test_loads_equal_a_dictionary(spark, lake, layout):
    table = KeyedTable(lake.table("gold", "t"), lake.path("gold", "t"), ("k",), **layout)
    rng, expected = random.Random(2), {}
    for load in range(6):
        rows = {k: (k, f"{load}", rng.choice([2021, 2022, None])) for k in rng.sample([None, *range(30)], rng.randint(0, 12))}
        expected |= rows
        table.upsert(spark.createDataFrame(list(rows.values()), SCHEMA))
        assert sorted(spark.table(table.name).collect(), key=str) == sorted(expected.values(), key=str)
    wanted = spark.createDataFrame([(3,), (None,), (99,)], "k long")
    assert {r.k: tuple(r) for r in table.rows_of(spark, wanted).collect()} == {k: expected[k] for k in (3, None) if k in expected}


def test_new_columns_hidden_columns_and_condition(spark, lake):
    table = KeyedTable(lake.table("gold", "t"), lake.path("gold", "t"), ("k",), shown="_open")
    table.upsert(spark.createDataFrame([(1, True), (2, False)], "k long, _open boolean"))
    table.upsert(spark.createDataFrame([(3, True, "new")], "k long, _open boolean, extra string"))
    assert sorted(spark.table(table.name).collect()) == [(1, None), (3, "new")]
    assert table.read(spark).count() == 3


def test_readers_see_whole_loads_only(spark, lake):
    table = KeyedTable(lake.table("gold", "t"), lake.path("gold", "t"), ("k",), cluster="Year")
    before = table.upsert(spark.createDataFrame([(1, "a", 2021), (2, "b", 2021)], SCHEMA), load="1")
    reader = spark.table(table.name)
    broken = spark.range(4).selectExpr("id AS k", "IF(id = 3, raise_error('broken off'), 'x') AS v", "2022 AS Year")
    with pytest.raises(Exception, match="broken off"):
        table.upsert(broken)
    assert table.state(spark) == before and spark.table(table.name).count() == 2
    after = table.upsert(spark.createDataFrame([(1, "c", 2022)], SCHEMA), load="2")
    assert table.upsert(spark.createDataFrame([(1, "again", 2022)], SCHEMA), load="2") == after
    assert sorted(reader.collect()) == [(1, "a", 2021), (2, "b", 2021)]
    assert sorted(spark.table(table.name).collect()) == [(1, "c", 2022), (2, "b", 2021)]
    assert table.read_changes(spark, before, after).collect() == [(1, "c", 2022)]
    assert sorted(table.read(spark, before).collect()) == [(1, "a", 2021), (2, "b", 2021)]
    later = table.upsert(spark.createDataFrame([(2, "b", 2021, None), (3, "d", 2021, 1)], SCHEMA + ", extra int"))
    assert table.difference(spark, before, later).collect() == [(1, 1, 0, 1)]
    assert table.difference(spark, later, later).collect() == [(0, 0, 0, 3)]
    assert table.difference(spark, TableState(), before).collect() == [(2, 0, 0, 0)]


def test_small_loads_write_what_arrives(spark, lake):
    for size in (50, 5000):
        table = KeyedTable(lake.table("gold", f"t{size}"), lake.path("gold", f"t{size}"), ("k",))
        first = table.upsert(spark.range(size).selectExpr("id AS k", "'old' AS v"))
        second = table.upsert(spark.createDataFrame([(7, "new")], "k long, v string"))
        assert (first.written, second.written - first.written) == (size, 1)


def test_many_small_loads_are_combined(spark, lake, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_SETS", 4)
    table = KeyedTable(lake.table("gold", "t"), lake.path("gold", "t"), ("k",))
    table.upsert(spark.range(1000).selectExpr("id AS k", "-1L AS v"))
    for load in range(8):
        state = table.upsert(spark.createDataFrame([(load % 5, load)], "k long, v long"))
    assert len(state.sets) <= 6 and spark.table(table.name).count() == 1000
    assert {r.k: r.v for r in spark.table(table.name).where("v >= 0").collect()} == {0: 5, 1: 6, 2: 7, 3: 3, 4: 4}
    assert newest_of_similar_size([100, 3, 1, 1]) == 3 and newest_of_similar_size([5]) == 1


def test_reading_moves_no_stored_row(spark, lake):
    table = KeyedTable(lake.table("gold", "t"), lake.path("gold", "t"), ("a", "b"))
    for load in range(3):
        table.upsert(spark.range(50 * (3 - load)).selectExpr("id AS a", "IF(id % 3 = 0, NULL, id) AS b", f"{load} AS v"))
    counts = spark.table(table.name).groupBy("a", "b").count()
    assert counts.count() == 150 and "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.v: r.n for r in spark.table(table.name).groupBy("v").agg({"*": "count"}).toDF("v", "n").collect()} == {0: 50, 1: 50, 2: 50}
    assert {r.v for r in table.read_since(spark, "v", 1).collect()} == {1, 2}
