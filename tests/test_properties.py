"""Properties checked against brute-force Python on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import assign_dense_keys, dense_rank_by, group_ranks, rank_by, row_number_by, scd2_history
from strata.operators.keys import sorted_ranges, with_neighbour

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

years = st.sampled_from([2021, 2022, None])
amounts = st.one_of(st.none(), st.sampled_from([5.0, 10.0, 10.5, 99.99]))


@SETTINGS
@given(st.lists(st.tuples(years, amounts), min_size=1, max_size=40), st.integers(1, 5))
def test_ranks_match_brute_force(spark, rows, parts):
    data = [(i, y, a) for i, (y, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "order_id long, Year int, total_amount double").repartition(parts)
    df = df.withColumn("line_no", F.lit(1)).withColumn("updated_at", F.lit(None).cast("timestamp")).withColumn("batch_id", F.lit(1))
    stacked = df.transform(dense_rank_by()).transform(rank_by()).transform(row_number_by())
    for out in (stacked.collect(), df.transform(group_ranks()).collect()):
        _check_ranks({r.order_id: (r.flag, r.rank_flag, r.row_number) for r in out}, data)


def _check_ranks(got, data):
    def key(a):  # descending, NULL last
        return (a is None, -(a or 0.0))

    for i, y, a in data:
        group = [(j, b) for j, z, b in data if z == y]
        distinct = sorted({b for _, b in group}, key=key)
        earlier = [b for _, b in group if key(b) < key(a)]
        position = sorted(group, key=lambda t: (key(t[1]), t[0])).index((i, a)) + 1
        assert got[i] == (distinct.index(a) + 1, len(earlier) + 1, position)


@SETTINGS
@given(st.sets(st.integers(-50, 50), min_size=0, max_size=30), st.integers(1, 6), st.integers(0, 9))
def test_dense_keys_are_ranks_whatever_the_partitioning(spark, ids, parts, start):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
    got = {r.id: r.k for r in assign_dense_keys(df, ["id"], "k", start).collect()}
    assert got == {i: start + n + 1 for n, i in enumerate(sorted(ids))}


def _t(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(0, 6), st.sampled_from(["a", "b", None])), min_size=1, max_size=15),
    st.randoms(),
)
def test_history_independent_of_batch_split_and_order(spark, changes, rnd):
    # one change per (key, time): keep the first generated value for a time
    seen = {}
    for k, t, v in changes:
        seen.setdefault((k, t), v)
    rows = [(k, v, _t(t)) for (k, t), v in seen.items()]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    schema = "product_id long, v string, updated_at timestamp"
    whole = scd2_history(spark.createDataFrame(rows, schema), ["product_id"], "updated_at", ["v"])
    split = spark.createDataFrame(shuffled[: len(shuffled) // 2], schema).union(
        spark.createDataFrame(shuffled[len(shuffled) // 2 :], schema)
    )
    pieces = scd2_history(split, ["product_id"], "updated_at", ["v"])
    assert sorted(whole.collect(), key=str) == sorted(pieces.collect(), key=str)
    # brute force: versions open where the value changes
    expected = []
    for k in {k for k, _, _ in rows}:
        seq = sorted((t, v) for kk, v, t in rows if kk == k)
        opened = [(t, v) for n, (t, v) in enumerate(seq) if n == 0 or seq[n - 1][1] != v]
        for n, (t, v) in enumerate(opened):
            end = opened[n + 1][0] if n + 1 < len(opened) else None
            expected.append((k, v, t, end, end is None))
    got = [(r.product_id, r.v, r.valid_from, r.valid_to, r.is_current) for r in whole.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from([1, 2, None]), st.booleans(), st.sampled_from(["a", None])), min_size=1, max_size=30),
)
def test_neighbours_are_found_across_ranges(spark, rows):
    data = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g int, kept boolean, v string")
    # Ranges of a few rows each: groups span several, and some are empty once rows are dropped.
    ranges = sorted_ranges(df, ["g", "id"]).where("kept")
    both = with_neighbour(with_neighbour(ranges, ["g"], ["v"], "before"), ["g"], ["id"], "after", following=True)
    got = {r.id: (r.before and (r.before.v,), r.after and r.after.id) for r in both.collect()}
    expected = {}
    for i, g, kept, _ in data:
        same = [(j, v) for j, h, k, v in data if h == g and k]
        before, after = [v for j, v in same if j < i], [j for j, _ in same if j > i]
        if kept:
            expected[i] = ((before[-1],) if before else None, after[0] if after else None)
    assert got == expected
