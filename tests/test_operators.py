"""Table operators on small hand-made rows, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import (
    DuplicateKeyError,
    PRODUCT_RULES,
    assign_dense_keys,
    dense_rank_by,
    group_ranks,
    drop_columns,
    expect_all_or_drop,
    latest_per_key,
    max_key,
    merge_upsert,
    rank_by,
    row_number_by,
    rule_failure_counts,
    scd1_upsert,
    scd2_history,
)
from strata.operators.columns import union_by_name
from strata.operators.dedup import dedup_order_lines
from strata.operators.scd import stamp_audit_times

UTC = dt.timezone.utc


def ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_drop_ignores_absent_column(spark):
    df = spark.createDataFrame([(1, "a")], "id long, x string")
    assert drop_columns(df, "x", "_rescued_data").columns == ["id"]


def test_union_by_name_matches_case_and_order(spark):
    a = spark.createDataFrame([(1, "a")], "customer_id long, email string")
    b = spark.createDataFrame([("b", 2)], "Email string, Customer_Id long")
    out = union_by_name(a, b)
    assert out.columns == ["customer_id", "email"]
    assert sorted(out.collect()) == [(1, "a"), (2, "b")]


def test_quality_rules_drop_and_count(spark):
    df = spark.createDataFrame([(None, "n"), (1, None), (None, None), (2, "ok")], "product_id long, product_name string")
    from pyspark.sql import Observation

    obs = Observation("rules")
    kept = expect_all_or_drop(df, PRODUCT_RULES, obs).collect()
    assert kept == [(2, "ok")]
    assert obs.get == {"rule1": 2, "rule2": 2}
    counts = {r.rule: r.failed_rows for r in rule_failure_counts(df, PRODUCT_RULES).collect()}
    assert counts == {"rule1": 2, "rule2": 2, "passed": 1}


def test_count_per_domain_counts_non_null_ids(spark):
    from strata.plans.reports import count_per_domain

    df = spark.createDataFrame([(1, "d"), (1, "d"), (None, "d"), (2, None)], "customer_id long, domain string")
    got = {r.domain: r.total_customers for r in count_per_domain(df).collect()}
    assert got == {"d": 2, None: 1}


def test_all_ranks_share_one_sort(spark, capsys):
    df = spark.createDataFrame([(1, 1, None, 1, 2024, 5.0)], "order_id long, line_no int, updated_at timestamp, batch_id int, Year int, total_amount double")
    df.transform(group_ranks()).explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Sort [" in line and "total_amount" in line]
    assert len(sorts) == 1


def test_ranks_on_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, 30.0), (2, 1, 30.0), (3, 1, 20.0), (4, 1, None)],
        "order_id long, line_no int, total_amount double",
    ).withColumn("Year", F.lit(2024)).withColumn("updated_at", F.lit(None).cast("timestamp")).withColumn("batch_id", F.lit(1))
    out = df.transform(dense_rank_by()).transform(rank_by()).transform(row_number_by()).orderBy("order_id").collect()
    assert [r.flag for r in out] == [1, 1, 2, 3]
    assert [r.rank_flag for r in out] == [1, 1, 3, 4]
    assert [r.row_number for r in out] == [1, 2, 3, 4]


def test_dense_keys_independent_of_partitioning(spark):
    for parts in (1, 3, 7):
        df = spark.createDataFrame([(30,), (10,), (20,)], "id long").repartition(parts)
        got = {r.id: r.k for r in assign_dense_keys(df, ["id"], "k", 7).collect()}
        assert got == {10: 8, 20: 9, 30: 10}


def test_max_key_of_empty_and_missing_dimension(spark):
    empty = spark.createDataFrame([], "k long")
    assert max_key(empty, "k").first()[0] == 0
    assert max_key(None, "k").first()[0] == 0


def test_latest_per_key_prefers_time_then_delivery(spark):
    df = spark.createDataFrame(
        [(1, ts(3), 1, "new"), (1, ts(2), 5, "late old"), (1, ts(3), 2, "resent"), (2, ts(1), 1, "only")],
        "customer_id long, updated_at timestamp, batch_id int, v string",
    )
    from strata.operators.dedup import latest_version_order

    got = {r.customer_id: r.v for r in latest_per_key(df, ["customer_id"], latest_version_order()).collect()}
    assert got == {1: "resent", 2: "only"}


def test_order_line_dedup_null_keys_and_amounts(spark):
    rows = [
        (1, 1, None, 5, 10.0, 1),
        (1, 2, None, 5, None, 3),
        (1, 3, 7, 5, 2.0, 1),
        (1, 4, 7, 5, 2.0, 1),
    ]
    df = spark.createDataFrame(rows, "order_id long, line_no int, customer_id long, product_id long, total_amount double, quantity int")
    df = df.withColumn("updated_at", F.lit(ts(1))).withColumn("batch_id", F.lit(1))
    got = {r.customer_id: r.line_no for r in dedup_order_lines(df).collect()}
    assert got == {None: 1, 7: 3}


def test_merge_upsert_replaces_inserts_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    source = spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string")
    assert sorted(merge_upsert(target, source, ["id"]).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_merge_upsert_rejects_repeated_source_key(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    source = spark.createDataFrame([(2, "c"), (2, "d")], "id long, v string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, source, ["id"])


def test_merge_null_key_default_and_null_safe(spark):
    target = spark.createDataFrame([(None, "a")], "id long, v string")
    source = spark.createDataFrame([(None, "b")], "id long, v string")
    assert merge_upsert(target, source, ["id"]).count() == 2
    assert merge_upsert(target, source, ["id"], null_safe=True).collect() == [(None, "b")]


def test_scd1_keeps_key_and_create_date(spark):
    run1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    run2 = dt.datetime(2024, 2, 1, tzinfo=UTC)
    first = spark.createDataFrame([(10, "a@x"), (20, "b@x")], "customer_id long, email string")
    dim1 = scd1_upsert(first, None, "customer_id", "DimCustomerKey", run1).cache()
    second = spark.createDataFrame([(20, "moved@y"), (5, "new@z")], "customer_id long, email string")
    dim2 = {r.customer_id: r for r in scd1_upsert(second, dim1, "customer_id", "DimCustomerKey", run2).collect()}
    assert dim2[10].DimCustomerKey == 1 and dim2[10].update_date == dt.datetime(2024, 1, 1)
    assert dim2[20].DimCustomerKey == 2 and dim2[20].email == "moved@y"
    assert dim2[20].create_date == dt.datetime(2024, 1, 1) and dim2[20].update_date == dt.datetime(2024, 2, 1)
    assert dim2[5].DimCustomerKey == 3 and dim2[5].create_date == dt.datetime(2024, 2, 1)


def test_scd1_empty_existing_dimension_starts_at_one(spark):
    run = dt.datetime(2024, 1, 1, tzinfo=UTC)
    empty = spark.createDataFrame(
        [], "DimCustomerKey long, customer_id long, email string, create_date timestamp, update_date timestamp"
    )
    rows = spark.createDataFrame([(7, "a")], "customer_id long, email string")
    assert scd1_upsert(rows, empty, "customer_id", "DimCustomerKey", run).first().DimCustomerKey == 1


def test_scd2_late_change_is_placed_by_sequence(spark):
    changes = spark.createDataFrame(
        [(1, "A", ts(1)), (1, "A", ts(3)), (1, "B", ts(2)), (2, None, ts(1)), (2, None, ts(4))],
        "product_id long, v string, updated_at timestamp",
    )
    got = sorted(
        (r.product_id, r.v, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current)
        for r in scd2_history(changes, ["product_id"], "updated_at", ["v"]).collect()
    )
    assert got == [(1, "A", 1, 2, False), (1, "A", 3, None, True), (1, "B", 2, 3, False), (2, None, 1, None, True)]


def test_audit_times(spark):
    run = dt.datetime(2025, 1, 1, tzinfo=UTC)
    stored = spark.createDataFrame([(1, ts(1), ts(1)), (2, ts(1), ts(1))], "customer_id long, create_date timestamp, update_date timestamp")
    incoming = spark.createDataFrame([(2,), (3,), (3,)], "customer_id long")
    got = {r.customer_id: (r.create_date, r.update_date) for r in stamp_audit_times(stored, incoming, "customer_id", run).collect()}
    new = dt.datetime(2025, 1, 1)
    assert got == {1: (ts(1), ts(1)), 2: (ts(1), new), 3: (new, new)}
