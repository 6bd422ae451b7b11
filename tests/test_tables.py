"""Table writes, registration and keyed create-or-merge."""

import os

import pytest

from strata.sources.tables import (
    Lakehouse,
    create_or_upsert,
    overwrite_folder,
    publish,
    read_path,
    read_table,
    register_external,
    table_location,
)


def test_overwrite_replaces_folder_contents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "t")
    overwrite_folder(spark.createDataFrame([(1,), (2,)], "id long"), folder)
    overwrite_folder(spark.createDataFrame([(3,)], "id long"), folder)
    assert read_path(spark, folder).collect() == [(3,)]


def test_register_twice_is_harmless(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "r")
    overwrite_folder(spark.createDataFrame([(1, "x")], "id long, v string"), folder)
    spark.sql("CREATE DATABASE IF NOT EXISTS reg_test")
    register_external(spark, "reg_test.r", folder)
    register_external(spark, "reg_test.r", folder)
    assert read_table(spark, "reg_test.r").collect() == [(1, "x")]


def test_unknown_table_name_is_an_error(spark):
    with pytest.raises(Exception):
        read_table(spark, "reg_test.never_registered").collect()


def test_publish_keeps_previous_version_until_swapped(spark, scratch_dir):
    lake = Lakehouse(scratch_dir, "pub_")
    lake.create_layers(spark, ["gold"])
    name, base = lake.table("gold", "t"), lake.path("gold", "t")
    publish(spark, spark.createDataFrame([(1,)], "id long"), name, base)
    first = table_location(spark, name)
    current = read_table(spark, name)
    publish(spark, current.union(spark.createDataFrame([(2,)], "id long")), name, base)
    assert table_location(spark, name) != first
    assert sorted(read_table(spark, name).collect()) == [(1,), (2,)]
    assert read_path(spark, first).collect() == [(1,)]


def test_create_then_upsert_by_existence(spark, scratch_dir):
    lake = Lakehouse(scratch_dir, "cou_")
    lake.create_layers(spark, ["gold"])
    name, base = lake.table("gold", "c"), lake.path("gold", "c")
    create_or_upsert(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), name, base, ["id"])
    create_or_upsert(spark, spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string"), name, base, ["id"])
    create_or_upsert(spark, spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string"), name, base, ["id"])
    assert sorted(read_table(spark, name).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_partition_merge_moves_keys_and_unregisters_empty_partitions(spark, scratch_dir):
    from strata.sources.tables import merge_partitions, registered_partitions

    lake = Lakehouse(scratch_dir, "pm_")
    lake.create_layers(spark, ["gold"])
    name, base = lake.table("gold", "f"), lake.path("gold", "f")
    schema = "k long, v string, Year int"
    first = spark.createDataFrame([(1, "a", 2021), (2, "b", 2022), (3, "c", None), (None, "n", 2022)], schema)
    merge_partitions(spark, first, name, base, ["k"], "Year", null_safe=True)
    assert registered_partitions(spark, name) == {2021, 2022, None}
    untouched = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    # key 1 moves from 2021 (which is left empty) to 2023; the NULL key is replaced in place
    second = spark.createDataFrame([(1, "a2", 2023), (None, "n2", 2022)], schema)
    merge_partitions(spark, second, name, base, ["k"], "Year", null_safe=True)
    assert registered_partitions(spark, name) == {2022, 2023, None}
    got = sorted(read_table(spark, name).collect(), key=str)
    assert got == sorted([(1, "a2", 2023), (2, "b", 2022), (3, "c", None), (None, "n2", 2022)], key=str)
    assert untouched  # partitions were registered by the first load
