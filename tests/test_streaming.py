"""Streaming ingest, change tables and the streamed type 2 history, on small built inputs."""

import datetime as dt
import os
from pyspark.sql import types as T
from strata.streaming.files import append_to_parquet, stream_parquet_files


def _land(df, folder, name):
    df.write.parquet(os.path.join(folder, name))


def test_resume_takes_each_file_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    sink, ck = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "ck")
    rows = spark.range(10).selectExpr("id", "CAST(id < 7 AS INT) AS first")
    _land(rows.where("first = 1"), landing, "d1")
    counts = []
    for step in ("run", "rerun", "land", "rerun"):
        if step == "land":
            _land(rows.where("first = 0"), landing, "d2")
            continue
        append_to_parquet(stream_parquet_files(spark, landing, rows.schema), sink, ck)
        counts.append(spark.read.parquet(sink).count())
    assert counts == [7, 7, 10]


def _change(pid, name, price, day, batch):
    return (pid, name, "brand", "cat", price, None, None, dt.datetime(2024, 1, day), batch)
