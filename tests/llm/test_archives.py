"""Hash trees of archive replicas, and dated URL lists, on small rows made up for the test."""

import random

from pyspark.sql import functions as F

from strata.llm.fixity import compare_hash_trees, warc_records, write_hash_tree
from strata.llm.url_lists import judge_captures


def test_damage_is_located(spark, scratch_dir):
    pages = [(i, f"http://h{i % 5}.example/{i}", "é" * (i % 300)) for i in range(400)] + [(None, None, None), (7, "http://h2.example/7", "x" * 200000)]
    records = warc_records(spark.createDataFrame(pages, "page_id long, url string, html string"), file_records=100).cache()
    rows = {(r.file, r.offset): bytes(r.record) for r in records.collect()}
    ends = {}
    for (file, offset), record in sorted(rows.items()):
        assert ends.get(file, 0) == offset and record.startswith(b"WARC/1.1\r\n")
        ends[file] = offset + len(record)
    assert len(rows) == len(pages)
    places = random.Random(1).sample(sorted(rows), 5)
    is_at = lambda p: (F.col("file") == p[0]) & (F.col("offset") == p[1])
    other = records.where(~is_at(places[0]))
    for place in places[1:]:
        other = other.withColumn("record", F.when(is_at(place), F.lit(b"damaged")).otherwise(F.col("record")))
    write_hash_tree(records, f"{scratch_dir}/a")
    write_hash_tree(other, f"{scratch_dir}/b")
    found = {(r.file, r.offset): r.status for r in compare_hash_trees(spark, f"{scratch_dir}/a", f"{scratch_dir}/b").collect()}
    assert found == {places[0]: "missing from second"} | {p: "changed" for p in places[1:]}
    assert compare_hash_trees(spark, f"{scratch_dir}/a", f"{scratch_dir}/a").count() == 0


def test_captures_are_judged_at_fetch_time(spark):
    rng = random.Random(8)
    hosts = ["a.example", "b.a.example", "example", "c.test", "x.c.test", "other"]
    changes = [(rng.choice(hosts[:5]), rng.randint(0, 60), rng.random() < 0.5) for _ in range(60)] + [(None, 1, True), ("other", None, True)]
    captures = [(i, f"HTTP://{rng.choice(['', 'me@'])}{rng.choice(hosts).upper()}{rng.choice(['', ':80', '.'])}/p?q=a.example", rng.randint(0, 60)) for i in range(300)]
    captures = [(*c, 'old') for c in captures]
    captures += [(1, None, 5, ""), (2, "no address", 5, ""), (3, "http://c.test/", None, ""), captures[0]]

    def expected(url, at):
        host = (url or "").lower().partition("//")[2].partition("/")[0].rpartition("@")[2].partition(":")[0].rstrip(".")
        best = None
        for entry in hosts:
            if at is None or not (host == entry or host.endswith("." + entry)):
                continue
            past = [(t, listed) for e, t, listed in changes if e == entry and t is not None and t <= at]
            if past and max(past)[1] and (best is None or len(entry) > len(best)):
                best = entry
        return best

    shift = lambda df, name: df.withColumn(name, F.timestamp_seconds(name))
    got = judge_captures(
        shift(spark.createDataFrame(captures, "capture long, url string, fetched_at long, entry string"), "fetched_at"),
        shift(spark.createDataFrame(changes, "entry string, changed_at long, listed boolean"), "changed_at"),
    ).collect()
    assert len(got) == len(captures)
    key = lambda row: (row[0], str(row[1]))
    wanted = {key(c): expected(c[1], c[2]) for c in captures}
    assert {key(r): r.entry for r in got} == wanted and all(r.blocked == (r.entry is not None) for r in got)
