"""Spot signatures: neighbours by plain Python, and how well fingerprints tell edits from others."""

import pyarrow as pa

from strata.llm.spots import fingerprint_documents, likeness, spot_sets
from tests.conftest import data_dir


def edited_texts(rows):
    rows = sorted(rows, key=lambda r: -r[0])
    out = {}
    for i, (doc, text) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        cut = len(text) // 3
        out[doc] = (len(text), text[: len(text) - cut] + after[:cut])
    return out


def test_neighbours_and_likeness_on_whole_table(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    expected = edited_texts([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    rows = fingerprint_documents(docs).collect()
    assert {r.doc_id: (r.n_chars, r.edited_text) for r in rows} == expected and len(rows) == len(expected)
    long = [r for r in rows if r.n_chars > 300]
    assert sum(r.near_edited > r.near_next for r in long) > 0.98 * len(long)


def test_odd_rows(spark):
    rows = [(3, "The end."), (3, "The end."), (None, None), (5, ""), (9, "é" * 7), (1, "word " * 50000)]
    docs = spark.createDataFrame([(d, t, 0, 0) for d, t in rows], "doc_id long, text string, block int, key int")
    got = fingerprint_documents(docs).collect()
    assert len(got) == 6 and len({r.fingerprint for r in got if r.doc_id == 3}) == 1
    assert [r.near_next for r in got if r.doc_id == 3].count(1.0) == 1
    assert fingerprint_documents(docs.limit(0)).count() == 0
    single = fingerprint_documents(docs.where("doc_id = 9")).collect()
    assert [(r.n_chars, r.near_next) for r in single] == [(7, 1.0)]


def test_likeness_is_pruned_by_size():
    small, large = spot_sets(pa.array(["the cat sat down", "the cat sat down and the dog ran off and the bird flew away"]))
    assert 0 < likeness(small, large) < 0.5 and likeness(small, large, 0.5) == 0.0 and likeness(small, small, 1.0) == 1.0
