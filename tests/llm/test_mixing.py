"""The source mix against a plain computation of targets, on small made-up documents."""

import re
from collections import defaultdict

from strata.llm.mixing import MixPlan, apply_mix, mix_sources

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes):
    """Share by weight, fix the sources that overflow, share again."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: [ord(c) for c in n]) + [n for n in sizes if n is None]
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    fixed = {}
    while True:
        free = [n for n in names if n not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if share[n] > 3 * sizes[n]]
        if not over:
            return fixed | share
        fixed |= {n: 3 * sizes[n] for n in over}


def made_up_documents():
    rows, number = [], 0
    for source, count, words in [("b", 40, 700), ("a", 3, 90), (None, 9, 200), ("é", 30, 400), ("Z", 2, 5), ("empty", 3, 0), ("c", 300, 60)]:
        for k in range(count):
            number += 1
            rows.append((number, " \n".join(f"w{k}" for _ in range(words + k % 7 * (words > 0))) if words else None, source, 5, k))
    return rows


def test_targets_and_taken_words(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, block int")
    got = mix_sources(docs, MixPlan(slots_per_task=100)).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len(WORDS.findall(text or ""))
    targets, taken = plain_targets(sizes), defaultdict(int)
    for row in got:
        assert abs(row.target - targets[row.source]) < 1e-6 * max(1, row.target)
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 4 * 64 for s in sizes)
    again = mix_sources(docs.repartition(7), MixPlan(slots_per_task=1000)).collect()
    assert sorted(again, key=str) == sorted(got, key=str)


def test_mixed_documents_hold_the_taken_words(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, text string, source string, n_chars int, block int")
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect() if r.taken}
    got = defaultdict(int)
    for row in apply_mix(docs).collect():
        assert row.n_chars == len(row.text)
        got[row.doc_id] += len(WORDS.findall(row.text))
    assert got == taken


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "c", None), (2, None, None)], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 4 and mix_sources(docs.limit(0)).count() == 0
    assert apply_mix(docs).columns == docs.columns and apply_mix(docs.limit(0)).count() == 0
