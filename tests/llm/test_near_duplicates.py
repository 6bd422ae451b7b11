"""Near-duplicate components against brute force on small texts made up for the test."""

import random
import re

import pytest

from strata.llm.minhash import NearDuplicates, keep_one_per_component, near_duplicate_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = WORD.findall((text or "").translate(FOLD))
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            if group[a] != least or group[b] != least:
                group[a] = group[b] = least
                changed = True
    return {i: (i, len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 300))
        for _ in range(rng.randint(1, 14)):
            rate = rng.choice([0, 0.005, 0.02, 0.04, 0.08])
            words = [rng.choice(vocabulary) if rng.random() < rate else w for w in base]
            rows.append(rng.choice([" ", "\n", "\t \r"]).join(words))
    rows += [None, "", " \n ", "One", "one", "two words", "TWO  words", "é É", "nbsp joined word", "long " * 30000]
    return [(i * 7 % 1009, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("block", [4096, 3])
def test_components_equal_brute_force(spark, block):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, n int")
    settings = NearDuplicates(shingle_words=4, block=block)
    got = {r.doc_id: tuple(r) for r in near_duplicate_components(docs, settings).collect()}
    assert got == brute_force(rows, 4, 80)


def test_odd_rows(spark):
    text = "some text with more than five words in it"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text), (9, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_components(docs).collect()), key=str)
    assert got == [(2, 5, 2, True), (4, 5, 2, False), (4, 5, 2, False), (9, 0, 9, True), (None, 5, None, True)]
    kept = keep_one_per_component(docs)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 9, None]
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_every_text_of_a_repeated_id_links(spark):
    texts = {name: [f"{name}{i}" for i in range(60)] for name in "abc"}
    near = lambda name: " ".join([*texts[name][:-1], "other"])
    rows = [(1, "a"), (5, "a"), (5, "b"), (5, "c")]
    rows = [(i, " ".join(texts[name])) for i, name in rows] + [(9, near("b")), (8, near("c")), (7, "on its own")]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (5, 1), (9, 1), (8, 1), (7, 7)}
