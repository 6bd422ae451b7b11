"""Removal of repeated passages against brute force, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from strata.llm.passages import RepeatedPassages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, width):
    words = [WORD.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - width + 1) if counts[tuple(w[i : i + width])] > 1 for k in range(width)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("shard_segments", [8192, 3])
def test_equals_brute_force(spark, shard_segments):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(900)] + ["É", "x|y"]
    shared = [rng.choices(vocabulary, k=k) for k in (34, 35, 36, 60, 200)]
    texts = [None, "", " \n ", "la " * 400, "short text"]
    for _ in range(70):
        words = rng.choices(vocabulary, k=rng.randint(0, 120))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += texts[-3:] + [texts[-1] + " tail"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = remove_repeated_passages(docs, RepeatedPassages(shard_segments=shard_segments)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == brute_force(texts, 35)


def test_repeated_rows(spark):
    text = " ".join(f"v{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a b")], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(2, 0), (40, 40), (40, 40)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
