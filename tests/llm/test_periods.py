"""Periodic runs against a brute-force search."""

import random

import numpy as np
import pytest

from strata.llm.periods import WaveletMatrix, collapse_periodic_runs, find_runs


def plain_runs(words, shortest):
    """All (start, length, period) by trying every period at every place."""
    out = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q):
                out.setdefault((i, j + q - i), q)
            i = j
    return sorted((s, n, q) for (s, n), q in out.items())


def odd_sequences():
    rng = random.Random(5)
    yield from ([], [1], [1] * 300, [1, 2] * 40, [1] * 30 + [2] + [1] * 30 + [2] + [1] * 30, [1, 2, 1, 2, 1] * 9)
    yield [1, 2] * 20 + [1] + [1, 2] * 20  # touching stretches of one period: a run for every odd distance
    fib = [[1], [1, 2]]
    while len(fib[-1]) < 400:
        fib.append(fib[-1] + fib[-2])
    yield fib[-1]
    yield [bin(i).count("1") % 2 for i in range(512)]
    for kinds in (1, 2, 2, 2, 3, 3, 5, 40):
        for _ in range(25):
            out = []
            while len(out) < 150:
                part = [rng.randrange(kinds) for _ in range(rng.randint(1, 25))]
                out += part * rng.choice([1, 1, 2, 3, 7])
            yield out


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_brute_force(shortest):
    texts = list(odd_sequences())
    symbols, begins = [], []
    for number, text in enumerate(texts):
        begins.append(len(symbols))
        symbols += [*text, 1000 + number]
    start, length, period = find_runs(np.array(symbols, np.uint64), shortest)
    got = [[] for _ in texts]
    for s, n, q in zip(start, length, period):
        text = int(np.searchsorted(begins, s, side="right")) - 1
        got[text].append((int(s) - begins[text], int(n), int(q)))
    assert got == [plain_runs(text, shortest) for text in texts]


def test_wavelet_matrix_equals_sorting():
    rng = np.random.default_rng(3)
    values = rng.permutation(777)
    index = WaveletMatrix(values)
    low = rng.integers(0, 776, 500)
    high = rng.integers(low + 1, 778)
    bound = rng.integers(0, 2000, 500)
    assert index.below(low, high, bound).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(low, high, bound)]
    n = rng.integers(0, high - low)
    assert index.nth(low, high, n).tolist() == [np.sort(values[a:b])[k] for a, b, k in zip(low, high, n)]


def test_collapsed_documents(spark):
    song = "one two three four " * 5
    rows = [
        (1, f"Before {song} after\nall."), (2, None), (3, " \n"), (4, "a " * 200_000), (5, "no repeats here"), (5, "a b " * 6),
        (None, "x\x0by " * 7), (6, "One two three four " + song),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, runs int")
    got = sorted(collapse_periodic_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.n_words))
    told = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in got]
    assert told == [
        (1, 23, [(1, 20, 4)], "Before one two three four after all."),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 200_000, [(0, 200_000, 1)], "a"),
        (5, 3, [], "no repeats here"),
        (5, 12, [(0, 12, 2)], "a b"),
        (6, 24, [(1, 23, 4)], "One two three four one"),
        (None, 14, [(0, 14, 2)], "x y"),
    ]
    assert collapse_periodic_runs(docs.limit(0)).count() == 0
