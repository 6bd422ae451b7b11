"""Personal data against Python's re.  All addresses and numbers are made up for the test."""

import random
import re

from strata.llm.privacy import KINDS, find_personal_data, remove_personal_data, revealing_terms, with_personal_data, write_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [
        (m.start(), KINDS.index(kind), m.end())
        for kind, pattern in PLAIN.items()
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(4)
    parts = ["a@b.c", "_d@e.f", "@", ".", "x.y@", "1.2.3.4", ".5.6", "256.1.1.1", "010.000.1.255", "4111 1111 1111 1111", "4111-1111", "-", " ",
             "+1 (437) 555-0689", "+", "12", "(", "é", "\U0001f600", "ab", "\n", "5500000000000004", "%", "0"]
    texts = [None, "", "1" * 30000, "a" * 30000, "a@" + "b." * 20000, "1 " * 20000, "+1" + " " * 20000, "a@b.c " * 500]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.base for r in find_personal_data(docs).select("doc_id", write_spans("base_spans").alias("base")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain_spans(text), text


def test_terms_that_reveal_a_value_are_found(spark):
    rng = random.Random(6)
    fill = lambda n: " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "omega", "sigma"]) for _ in range(n))
    rows = [(i, f"{fill(9)} Zorblatt (zor@made-up.example) {fill(9)}", "s", 1) for i in range(6)]
    rows += [(100 + i, fill(30), "s", 1) for i in range(60)] + [(200, None, None, None), (201, "Zorblattov", "s", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value string, n_chars int")
    found = {r.doc_id: [(r.text[s.start : s.end], KINDS[s.kind]) for s in r.spans] for r in find_personal_data(docs).collect() if r.spans}
    assert found == {i: [("Zorblatt", "term"), ("zor@made-up.example", "email")] for i in range(6)}
    clean = {r.doc_id: r for r in remove_personal_data(docs).collect()}
    assert clean[0].text == rows[0][1].replace("Zorblatt", "[term]").replace("zor@made-up.example", "[email]")
    assert clean[0].n_chars == len(clean[0].text) and clean[200].text is None and clean[201].text == "Zorblattov"
    assert find_personal_data(docs.limit(0)).count() == 0


def test_copies_do_not_hide_a_revealing_term(spark):
    texts = [f"{w} Zorblatt zor@made-up.example {w}" for w in ("alpha", "beta", "gamma")]
    rows = texts + texts[:1] * 300 + [f"alpha beta gamma {i}" for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = revealing_terms(with_personal_data(docs)).collect()
    assert [(r.term, round(r.disclosure, 1)) for r in found if r.term == "zorblatt"] == [("zorblatt", 1.0)]


def test_values_that_occur_once_have_revealing_terms(spark):
    rows = ["alpha Zorblatt zor@made-up.example beta"] + [f"alpha beta gamma {i}" for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    assert remove_personal_data(docs).where("doc_id = 0").first().text == "alpha [term] [email] beta"


def test_other_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "mail a@b.c now", "mine", 7, None)], "doc_id long, text string, spans string, base_spans int, value string")
    assert [tuple(r) for r in remove_personal_data(docs).collect()] == [(1, "mail [email] now", "mine", 7, None)]


def test_a_text_with_very_many_addresses(spark):
    """Work for a text grows with its length: 100,000 addresses, with and without spaces between them."""
    listed = [f"m{i}@made-up.example" for i in range(100_000)]
    docs = spark.createDataFrame([(1, " and ".join(listed)), (2, ";".join(listed)), (3, "nothing")], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert clean == {1: " and ".join(["[email]"] * 100_000), 2: ";".join(["[email]"] * 100_000), 3: "nothing"}
