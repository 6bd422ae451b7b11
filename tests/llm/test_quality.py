"""Quality rules against plain Python, and held-out accuracy of the classifier."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import queries
from strata.llm.quality_model import fit_quality_network, score_quality
from strata.llm.quality_rules import apply_quality_rules, ngram_ratios
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered), failed
    )


def test_statistics_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "é" * 50, "one line\none line\n\n \n one line", "a b " * 4000, "x#*y | <z>\r\n" * 9]
    for _ in range(60):
        vocabulary = ["ab", "é€x", "\U0001f600", "#tag", "n b", "|", "z"][: rng.randint(1, 7)]
        texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "  ", "\x0b"]) for _ in range(rng.randint(1, 90))))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    ratios = ngram_ratios(docs, docs.limit(0))
    got = {r.doc_id: tuple(r)[1:7] for r in apply_quality_rules(docs, ratios).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts)}
    assert apply_quality_rules(docs.limit(0), ratios).count() == 0


def test_rules_keep_good_documents_and_drop_bad_ones(spark):
    kept = queries.quality_rules(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    found = {(r.quality, r.kept): r["count"] for r in kept.where("NOT base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert found.get((1, False), 0) < 0.01 * found[1, True]
    assert found.get((0, True), 0) < 0.1 * found[0, False]


@pytest.mark.parametrize("left_out", [0, 75, 100])
def test_languages_with_few_trusted_documents_are_kept(spark, left_out):
    """Good documents stay, whether trusted or not and however few of their language are."""
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet").join(docs.select("doc_id", "lang"), "doc_id")
    held_out = (F.col("doc_id") % 4 == 0) | ((F.col("lang") == "de") & (F.crc32(F.col("doc_id").cast("string")) % 100 < left_out))
    ratios = ngram_ratios(docs, labels.where("quality = 1").where(~held_out))
    rated = apply_quality_rules(docs, ratios).where("NOT base_failed").join(labels.withColumn("held_out", held_out), "doc_id")
    good = rated.where("quality = 1").groupBy("lang", "held_out").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    assert len({r.lang for r in good}) == 4 and min(r.kept for r in good) > 0.9, good
    assert rated.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0] < 0.1


def test_copies_count_once(spark):
    texts = ["plain words of one kind", "other sentences, never trusted"]
    rows = [(0, texts[0]), (1, texts[1]), (2, texts[0])]
    few = spark.createDataFrame(rows, "doc_id long, text string")
    many = spark.createDataFrame(rows + [(i, texts[1]) for i in range(10, 90)], "doc_id long, text string")
    trusted = few.where("doc_id = 2")
    assert (ngram_ratios(few, trusted) == ngram_ratios(many, trusted)).all() and ngram_ratios(few, trusted).any()


def test_classifier_on_held_out_labels(spark):
    scores = queries.quality_scores(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_classifier_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "text"), (2, "y" * 100000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    scores = [r.score for r in score_quality(docs, fit_quality_network(docs, labels)).collect()]
    assert scores == [0.5] * 4
