"""Language identification: held-out accuracy, n-grams against plain Python, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm import queries
from strata.llm.language import Subwords, fit_language_model, identify_languages, subword_buckets
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = queries.languages(spark, data_dir("sf0.1")).where("held_out").join(docs, "doc_id").collect()
    right = [r.lang_pred == r.lang for r in rows]
    assert len(rows) > 3000 and np.mean(right) > 0.97
    assert np.mean([r.accepted for r in rows]) > 0.95
    # Scores are probabilities: their mean is about the share of right predictions.
    assert abs(np.mean([r.score for r in rows]) - np.mean(right)) < 0.03


def test_ngrams_lie_within_words():
    texts = ["Ab c!", "", "é  xyz", "7"]
    folded = [" ab c   ", "   ", " é  xyz  ", "    "]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    bucket, counts = subword_buckets(data, offsets, Subwords())
    plain = []
    for text in folded:
        raw = text.encode()
        grams = {(i, n): raw[i : i + n] for n in (3, 4) for i in range(len(raw) - n + 1)}
        plain.append(sum(b" " not in g[1:-1] for g in grams.values()))
    assert counts.tolist() == plain and len(bucket) == sum(plain)


def test_odd_texts(spark):
    learn = [(i, text * 3, lang) for i in range(40) for text, lang in (("der die und das nicht ", "de"), ("the and of that with ", "en"))]
    learn += [(100, None, "en"), (101, "words", None), (102, "1 2 3", "de")]
    docs = spark.createDataFrame([(i, t, lang, 1.0) for i, (_, t, lang) in enumerate(learn)], "doc_id int, text string, lang string, score double")
    model = fit_language_model(docs)
    assert model.languages == ("de", "en")
    odd = [(1, None), (2, " \n"), (3, "12 %"), (4, "und nicht " * 50_000), (4, "that"), (None, "of the"), (5, "漢字")]
    rows = identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [(r.doc_id, r.best) for r in rows[:6]] == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "en"), (None, "en")]
    assert rows[0].score == 0 and rows[6].lang == "und" and rows[6].best in model.languages
    nothing = fit_language_model(docs.limit(0))
    assert [r.lang for r in identify_languages(docs.limit(1), nothing).collect()] == ["und"]
    assert identify_languages(docs.limit(0), model).count() == 0
