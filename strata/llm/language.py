"""Language identification by averaged subword embeddings and a linear softmax.

A text is read as byte n-grams within words; every n-gram is hashed to one of a fixed number of
vectors.  The mean of a document's vectors goes through a linear layer and a softmax.  Vectors and layer
are fitted together by stochastic gradient descent.  Documents left out of fitting set the softmax's
temperature, so that scores are probabilities, and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import map_texts, row_groups, string_buffers

#: Stands for a language that is not known.
UNDETERMINED = "und"


@dataclass(frozen=True)
class Subwords:
    """Settings of the model and of its training.

    Fitting takes ``documents`` texts of at most ``document_bytes``, evenly from the ``languages`` most frequent
    languages; this bounds what the driver holds.  ``rejected`` is the share of right predictions that rejection may cost.
    """

    sizes: tuple[int, ...] = (3, 4)
    bucket_bits: int = 16
    dimensions: int = 12
    epochs: int = 6
    rate: float = 2.0
    seed: int = 3
    documents: int = 3000
    document_bytes: int = 1 << 15
    languages: int = 500
    rejected: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model; ``scores`` holds each vector's share in the logit of each language."""

    languages: tuple[str, ...]
    scores: np.ndarray
    offsets: np.ndarray
    least_score: float
    settings: Subwords


# Letters A-Z count as a-z, bytes of other scripts as they are; everything else separates words.
_SEPARATOR = ord(" ")
_FOLD = np.full(256, _SEPARATOR, np.uint8)
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


def subword_buckets(data: np.ndarray, offsets: np.ndarray, settings: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of some texts, and how many each text has.

    An n-gram lies within one word; the separators before and after the word may be its ends.
    """
    rows = len(offsets) - 1
    # Two separators follow each text, so that no n-gram spans two texts.
    text = np.insert(_FOLD[data], np.repeat(offsets[1:], 2), _SEPARATOR)
    text = np.concatenate([[_SEPARATOR], text]).astype(np.uint64)
    begins = np.append(0, offsets[1:] + 2 * np.arange(1, rows + 1))
    gap = text == _SEPARATOR
    places, buckets = [], []
    for size in settings.sizes:
        count = len(text) - size + 1
        if count < 1:
            continue
        inner = np.zeros(count, bool)
        for k in range(1, size - 1):
            inner |= gap[k : k + count]
        place = np.flatnonzero(~inner)
        code = np.full(len(place), size, np.uint64)
        for k in range(size):
            code = code << np.uint64(8) | text[place + k]
        places.append(place)
        buckets.append((code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - settings.bucket_bits)).astype(np.int64))
    if not places:
        return np.zeros(0, np.int64), np.zeros(rows, np.int64)
    place, bucket = np.concatenate(places), np.concatenate(buckets)
    row = np.searchsorted(begins, place, side="right") - 1
    order = np.argsort(row, kind="stable")
    return bucket[order], np.bincount(row, minlength=rows)[:rows]


def _bytes_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def train(texts: list[str], labels: np.ndarray, kinds: int, settings: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """Fit vectors and layer to ``texts``; returns each bucket's logits and the offsets."""
    rng = np.random.default_rng(settings.seed)
    vectors = ((rng.random((1 << settings.bucket_bits, settings.dimensions)) - 0.5) / settings.dimensions).astype(np.float32)
    layer, offsets = np.zeros((settings.dimensions, kinds), np.float32), np.zeros(kinds, np.float32)
    seen = np.zeros(len(vectors), bool)
    cut = []
    for text in texts:
        bucket, count = np.unique(subword_buckets(*_bytes_of(text), settings)[0], return_counts=True)
        cut.append((bucket, (count / max(1, count.sum())).astype(np.float32)))
        seen[bucket] = True
    steps, total = 0, settings.epochs * len(cut)
    for _ in range(settings.epochs):
        for at in rng.permutation(len(cut)):
            bucket, share = cut[at]
            rate = settings.rate * (1 - steps / total)
            steps += 1
            mean = share @ vectors[bucket]
            logits = mean @ layer + offsets
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[at]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            offsets -= 0.01 * rate * error
            vectors[bucket] -= rate * share[:, None] * back
    vectors[~seen] = 0
    return vectors @ layer, offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _logits(data: np.ndarray, offsets: np.ndarray, scores: np.ndarray, settings: Subwords) -> np.ndarray:
    """Mean logits of every text; zero where there are no n-grams."""
    bucket, counts = subword_buckets(data, offsets, settings)
    row = np.repeat(np.arange(len(counts)), counts)
    sums = [np.bincount(row, weights=scores[bucket, kind], minlength=len(counts)) for kind in range(scores.shape[1])]
    return np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None]


def fit_language_model(docs: DataFrame, settings: Subwords = Subwords()) -> LanguageModel:
    """Learn the values of ``lang`` from the texts of ``docs`` (doc_id, text, lang).

    Rows without a text or language are left out.  Without any row the model knows no language.
    """
    usable = docs.select("doc_id", "text", "lang").where(
        (F.octet_length("text") <= settings.document_bytes) & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()
    )
    luck = F.xxhash64("doc_id")
    # One row per language, of the most frequent ones.  A share of each, drawn by the hash, holds about twice
    # the documents wanted, so that ranking them stays small however many there are.
    counts = usable.groupBy("lang").agg(F.count("*").alias("rows")).orderBy(F.col("rows").desc(), "lang").limit(settings.languages)
    drawn = (luck / 2.0**64 + 0.5) * F.col("rows") < 2 * settings.documents
    ids = usable.select("doc_id", "lang").join(F.broadcast(counts), "lang").where(drawn).select("doc_id", "lang", luck.alias("luck"))
    among = Window.partitionBy("lang").orderBy("luck", "doc_id")
    ids = ids.withColumn("n", F.row_number().over(among)).orderBy("n", "luck", "lang").limit(settings.documents)
    rows = usable.join(F.broadcast(ids.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("doc_id", "text", "lang")
    # Repeated rows could be more than were chosen.
    chosen = sorted(tuple(r) for r in rows.dropDuplicates().limit(2 * settings.documents).collect())
    languages = tuple(sorted({lang for _, _, lang in chosen}))
    if not languages:
        return LanguageModel((), np.zeros((1 << settings.bucket_bits, 0)), np.zeros(0), 0.0, settings)
    order = np.random.default_rng(settings.seed).permutation(len(chosen))
    texts = [chosen[i][1] for i in order]
    labels = np.array([languages.index(chosen[i][2]) for i in order])
    held = len(texts) // 5
    scores, offsets = train(texts[held:], labels[held:], len(languages), settings)
    if not held:
        return LanguageModel(languages, scores, offsets, 0.0, settings)
    logits = np.concatenate([_logits(*_bytes_of(t), scores, settings) for t in texts[:held]]) + offsets
    known, each = labels[:held], np.arange(held)
    loss = lambda heat: -np.log(np.maximum(_softmax(logits * heat)[each, known], 1e-12)).mean()
    heat = min(2.0 ** np.arange(-3, 3.25, 0.25), key=loss)
    odds = _softmax(logits * heat)
    right = odds.argmax(axis=1) == known
    least = float(np.quantile(odds.max(axis=1)[right], settings.rejected)) if right.any() else 0.0
    return LanguageModel(languages, scores * heat, offsets * heat, least, settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text): ``doc_id, lang, best, score``.

    ``best`` is the likeliest known language and ``score`` its probability.  ``lang`` equals ``best``
    unless the score is below the model's least one; then it is ``und``.  A null text, and one without
    any letter, is ``und`` in both columns with score 0.  The whole text is read; repeated rows are
    treated alike, other columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column(1))
            readable = batch.column(2).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for first, last in row_groups(offsets):
                if model.languages:
                    part = data[offsets[first] : offsets[last]]
                    odds = _softmax(_logits(part, offsets[first : last + 1] - offsets[first], model.scores, model.settings) + model.offsets)
                    best[first:last], score[first:last] = odds.argmax(axis=1), odds.max(axis=1)
            names = np.array([*model.languages, UNDETERMINED], dtype=object)
            score = np.where(readable, score, 0.0)
            best = names[np.where(readable, best, len(model.languages))]
            lang = np.where(score >= model.least_score, best, UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(best, pa.string()), pa.array(score)],
                names=["doc_id", "lang", "best", "score"],
            )

    text = F.col("text").cast("string")
    known = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("readable")
    )
    return map_texts(known, run, "doc_id long, lang string, best string, score double")
