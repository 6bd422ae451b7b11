"""Quality classifier: a byte-level convolutional network over whole documents.

The network is fitted once, on a bounded sample of labelled documents, and its few thousand
weights travel with the tasks that score every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_network import Shape, chunks_of, initial_weights, score_documents, train
from strata.llm.text import map_texts, row_groups, string_buffers

#: Labelled documents used for fitting at most.  More change held-out accuracy little, and the
#: bound keeps what the driver holds independent of the corpus.
TRAINING_DOCUMENTS = 2000


def fit_quality_network(
    docs: DataFrame, labels: DataFrame, shape: Shape = Shape(), most: int = TRAINING_DOCUMENTS
) -> dict[str, np.ndarray]:
    """Weights fitted to ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    Uses at most ``most`` labelled documents, chosen by a hash of doc_id, each with its whole
    text.  Null labels and ids are left out.  With one class only, or none, every text gets
    the same probability.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows = sorted((r.doc_id, r.text or "", int(r.quality)) for r in rows)
    known = np.array([quality for _, _, quality in rows], dtype=np.float64)
    if len(set(known)) < 2:
        weights = initial_weights(shape)
        weights["chunk"][:] = 0
        weights["join"][2] = 0 if not len(known) else 4 * (2 * known[0] - 1)
        return weights
    return train([np.frombuffer(text.encode(), np.uint8) for _, text, _ in rows], known, shape)


def score_quality(docs: DataFrame, weights: dict[str, np.ndarray], shape: Shape = Shape()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) for every row of ``docs``.

    The whole text is read; a null text counts as empty, and an empty text has a score too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column(1))
            scores = [np.zeros(0)]
            for first, last in row_groups(offsets, 1 << 20):
                cut = [chunks_of(data[offsets[i] : offsets[i + 1]], shape) for i in range(first, last)]
                begins = np.cumsum([0] + [len(c) for c in cut[:-1]])
                scores.append(score_documents(np.concatenate(cut), begins, weights, shape))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(known, run, "doc_id long, score double")
