"""The whole corpus pipeline, stage by stage, on the smallest tables."""

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_hand_documents_on(spark, scratch_dir):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        if number:
            assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    lengths = docs.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in lengths) == 4096


def test_empty_corpus(spark, scratch_dir):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
