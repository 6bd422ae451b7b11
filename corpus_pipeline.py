"""Prepare a text corpus for training: filter, deduplicate, sanitise, mix and pack documents.

``run(spark, folder)`` reads ``documents`` (doc_id, text, lang, source, n_chars) and ``labels`` from a
folder and returns the packed token sequences.  Every stage's result is written to the folder that
``spark.checkpoint.dir`` names and read again by the next, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.minhash import keep_one_per_component
from strata.llm.mixing import apply_mix
from strata.llm.packing import Packing, pack_documents
from strata.llm.privacy import remove_personal_data
from strata.llm.quality_rules import keep_good_documents, ngram_ratios
from strata.llm.queries import default_tokenizer
from strata.session import fresh_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; those labelled good are the trusted ones."""
    trusted = spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1")
    return keep_good_documents(docs, ngram_ratios(docs, trusted))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return keep_one_per_component(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by their kinds."""
    return remove_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or cut documents so that each source has its target share of words."""
    return apply_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 4096 beside similar documents."""
    # Python workers still hold memory from the earlier stages, so they remember fewer words.
    return pack_documents(docs, default_tokenizer(), Packing(remembered_words=500_000))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
