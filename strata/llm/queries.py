"""Whole-table jobs of the corpus operators: each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language import fit_language_model, identify_languages
from strata.llm.minhash import NearDuplicates, near_duplicate_components
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack_documents
from strata.llm.passages import remove_repeated_passages
from strata.llm.privacy import find_personal_data, write_spans
from strata.llm.quality_model import fit_quality_network, score_quality
from strata.llm.quality_rules import apply_quality_rules, ngram_ratios
from strata.llm.spots import fingerprint_documents


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_components(docs, NearDuplicates(shingle_words=4))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by a network that never sees the labels of a held-out third.

    A document is held out when the CRC-32 of its doc_id, written as text, leaves 1 modulo 3.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    weights = fit_quality_network(docs, labels.where(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document by a model that never sees the held-out third of :func:`quality_scores`.

    ``accepted`` is false where the model is less sure than for nearly all documents it gets right.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("best").alias("lang_pred"), "score", (F.col("lang") == F.col("best")).alias("accepted")
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document; documents labelled good are the trusted ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    trusted = spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1")
    return apply_quality_rules(docs, ngram_ratios(docs, trusted))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(docs).drop("source")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens beside similar ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer())


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words each document loses with its repeated passages, and a digest of those it keeps."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def spot_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, and how well it survives an edit of the last third."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return fingerprint_documents(docs).select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and places, with the terms that reveal it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_email"),
        count(1).alias("n_ip"),
        count(2).alias("n_card"),
        count(3).alias("n_phone"),
        F.sha2(write_spans("base_spans"), 256).alias("base_sha256"),
        write_spans("spans").alias("spans"),
    )
