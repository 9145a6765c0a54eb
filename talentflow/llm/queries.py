"""The operators applied to the whole tables of a folder: (spark, folder) -> DataFrame.

The folder holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
Vocabulary files are read from the folder in the environment variable
TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import (contamination, filteraudit, language, linededup, packing, pii, quality, simhash, tokencount,
                            vectordedup)
from talentflow.sources.warehouse import read_table


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A fixed share of documents by id, for keeping some labels apart."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside one of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").filter(_fold(5) != 0)
    model = quality.fit_quality_model(docs, labels)
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return tokencount.count_tokens(docs, vocabulary_file or _vocabulary()).drop("text")


def packed_documents(spark: SparkSession, sf_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), vocabulary_file or _vocabulary())


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts of the sure spans and the places of all."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_span_classifier(docs))
    counts = [pii.count_of(F.col("base_spans"), k).alias(f"n_{k}") for k in pii.KINDS]
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *counts, F.sha2(places("base_spans"), 256).alias("base_sha256"), places("spans").alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from those outside one of three folds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.filter(_fold(3) != 1))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after line dedup, and how many lines that took."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return linededup.drop_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and from which items."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every vector; only the least of a component is kept."""
    found = vectordedup.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five text filters removes per source, in every order."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return filteraudit.audit_filters(docs, read_table(spark, sf_dir, "labels"))
