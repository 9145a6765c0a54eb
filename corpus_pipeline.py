"""A training corpus from raw documents, in five stages.

Each stage is (name, function of (spark, docs, folder)). Its result is stored
before the next stage reads it. ``run`` applies all of them to the documents of
a folder and returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import contamination, language, linededup, packing, simhash
from talentflow.session import scratch_path
from talentflow.sources.warehouse import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` becomes the identified one."""
    model = language.fit_language_model(docs)
    found = docs.withColumn("_language", language.language_of(F.col("text"), model))
    return (found.filter(F.col("_language.lang") != language.UNDETERMINED)
            .withColumn("lang", F.col("_language.lang")).select(*docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere already; those left without any text go."""
    kept = linededup.drop_repeated_lines(docs)
    return (kept.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    clean = contamination.remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document and their place in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the folder's documents; each result is stored in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
