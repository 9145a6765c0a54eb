"""A stored search index of postings, and the ranking of postings for phrases.

The index has a row for each word of each posting, in folders by a hash of the
word. A phrase reads only the folders of its words, never the postings.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.operators.terms import words_of
from talentflow.session import scratch_path

SHARES = 32
#: How fast repeated words stop counting, and how much the length of a text does.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _share(word: str):
    return F.pmod(F.xxhash64(word), F.lit(SHARES)).cast("int")


def _counted(words: Column) -> Column:
    """(word, n) for each different word of a sorted array."""
    starts = F.filter(F.transform(words, lambda w, i: i), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
    ends = F.concat(F.slice(starts, 2, F.size(words) + 1), F.array(F.size(words)))
    return F.zip_with(starts, ends, lambda i, end: F.struct(F.get(words, i).alias("word"), (end - i).alias("n")))


@dataclass(frozen=True)
class SearchIndex:
    """The index stored under ``root``."""

    root: str

    def _path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def build(self, postings: DataFrame) -> None:
        """Index the title and description of every posting."""
        spark = postings.sparkSession
        text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
        totals = Observation()  # taken while the entries are written, so that texts are cut once
        words = (postings.select("source_id", "title", F.sort_array(words_of(text)).alias("words"))
                 .observe(totals, F.count(F.lit(1)).alias("postings"), F.avg(F.size("words")).alias("mean_length")))
        entries = (words.select("source_id", "title", F.size("words").alias("length"), F.inline(_counted(F.col("words"))))
                   .filter("word IS NOT NULL").withColumn("share", _share("word")))
        # Entries far outnumber postings. Each task writes those of its postings to all
        # folders at once, so that they are neither shuffled nor sorted.
        before = spark.conf.get(WRITERS)
        spark.conf.set(WRITERS, str(max(SHARES, int(before))))
        try:
            entries.write.mode("overwrite").partitionBy("share").parquet(self._path("entries"))
        finally:
            spark.conf.set(WRITERS, before)
        row = (totals.get["postings"], totals.get["mean_length"])
        spark.createDataFrame([row], "postings long, mean_length double").write.mode("overwrite").parquet(self._path("totals"))

    def search(self, spark: SparkSession, phrases: DataFrame, limit: int = 10) -> DataFrame:
        """(phrase, rank, source_id, title, score): the postings that fit each ``phrase`` best.

        Rare words count more, repeated ones less each time, and long texts
        less. Phrases are lower-cased and their repeats dropped.
        """
        asked = phrases.select(F.lower("phrase").alias("phrase")).filter("phrase IS NOT NULL").distinct()
        # Stored, so that their size is known: a few words then go to the entries, not the entries to them.
        path = scratch_path(spark, "search-words")
        (asked.select("phrase", F.explode(F.array_distinct(words_of(F.col("phrase")))).alias("word"))
         .withColumn("share", _share("word")).write.parquet(path))
        wanted = spark.read.parquet(path)
        shares = [r[0] for r in wanted.select("share").distinct().collect()]  # at most SHARES
        entries = spark.read.parquet(self._path("entries")).filter(F.col("share").isin(shares))
        found = entries.join(wanted.select("word").distinct(), "word", "left_semi")
        path = scratch_path(spark, "word-rarity")
        found.groupBy("word").agg(F.count(F.lit(1)).alias("known")).join(wanted, "word").select("phrase", "word", "known").write.parquet(path)
        rarity = spark.read.parquet(path)
        totals = F.broadcast(spark.read.parquet(self._path("totals")))  # one row
        n, f = F.col("known"), F.col("n")
        weight = F.log(1 + (F.col("postings") - n + 0.5) / (n + 0.5))
        length = SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
        best = Window.partitionBy("phrase").orderBy(F.desc("score"), "source_id")
        # A posting's entries meet once, before they are multiplied by the phrases that have their words.
        return (found.select("source_id", "title", "length", "word", "n").repartition("source_id")
                .join(rarity, "word").crossJoin(totals)
                .select("phrase", "source_id", "title", (weight * (SATURATION + 1) * f / (f + length)).alias("part"))
                .groupBy("phrase", "source_id").agg(F.round(F.sum("part"), 9).alias("score"), F.first("title").alias("title"))
                .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= limit)
                .select("phrase", "rank", "source_id", "title", "score"))
