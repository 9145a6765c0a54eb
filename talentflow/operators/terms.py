"""Words of posting descriptions: how to cut them, and which probably name skills
that a taxonomy lacks.

A word that stands where known skills stand is likely a skill too. The context
of a word is its neighbour on one side with the signs between them, where any
known skill counts as the same neighbour. Each context has a share of known
skills among the words in it; a word's score is the mean share of its contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentflow.session import scratch_path
from talentflow.taxonomy import Taxonomy

WORD = r"[\p{L}\p{Nd}+#]+"
#: Stands for any known skill in a context; no word holds this sign.
SKILL = "*"


def words_of(text: Column) -> Column:
    """Longest runs of letters, digits, '+' and '#', lower-cased, in order; none for a null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})")), F.lower)


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """(word, postings): in how many rows each word occurs."""
    return (texts.select(F.explode(F.array_distinct(words_of(F.col(text)))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("postings")))


def _contexts(texts: DataFrame, text: str, known: list[str]) -> DataFrame:
    """(word, context, n): how often each word has each neighbour, on either side."""
    cut = texts.filter(F.col(text).isNotNull()).select(words_of(F.col(text)).alias("words"), F.split(text, WORD).alias("gaps")).filter(F.size("words") > 0)
    marked = cut.select("words", F.transform("gaps", lambda g: F.when(F.trim(g) == "", F.lit(" ")).otherwise(F.trim(g))).alias("gaps"),
                        F.transform("words", lambda w: F.when(w.isin(known), SKILL).otherwise(w)).alias("seen"))
    before = lambda i: F.concat(F.lit("<"), F.coalesce(F.get("seen", i - 1), F.lit("")), F.get("gaps", i))
    after = lambda i: F.concat(F.lit(">"), F.get("gaps", i + 1), F.coalesce(F.get("seen", i + 1), F.lit("")))
    sides = F.flatten(F.transform("words", lambda w, i: F.array(F.struct(w.alias("word"), before(i).alias("context")),
                                                                F.struct(w.alias("word"), after(i).alias("context")))))
    return marked.select(F.inline(sides)).groupBy("word", "context").agg(F.count(F.lit(1)).alias("n"))


def taxonomy_gap_terms(postings: DataFrame, taxonomy: Taxonomy | None = None, min_postings: int = 10, text: str = "description") -> DataFrame:
    """(word, postings, score, rank) of the words in at least ``min_postings``
    descriptions that the taxonomy does not tag when they stand alone.

    The score, from 0 to 1, is higher for words used like known skills. Ranks
    run from 1 by falling score, ties by word.
    """
    taxonomy, spark = taxonomy or Taxonomy.default(), postings.sparkSession
    # Stored, as both are read twice; and patterns then run once a word, not once an occurrence.
    frequent, neighbours = scratch_path(spark, "frequent-words"), scratch_path(spark, "word-contexts")
    word_counts(postings, text).filter(F.col("postings") >= min_postings).write.parquet(frequent)
    counted = taxonomy.with_tags(spark.read.parquet(frequent), F.col("word"))
    # Only words that a pattern matches as a whole are collected: spellings of the taxonomy's skills.
    known = [r[0] for r in counted.filter(F.size("tags") > 0).select("word").collect()]
    _contexts(postings, text, known).write.parquet(neighbours)
    contexts = spark.read.parquet(neighbours)
    is_known = F.col("word").isin(known)
    shares = (contexts.groupBy("context").agg(F.sum(F.when(is_known, F.col("n")).otherwise(0)).alias("k"), F.sum("n").alias("all"))
              .filter("k > 0").select("context", (F.col("k") / (F.col("all") + 1)).alias("share")))
    scores = (contexts.filter(~is_known).join(shares, "context", "left").groupBy("word")
              .agg((F.sum(F.col("n") * F.coalesce("share", F.lit(0.0))) / F.sum("n")).alias("score")))
    order = Window.orderBy(F.desc("score"), "word")
    return (counted.filter(F.size("tags") == 0).select("word", "postings").join(scores, "word")
            .withColumn("rank", F.row_number().over(order)))
