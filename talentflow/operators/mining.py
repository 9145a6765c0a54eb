"""Frequent skill stacks and association rules over posting skill sets.

Itemsets are mined with Spark MLlib's parallel FP-growth, which counts
frequent itemsets through conditional FP-trees partitioned by item instead of
enumerating the subsets of every posting. Counts are exact.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators.marts import Marts


def skill_sets(marts: Marts) -> DataFrame:
    """One row per posting: the distinct skill names of its bridge rows (an
    empty array when it has none), sorted."""
    return marts.skill_lists.select("posting_sk", F.array_sort(F.array_distinct(
        F.transform("skills", lambda e: e["skill_name"]))).alias("items"))


def frequent_itemsets(sets: DataFrame, min_support: float, max_size: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets (``items`` sorted, ``freq``) with support ≥ min_support × N
    (and at least one posting), and the one-row frame holding N."""
    n = sets.agg(F.count(F.lit(1)).alias("n"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(sets)
    items = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").filter("freq >= 1")
    if max_size is not None:
        items = items.filter(F.size("items") <= max_size)
    return items, n


def three_skill_stacks(marts: Marts, min_support: float = 0.01) -> DataFrame:
    items, n = frequent_itemsets(skill_sets(marts), min_support, 3)
    triples = items.filter(F.size("items") == 3)
    return (triples.crossJoin(F.broadcast(n))
            .select(F.col("items")[0].alias("skill_1"), F.col("items")[1].alias("skill_2"),
                    F.col("items")[2].alias("skill_3"), F.col("freq").cast("bigint").alias("postings"),
                    (F.col("freq") / F.col("n")).alias("support")))


def skill_association_rules(marts: Marts, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules {1 or 2 skills} → skill with support and confidence above their
    minimums; lift = confidence ÷ (count(consequent) ÷ N)."""
    items, n = frequent_itemsets(skill_sets(marts), min_support, 3)
    whole = items.filter(F.size("items") >= 2)
    # Each frequent itemset of size 2 or 3 yields one rule per member taken as
    # the consequent; its antecedent (the rest) is frequent as well.
    rules = whole.select("items", F.col("freq").alias("postings"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_sort(F.array_except("items", F.array("consequent"))))
    ante = items.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    single = items.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                       F.col("freq").alias("cons_freq"))
    out = (rules.join(ante, "antecedent").join(single, "consequent").crossJoin(F.broadcast(n))
           .withColumn("confidence", F.col("postings") / F.col("ante_freq"))
           .filter(F.col("confidence") >= min_confidence))
    return out.select("antecedent", "consequent", F.col("postings").cast("bigint").alias("postings"), "confidence",
                      (F.col("confidence") / (F.col("cons_freq") / F.col("n"))).alias("lift"))
