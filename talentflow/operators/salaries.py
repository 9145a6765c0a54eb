"""Salary estimates for postings that don't disclose both bounds.

Pay is compared with the median of its country, so that currencies and price
levels drop out. A linear model then explains the logarithm of that ratio by
the skills of the posting. Its Huber loss keeps day rates and slips from
pulling the estimates.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.operators.marts import skill_names
from talentflow.session import scratch_path

#: Skills seen in fewer postings explain nothing, and at most so many skills are told apart.
MIN_POSTINGS, MOST_SKILLS = 20, 10_000


def salary_features(current: DataFrame) -> DataFrame:
    """(source_id, country, skills, midpoint) of the current postings; midpoint may be null."""
    return current.select("source_id", "country", skill_names(F.col("extracted_skills")).alias("skills"),
                          F.col("salary_midpoint").cast("double").alias("midpoint"))


def estimate(disclosed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``estimate``, learned from the midpoints of ``disclosed``.

    Both are stored rows of :func:`salary_features`. An estimate lies between
    the least and greatest disclosed midpoint; it is null only if there is none.
    """
    whole = disclosed.agg(F.median("midpoint").alias("all"), F.min("midpoint").alias("least"), F.max("midpoint").alias("most"))
    usual = disclosed.groupBy("country").agg(F.median("midpoint").alias("usual"))

    def with_usual(rows: DataFrame) -> DataFrame:
        return rows.crossJoin(F.broadcast(whole)).join(usual, "country", "left").withColumn("usual", F.coalesce("usual", "all"))

    learned = (with_usual(disclosed).filter((F.col("midpoint") > 0) & (F.col("usual") > 0))
               .withColumn("ratio", F.log(F.col("midpoint") / F.col("usual"))).select("skills", "ratio"))
    ratio: Column = F.lit(0.0)
    rows = with_usual(wanted)
    if learned.limit(2).count() == 2:
        words = CountVectorizer(inputCol="skills", outputCol="features", binary=True, minDF=MIN_POSTINGS, vocabSize=MOST_SKILLS).fit(learned)
        if words.vocabulary:  # few postings may have no skill that is common enough
            fitted = (LinearRegression(labelCol="ratio", loss="huber", regParam=1e-4, standardization=False, maxIter=50)
                      .fit(words.transform(learned)))
            rows, ratio = fitted.transform(words.transform(rows)), F.col("prediction")
    value = F.least(F.greatest(F.col("usual") * F.exp(ratio), F.col("least")), F.col("most"))
    return rows.select(*wanted.columns, value.alias("estimate"))


def estimate_errors(disclosed: DataFrame, one_in: int = 10) -> DataFrame:
    """One row: how far estimates are off on one in ten disclosing postings, which are kept out of learning.

    median_error is the median of |estimate - midpoint| / midpoint, and
    country_median_error what the median of the posting's country would give.
    """
    apart = F.pmod(F.xxhash64(F.lit("held out"), "source_id"), F.lit(one_in)) == 0
    kept, hidden = disclosed.filter(~apart), disclosed.filter(apart & (F.col("midpoint") > 0))
    usual = kept.groupBy("country").agg(F.median("midpoint").alias("usual"))
    error = lambda c: F.median(F.abs(F.col(c) - F.col("midpoint")) / F.col("midpoint"))
    return (estimate(kept, hidden).join(usual, "country", "left")
            .agg(F.count(F.lit(1)).alias("postings"), error("estimate").alias("median_error"), error("usual").alias("country_median_error")))


def salary_estimates(current: DataFrame, errors_path: str | None = None) -> DataFrame:
    """(source_id, estimated_midpoint) of each current posting without a midpoint.

    The errors of estimates on postings kept out of learning are stored under
    ``errors_path``, if given.
    """
    spark = current.sparkSession
    path = scratch_path(spark, "salary-features")
    salary_features(current).write.parquet(path)
    disclosed = spark.read.parquet(path).filter("midpoint IS NOT NULL")
    if errors_path:
        estimate_errors(disclosed).write.parquet(errors_path)
    hidden = spark.read.parquet(path).filter("midpoint IS NULL")
    return estimate(disclosed, hidden).select("source_id", F.col("estimate").alias("estimated_midpoint"))
