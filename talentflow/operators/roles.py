"""Roles that the market offers, by the skills that postings require together.

Postings are points with a one for each of their skills. K-means looks for
centres near them, several times from different starts, and the closest result
counts. It runs on the different skill sets, weighted by their postings.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.operators.marts import skill_names
from talentflow.session import scratch_path

#: Searches from different starts, and the most steps of each.
SEARCHES, STEPS = 8, 30


def _closest_centres(sets: DataFrame, k: int, searches: int):
    fits = (KMeans(k=k, seed=seed, maxIter=STEPS, weightCol="weight").fit(sets) for seed in range(1, searches + 1))
    return min(fits, key=lambda m: m.summary.trainingCost)


def role_archetypes(current: DataFrame, k: int = 8, searches: int = SEARCHES, profiles_path: str | None = None) -> DataFrame:
    """(source_id, role, role_skills) of the current postings that mention skills.

    Roles are numbered from 1 by falling number of postings. ``role_skills``
    are the five skills that most of its postings mention. With ``k`` or fewer
    different skill sets each is a role of its own. A profile of every role
    (postings, skills, most frequent titles) is stored under ``profiles_path``.
    """
    spark = current.sparkSession
    path, assigned_path = scratch_path(spark, "skill-sets"), scratch_path(spark, "role-postings")
    (current.select("source_id", "title", F.array_sort(skill_names(F.col("extracted_skills"))).alias("skills"))
     .filter(F.size("skills") > 0).write.parquet(path))
    postings = spark.read.parquet(path)
    sets = postings.groupBy("skills").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    few = sets.select("skills").limit(k + 1).collect()
    if len(few) <= k:
        number = spark.createDataFrame([(r[0], i) for i, r in enumerate(few)], "skills array<string>, cluster int")
        assigned = postings.join(F.broadcast(number), "skills")
    else:
        counted = CountVectorizer(inputCol="skills", outputCol="features", binary=True).fit(sets)
        points = counted.transform(sets).persist()
        centres = _closest_centres(points, k, searches)
        points.unpersist()
        assigned = centres.transform(counted.transform(postings)).withColumnRenamed("prediction", "cluster")
    assigned.select("source_id", "title", "skills", "cluster").write.parquet(assigned_path)
    assigned = spark.read.parquet(assigned_path)

    def most(column: str, name: str) -> DataFrame:
        """The five most frequent values of each cluster, most first."""
        rank = Window.partitionBy("cluster").orderBy(F.desc("n"), column)
        top = assigned.select("cluster", F.explode("skills").alias(column)) if column == "skill" else assigned
        return (top.groupBy("cluster", column).agg(F.count(F.lit(1)).alias("n")).withColumn("place", F.row_number().over(rank)).filter("place <= 5")
                .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("place", column))).alias("l"))
                .select("cluster", F.col("l").getField(column).alias(name)))

    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("postings"))
    # At most k rows from here on.
    roles = (sizes.join(most("skill", "role_skills"), "cluster")
             .withColumn("role", F.row_number().over(Window.orderBy(F.desc("postings"), "role_skills", "cluster"))))
    if profiles_path:
        roles.join(most("title", "titles"), "cluster").select("role", "postings", "role_skills", "titles").coalesce(1).write.parquet(profiles_path)
    return assigned.join(F.broadcast(roles), "cluster").select("source_id", "role", "role_skills")
