"""Demand at all place levels at once: cities, states, countries and the whole market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.operators.marts import skill_names

PLACE = ("country", "state", "city")
# What grouping_id() says of each level: a bit for each name that is summed over.
LEVELS = {0: "city", 1: "state", 3: "country", 7: "total"}


def demand_by_place_level(current: DataFrame, skills: int = 5) -> DataFrame:
    """(level, country, state, city, postings, employers, top_skills), one row per place with postings.

    Counts are first made per city, and only these are summed up the levels.
    Names finer than a level are null there.
    """
    postings = current.select(*PLACE, "company_sk", skill_names(F.col("extracted_skills")).alias("skills"))
    level = F.grouping_id().alias("level")
    employers = (postings.groupBy(*PLACE, "company_sk").agg(F.count(F.lit(1)).alias("n")).rollup(*PLACE)
                 .agg(level, F.sum("n").alias("postings"), F.count_distinct("company_sk").alias("employers")))
    mentions = postings.select(*PLACE, F.explode("skills").alias("skill")).groupBy(*PLACE, "skill").agg(F.count(F.lit(1)).alias("n"))
    # A rollup over place and skill would also sum over skills, so each skill is rolled up by itself.
    sets = mentions.select("skill", "n", F.inline(F.array(*[F.struct(F.lit(g).cast("long").alias("level"), *[
        (F.col(c) if i < kept else F.lit(None).cast("string")).alias(c) for i, c in enumerate(PLACE)]) for g, kept in ((0, 3), (1, 2), (3, 1), (7, 0))])))
    place = ("level", *PLACE)
    rank = Window.partitionBy(*place).orderBy(F.desc("n"), "skill")
    top = (sets.groupBy(*place, "skill").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= skills)
           .groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("rank", "skill"))).alias("top")))
    a, b = employers.alias("a"), top.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in place]
    names = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    return (a.join(b, same, "left")
            .select(names[F.col("a.level").cast("int")].alias("level"), *[F.col(f"a.{c}") for c in PLACE], "postings", "employers",
                    F.coalesce(F.col("top").getField("skill"), F.array().cast("array<string>")).alias("top_skills")))
