"""Distribution and trend reports: salary percentiles, monthly demand, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.text import initcap_words
from talentflow.operators.marts import Marts

QUARTILES = (0.25, 0.5, 0.75)


def _skill_salary_postings(marts: Marts) -> DataFrame:
    """Distinct (skill, posting, midpoint) over postings with a midpoint."""
    return (marts.mentions.filter(F.col("salary_midpoint").isNotNull())
            .select("skill_name", "posting_sk", F.col("salary_midpoint").cast("double").alias("mid"))
            .distinct())


def _quartile_cols(p) -> list:
    return [p[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]


def salary_percentiles_by_skill(marts: Marts) -> DataFrame:
    """Exact quartiles (linear interpolation) of posting midpoints per skill.

    ``percentile`` keeps a value-to-count map per group, so its state grows
    with distinct salaries, not with rows.
    """
    agg = (_skill_salary_postings(marts).groupBy("skill_name")
           .agg(F.count(F.lit(1)).alias("n"), F.percentile("mid", list(QUARTILES)).alias("p")))
    return agg.select(initcap_words(F.col("skill_name")).alias("skill_display_name"),
                      marts.taxonomy.category_of(F.col("skill_name"), "other").alias("skill_category"),
                      "n", *_quartile_cols(F.col("p")))


def approx_salary_quantiles_by_skill(marts: Marts, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles: each a midpoint present in the group whose rank is
    within n / accuracy of the exact rank; n is exact."""
    agg = (_skill_salary_postings(marts).groupBy("skill_name")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("mid", list(QUARTILES), accuracy).alias("p")))
    return agg.select(initcap_words(F.col("skill_name")).alias("skill_display_name"), "n",
                      *_quartile_cols(F.col("p")))


def salary_percentiles_by_location(marts: Marts) -> DataFrame:
    p = marts.postings.filter(F.col("salary_midpoint").isNotNull())
    return (p.groupBy("country", "city")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile(F.col("salary_midpoint").cast("double"), list(QUARTILES)).alias("p"))
            .select("country", "city", "n", *_quartile_cols(F.col("p"))))


def skill_demand_trend(marts: Marts) -> DataFrame:
    """Postings per skill and posting month, share of the month, change from
    the skill's previous observed month."""
    month = F.date_format("date_id", "yyyy-MM")
    per_skill = (marts.mentions.filter(F.col("date_id").isNotNull())
                 .select("skill_name", month.alias("year_month"), "posting_sk").distinct()
                 .groupBy("skill_name", "year_month").agg(F.count(F.lit(1)).alias("postings")))
    totals = (marts.postings.filter(F.col("date_id").isNotNull())
              .groupBy(month.alias("year_month")).agg(F.count(F.lit(1)).alias("month_total")))
    # One row per (skill, month): the window holds a skill's months only.
    w = Window.partitionBy("skill_name").orderBy("year_month")
    prev = F.lag("postings").over(w)
    return (per_skill.join(totals, "year_month")
            .select("skill_name", "year_month", "postings", "month_total",
                    (F.col("postings") * 100.0 / F.col("month_total")).alias("share_pct"),
                    prev.alias("prev_postings"),
                    (F.col("postings") - prev).alias("change")))


def skill_share_by_country(marts: Marts) -> DataFrame:
    per = (marts.mentions.select("country", "skill_name", "posting_sk").distinct()
           .groupBy("country", "skill_name").agg(F.count(F.lit(1)).alias("postings")))
    totals = marts.postings.groupBy("country").agg(F.count(F.lit(1)).alias("country_postings"))
    return (per.join(totals, "country")
            .select("country", "skill_name", "postings", "country_postings",
                    (F.col("postings") * 100.0 / F.col("country_postings")).alias("share_pct")))


def approx_distinct_companies_by_skill(marts: Marts, log_entries: int = 14) -> DataFrame:
    """Exact postings and approximate distinct employers per skill.

    A Theta sketch keeps up to 2^``log_entries`` hashed employers: counts below
    that are exact, larger ones have a relative error of about 0.8 percent.
    """
    return (marts.mentions.groupBy("skill_name")
            .agg(F.count_distinct("posting_sk").alias("postings"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("company_sk", log_entries)).alias("companies"))
            .select("skill_name", "postings", F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies")))


def salary_trend_by_skill(marts: Marts) -> DataFrame:
    """Median posting midpoint per skill and posting month, with the change
    from the skill's previous month that has salaries. Each posting counts
    once per skill; postings without a midpoint or a posting date are left
    out."""
    month = F.date_format("date_id", "yyyy-MM")
    per = (marts.mentions.filter(F.col("salary_midpoint").isNotNull() & F.col("date_id").isNotNull())
           .select("skill_name", month.alias("year_month"), "posting_sk",
                   F.col("salary_midpoint").cast("double").alias("mid")).distinct()
           .groupBy("skill_name", "year_month")
           .agg(F.count(F.lit(1)).alias("n"), F.percentile("mid", 0.5).alias("median_midpoint")))
    # One row per (skill, month): the window holds a skill's months only.
    prev = F.lag("median_midpoint").over(Window.partitionBy("skill_name").orderBy("year_month"))
    return per.select("skill_name", "year_month", "n", "median_midpoint", prev.alias("prev_median"),
                      (F.col("median_midpoint") - prev).alias("change"))
