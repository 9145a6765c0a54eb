"""Star schema and skill-demand reports, read from a warehouse folder.

The marts are derived lazily from ``raw_postings``; Catalyst plans each report
end to end, so a report only computes the parts of the star schema it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import dedup, marts as M, reports as R, stats as S
from talentflow.session import scratch_path
from talentflow.sources.warehouse import read_table
from talentflow.taxonomy import Taxonomy, tag_with_table


def staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_postings")


def marts_of(spark: SparkSession, root: str, taxonomy: Taxonomy | None = None) -> M.Marts:
    return M.Marts.from_staging(staging(spark, root), taxonomy)


def stored_marts_of(spark: SparkSession, root: str) -> M.Marts:
    """The marts over a stored copy of the current postings, without their descriptions.

    Checks and data tests read the fact and the bridge many times, but never
    that text; the ranking of posting versions behind them then runs once.
    """
    raw, path = staging(spark, root), scratch_path(spark, "current-postings")
    M.current_postings(raw).withColumn("description", F.lit(None).cast("string")).write.parquet(path)
    return M.Marts.from_staging(raw, current=spark.read.parquet(path))


def latest_posting_version(spark, root):
    return dedup.latest_posting_version(staging(spark, root))


def stg_postings(spark, root):
    return M.stg_postings(staging(spark, root))


def posting_skills_unnested(spark, root):
    return M.posting_skills_unnested(staging(spark, root))


def dim_company(spark, root):
    return marts_of(spark, root).dim_company


def dim_location(spark, root):
    return marts_of(spark, root).dim_location


def dim_date(spark, root):
    return marts_of(spark, root).dim_date


def dim_skill(spark, root):
    return marts_of(spark, root).dim_skill


def fct_postings(spark, root):
    return marts_of(spark, root).fct_postings


def fct_posting_skills(spark, root):
    return marts_of(spark, root).fct_posting_skills


def top_skills(spark, root, limit: int = 15):
    return R.top_skills(marts_of(spark, root), limit)


def category_demand(spark, root):
    return R.category_demand(marts_of(spark, root))


def category_metrics(spark, root):
    return R.category_metrics(marts_of(spark, root))


def skill_cooccurrence(spark, root, min_count: int = 2, limit: int = 15):
    return R.skill_cooccurrence(marts_of(spark, root), min_count, limit)


def skill_pairs_with_categories(spark, root, limit: int = 15):
    return R.skill_pairs_with_categories(marts_of(spark, root), limit)


def salary_by_skill(spark, root, limit: int = 15):
    return R.salary_by_skill(marts_of(spark, root), limit)


def top_hiring_companies(spark, root, limit: int = 10):
    return R.top_hiring_companies(marts_of(spark, root), limit)


def company_leaderboard(spark, root, limit: int = 15):
    return R.company_leaderboard(marts_of(spark, root), limit)


def company_search(spark, root, q: str = "", limit: int = 15):
    return R.company_search(R.company_leaderboard(marts_of(spark, root), limit), q)


def geographic_demand(spark, root, limit: int = 10):
    return R.geographic_demand(marts_of(spark, root), limit)


def hiring_hubs(spark, root, limit: int = 10):
    return R.hiring_hubs(marts_of(spark, root), limit)


def overview_kpis(spark, root, as_of=None):
    return R.overview_kpis(marts_of(spark, root), F.lit(as_of) if as_of is not None else None)


def skill_explorer(spark, root, category: str | None = None, search: str | None = None):
    return R.skill_explorer(marts_of(spark, root), category, search)


def skill_ranking_refined(spark, root, category: str = "ALL", search: str = "", sort: str = "demand-desc"):
    return R.skill_ranking_refined(R.skill_explorer(marts_of(spark, root)), category, search, sort)


def pair_search(spark, root, q: str = ""):
    return R.pair_search(R.skill_pairs_with_categories(marts_of(spark, root)), q)


def salary_percentiles_by_skill(spark, root):
    return S.salary_percentiles_by_skill(marts_of(spark, root))


def salary_percentiles_by_location(spark, root):
    return S.salary_percentiles_by_location(marts_of(spark, root))


def approx_salary_quantiles_by_skill(spark, root):
    return S.approx_salary_quantiles_by_skill(marts_of(spark, root))


def skill_demand_trend(spark, root):
    return S.skill_demand_trend(marts_of(spark, root))


def skill_share_by_country(spark, root):
    return S.skill_share_by_country(marts_of(spark, root))


def approx_distinct_companies_by_skill(spark, root):
    return S.approx_distinct_companies_by_skill(marts_of(spark, root))


def tag_skills_custom(spark, root):
    """Re-tag staged descriptions with the ``custom_skills`` taxonomy table."""
    raw = staging(spark, root).select("id", "source_id", "description")
    tagged = tag_with_table(raw, "description", read_table(spark, root, "custom_skills"))
    return tagged.select("id", "source_id", F.coalesce("skills", F.array().cast("array<string>")).alias("skills"))


def salary_trend_by_skill(spark, root):
    return S.salary_trend_by_skill(marts_of(spark, root))


def repost_latency(spark, root):
    return dedup.repost_latency(staging(spark, root))


def title_family_demand(spark, root):
    return R.title_family_demand(marts_of(spark, root))


def employer_skill_drift(spark, root):
    return R.employer_skill_drift(marts_of(spark, root))
