"""What the market offers and pays, learned from the current postings of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import employers, marts as M, places, roles, salaries, terms
from talentflow.plans.modelling import marts_of, staging
from talentflow.session import scratch_path
from talentflow.sources.search_index import SearchIndex
from talentflow.sources.warehouse import read_table


def current_postings(spark: SparkSession, root: str) -> DataFrame:
    return M.current_postings(staging(spark, root))


def salary_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated midpoints; the held-out errors are stored in a new folder under the shared folder."""
    return salaries.salary_estimates(current_postings(spark, root), os.path.join(scratch_path(spark, "salary-estimates"), "errors"))


def taxonomy_gap_terms(spark: SparkSession, root: str, min_postings: int = 10) -> DataFrame:
    return terms.taxonomy_gap_terms(current_postings(spark, root), min_postings=min_postings)


def resolve_employers(spark: SparkSession, root: str) -> DataFrame:
    return employers.resolve_employers(marts_of(spark, root))


def role_archetypes(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Role of each posting; profiles of the roles are stored in a new folder under the shared folder."""
    return roles.role_archetypes(current_postings(spark, root), k, profiles_path=os.path.join(scratch_path(spark, "roles"), "profiles"))


def demand_by_place_level(spark: SparkSession, root: str) -> DataFrame:
    return places.demand_by_place_level(current_postings(spark, root))


def search_postings(spark: SparkSession, root: str, phrases: list[str] | None = None, limit: int = 10) -> DataFrame:
    """The best postings for each phrase, by default for every search term of the landed pages."""
    index = SearchIndex(scratch_path(spark, "search-index"))
    index.build(current_postings(spark, root))
    asked = (read_table(spark, root, "landed_pages").select(F.col("query_term").alias("phrase")) if phrases is None
             else spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    return index.search(spark, asked, limit)
