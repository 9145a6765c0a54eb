"""The history of postings and what it shows, from the landed pages of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from talentflow.operators import demand
from talentflow.session import scratch_path
from talentflow.sources.history import PostingHistory
from talentflow.sources.warehouse import read_table


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each posting, stored in a new folder under the shared folder."""
    history = PostingHistory(scratch_path(spark, "posting-history"))
    history.extend(read_table(spark, root, "landed_pages"))
    return history.versions(spark)


def skill_demand_as_of(spark: SparkSession, root: str, times: list[dt.datetime] | None = None) -> DataFrame:
    """Demand per skill at past moments; by default at the start of each month since the first landing."""
    pages = read_table(spark, root, "landed_pages")
    return demand.skill_demand_as_of(posting_history(spark, root), demand.month_starts(pages) if times is None else times)
