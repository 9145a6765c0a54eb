"""Quality checks, data tests and run-health queries over a warehouse folder.

Time-dependent checks take ``as_of`` (a timestamp); left out, it is the
time the query runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import contract_tests as T, loadchanges, observe as O, quality as Q
from talentflow.plans.modelling import marts_of, staging, stored_marts_of
from talentflow.sources.warehouse import read_table


def _as_of(as_of: dt.datetime | None) -> Column:
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pipeline_runs")


def checks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "data_quality_checks")


def _public(df: DataFrame) -> DataFrame:
    return df.select(*Q.CHECK_COLUMNS)


def staging_freshness_check(spark, root, as_of=None, max_hours: float = Q.MAX_HOURS):
    return _public(Q.staging_freshness(staging(spark, root), _as_of(as_of), max_hours))


def marts_freshness_check(spark, root, as_of=None, max_hours: float = Q.MAX_HOURS):
    """Age of the newest fact row; a fact that cannot be read fails."""
    fact = O.readable(lambda: marts_of(spark, root).fct_postings.select("loaded_at"))
    return _public(Q.marts_freshness(fact, _as_of(as_of), max_hours, spark))


def quarantine_rate_check(spark, root, run_id=None, max_rate: float = Q.MAX_QUARANTINE_RATE):
    return _public(Q.quarantine_rate(runs(spark, root), run_id, max_rate))


def volume_anomaly_check(spark, root, run_id=None, min_volume: int = Q.MIN_VOLUME):
    return _public(Q.volume_anomaly(runs(spark, root), run_id, min_volume))


def zero_skills_rate_check(spark, root, max_rate: float = Q.MAX_ZERO_SKILLS_RATE):
    return _public(Q.zero_skills_rate(staging(spark, root), max_rate))


def column_completeness_checks(spark, root):
    return _public(Q.column_completeness(staging(spark, root), marts_of(spark, root).fct_postings))


def referential_integrity_checks(spark, root):
    return _public(Q.referential_integrity(marts_of(spark, root)))


def suite(spark: SparkSession, root: str, as_of=None, run_id=None, **limits) -> DataFrame:
    """The eleven checks with details, for the check log; ``limits`` are those of the single checks."""
    raw = staging(spark, root)
    return Q.check_suite(raw, runs(spark, root), stored_marts_of(spark, root), _as_of(as_of), run_id, **limits)


def quality_check_suite(spark, root, as_of=None, run_id=None, **limits):
    return suite(spark, root, as_of, run_id, **limits).select("ordinal", *Q.CHECK_COLUMNS)


def _tested(spark, root):
    return T.tested_tables(staging(spark, root), runs(spark, root), stored_marts_of(spark, root))


def not_null_test_failures(spark, root):
    return T.not_null_failures(_tested(spark, root))


def unique_test_failures(spark, root):
    return T.unique_failures(_tested(spark, root))


def accepted_values_failures(spark, root):
    return T.accepted_values_failures(marts_of(spark, root).dim_skill)


def relationship_test_failures(spark, root):
    return T.relationship_failures(_tested(spark, root))


def contract_tests(spark, root):
    return T.contract_test_results(_tested(spark, root))


def run_health(spark, root):
    return O.run_health(runs(spark, root), checks(spark, root))


def recent_runs(spark, root, limit: int = 5):
    return O.recent_runs(O.run_health(runs(spark, root), checks(spark, root)), limit)


def recent_anomalies(spark, root, limit: int = 10):
    return O.recent_anomalies(checks(spark, root), limit)


def latest_checks(spark, root):
    return O.latest_checks(checks(spark, root))


def latest_run(spark, root):
    return O.latest_run(runs(spark, root))


def check_pass_rate(spark, root):
    return O.check_pass_rate(O.latest_checks(checks(spark, root)))


def quality_digest(spark, root):
    return O.quality_digest(checks(spark, root))


def run_volume_trend(spark, root):
    return O.run_volume_trend(runs(spark, root))


def load_change_points(spark, root):
    """Days on which the usual load of a search term changed for good."""
    return loadchanges.load_change_points(runs(spark, root))


def check_status_trend(spark, root):
    return O.check_status_trend(checks(spark, root))


def table_census(spark, root):
    """Row counts of staging, the run ledger and the six marts (-1 when unreadable)."""
    tables = {"staging.pipeline_runs": lambda: runs(spark, root),
              "staging.raw_postings": lambda: staging(spark, root),
              **{f"marts.{n}": (lambda n=n: marts_of(spark, root).table(n)) for n in
                 ("dim_date", "dim_company", "dim_location", "dim_skill", "fct_postings", "fct_posting_skills")}}
    return O.table_counts(spark, tables)
