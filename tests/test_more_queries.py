"""Remaining queries against brute force or against verified neighbours."""

import datetime as dt
import json
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from talentflow.plans import landing, modelling, monitoring
from tests.test_landing_bruteforce import reasons_of, records


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("raw_postings", "landed_pages", "pipeline_runs", "data_quality_checks", "custom_skills"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def test_tag_skills_custom(spark, folder):
    taxonomy = sorted(duck(folder, "SELECT ordinal, skill, pattern FROM custom_skills"))
    compiled = [(s, re.compile(p, re.IGNORECASE)) for _, s, p in taxonomy]
    want = {i: [s for s, p in compiled if d and p.search(d)] for i, d in duck(folder, "SELECT id, description FROM raw_postings")}
    got = {r["id"]: list(r["skills"]) for r in modelling.tag_skills_custom(spark, folder).collect()}
    assert got == want


def test_overview_kpis(spark, folder):
    as_of = dt.datetime(2026, 3, 1, 12, 0, 0)
    k = modelling.overview_kpis(spark, folder, as_of=as_of).first()
    fct = modelling.fct_postings(spark, folder)
    last = fct.agg(F.max("loaded_at")).first()[0]
    hours = round((as_of - last).total_seconds() / 3600, 1)
    assert k["total_postings"] == fct.count()
    assert k["total_companies"] == modelling.dim_company(spark, folder).count()
    assert k["tracked_skills"] == modelling.dim_skill(spark, folder).count()
    assert k["total_skill_mentions"] == modelling.fct_posting_skills(spark, folder).count()
    assert k["hours_since_last_load"] == pytest.approx(hours) and k["sla_healthy"] == (hours <= 24)


def test_refinements(spark, folder):
    explorer = {r["skill_sk"]: r for r in modelling.skill_explorer(spark, folder).collect()}
    leader = max(max(r["posting_count"] for r in explorer.values()), 1)
    ranked = modelling.skill_ranking_refined(spark, folder, category="language", search="", sort="name-asc").collect()
    names = [r["skill_display_name"] for r in ranked]
    assert names == sorted(r["skill_display_name"] for r in explorer.values() if r["skill_category"] == "language")
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    for r in ranked:
        assert r["pct_of_leader"] == int(round(100 * r["posting_count"] / leader + 1e-9))
    searched = modelling.skill_ranking_refined(spark, folder, search=" SQ ").collect()
    assert {r["skill_sk"] for r in searched} == {k for k, r in explorer.items()
                                                 if "sq" in r["skill_display_name"].lower() or "sq" in r["skill_category"]}
    pairs = modelling.skill_pairs_with_categories(spark, folder).collect()
    top = max(max(p["pair_count"] for p in pairs), 1)
    found = modelling.pair_search(spark, folder, q="Python").collect()
    assert {(r[0], r[2]) for r in found} == {(p[0], p[2]) for p in pairs if "python" in (p[0] + "|" + p[2]).lower()}
    assert all(r["pct_of_top"] == int(round(100 * r["pair_count"] / top)) for r in found)
    board = modelling.company_leaderboard(spark, folder).collect()
    hits = modelling.company_search(spark, folder, q="sql").collect()
    assert {r[0] for r in hits} == {b[0] for b in board if "sql" in b[1].lower() or "sql" in b[4].lower()}
    filtered = modelling.skill_explorer(spark, folder, category="CLOUD", search="a_s").collect()
    assert {r["skill_display_name"] for r in filtered} == {"Aws"}


def test_approximations(spark, folder):
    m = modelling.marts_of(spark, folder)
    exact = {r[0]: (r[1], r[2]) for r in m.mentions.groupBy("skill_name").agg(
        F.count_distinct("posting_sk"), F.count_distinct("company_sk")).collect()}
    got = {r[0]: (r[1], r[2]) for r in modelling.approx_distinct_companies_by_skill(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (postings, companies) in got.items():
        assert postings == exact[k][0]
        want = exact[k][1]
        assert companies == want if want < 100 else abs(companies - want) <= 0.05 * want
    mids = {}
    for r in m.mentions.filter("salary_midpoint IS NOT NULL").select("skill_name", "posting_sk", "salary_midpoint").distinct().collect():
        mids.setdefault(r[0], []).append(float(r[2]))
    approx = {r[0]: r for r in modelling.approx_salary_quantiles_by_skill(spark, folder).collect()}
    from talentflow.functions.text import initcap_words
    names = {r[0]: r[1] for r in m.dim_skill.select(initcap_words(F.col("skill_name")), "skill_name").collect()}
    for display, row in approx.items():
        values = sorted(mids[names[display]])
        n = len(values)
        assert row["n"] == n
        for q, v in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_freshness_checks(spark, folder):
    last = duck(folder, "SELECT max(loaded_at) FROM raw_postings")[0][0].replace(tzinfo=None)
    as_of = last + dt.timedelta(hours=30)
    s = monitoring.staging_freshness_check(spark, folder, as_of=as_of).first()
    assert (s["status"], s["observed_value"], s["threshold_value"]) == ("WARN", 30.0, 24.0)
    m = monitoring.marts_freshness_check(spark, folder, as_of=as_of).first()
    fct_last = modelling.fct_postings(spark, folder).agg(F.max("loaded_at")).first()[0]
    assert m["observed_value"] == round((as_of - fct_last).total_seconds() / 3600, 2)


def test_census_and_digest(spark, folder):
    census = {r[0]: r[1] for r in monitoring.table_census(spark, folder).collect()}
    assert census["staging.raw_postings"] == duck(folder, "SELECT count(*) FROM raw_postings")[0][0]
    assert census["marts.fct_postings"] == modelling.fct_postings(spark, folder).count()
    digest = {r["run_id"]: r for r in monitoring.quality_digest(spark, folder).collect()}
    want = duck(folder, """SELECT run_id, count(*), count(*) FILTER (WHERE status = 'FAIL'),
                           count(*) FILTER (WHERE status = 'WARN') FROM data_quality_checks
                           WHERE run_id IS NOT NULL GROUP BY run_id""")
    assert len(digest) == len(want)
    for run_id, total, failed, warned in want:
        d = digest[run_id]
        assert (d["total"], d["failed"], d["warned"]) == (total, failed, warned)
        level = "QUALITY_FAILURE" if failed else "QUALITY_WARNING" if warned else "QUALITY_PASSED"
        assert d["alert_type"] == level and run_id in d["message"]


def test_file_rollups(spark, folder):
    recs = records(folder)
    per_file = {}
    for key, rec in recs:
        f = key[:4]
        t, p = per_file.get(f, (0, 0))
        per_file[f] = (t + 1, p + (0 if reasons_of(rec) else 1))
    rows = landing.validation_by_file(spark, folder).collect()
    for r in rows:
        k = (r["file_name"], r["country_code"], r["page_number"], r["fetched_at"])
        assert (r["total"], r["passed"]) == per_file.get(k, (0, 0))
    bodies = duck(folder, "SELECT DISTINCT file_name, country_code, page_number, fetched_at, body FROM landed_pages")
    bad = set()
    for f, c, p, t, b in bodies:
        try:
            json.loads(b)
        except ValueError:
            bad.add((f, c, p, t.replace(tzinfo=None)))
    assert {(r[0], r[1], r[2], r[3]) for r in landing.unreadable_landings(spark, folder).collect()} == bad
    assert {(r[0], r[1], r[2], r[3]) for r in rows if not r["parse_ok"]} == bad
    counts = {}
    for _, rec in recs:
        for reason in reasons_of(rec):
            counts[reason] = counts.get(reason, 0) + 1
    assert {r[0]: r[1] for r in landing.failure_reason_counts(spark, folder).collect()} == counts
    q = landing.quarantine_bad_records(spark, folder).collect()
    assert len(q) == sum(1 for _, rec in recs if reasons_of(rec))


def test_adhoc_sql_and_variants(spark, folder):
    from talentflow.operators import reports as R
    from talentflow.sources.views import register_views, run_sql
    m = modelling.marts_of(spark, folder)
    names = register_views(spark, {"raw_postings": modelling.staging(spark, folder)}, m)
    assert "fct_postings" in names and "raw_postings" in names
    n = run_sql(spark, "SELECT count(*) AS n FROM fct_postings WHERE skill_count >= :k", {"k": 2}).first()["n"]
    assert n == m.fct_postings.filter("skill_count >= 2").count()
    by_city = R.geographic_demand(m, keys=("city", "country")).collect()
    assert len(by_city) == 10 and set(by_city[0].asDict()) == {"city", "country", "total_postings", "avg_salary"}
    whole = {r[0]: r[3] for r in R.category_demand(m, decimals=0).collect()}
    assert all(v is None or v == v.to_integral_value() for v in whole.values())


def test_suite_equals_single_checks(spark, folder):
    as_of = dt.datetime(2026, 2, 20, 8, 0, 0)
    suite = [tuple(r)[1:] for r in monitoring.quality_check_suite(spark, folder, as_of=as_of).collect()]
    singles = []
    for fn in (monitoring.staging_freshness_check, monitoring.marts_freshness_check):
        singles += [tuple(r) for r in fn(spark, folder, as_of=as_of).collect()]
    for fn in (monitoring.quarantine_rate_check, monitoring.volume_anomaly_check, monitoring.zero_skills_rate_check,
               monitoring.column_completeness_checks, monitoring.referential_integrity_checks):
        singles += [tuple(r) for r in fn(spark, folder).collect()]
    assert suite == singles
