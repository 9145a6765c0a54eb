"""Reference SQL (DuckDB dialect) for the run-ledger, check-log and check
queries; the test suite compares each with the Spark job of the same name."""

from __future__ import annotations

from talentflow.plans.modelling_sql import MARTS_CTE

RUN_HEALTH_SQL = """
WITH c AS (SELECT run_id, count(*) AS total, count(*) FILTER (WHERE status = 'PASS') AS passed,
                  count(*) FILTER (WHERE status = 'WARN') AS warned, count(*) FILTER (WHERE status = 'FAIL') AS failed
           FROM data_quality_checks WHERE run_id IS NOT NULL GROUP BY run_id)
SELECT r.run_id, r.started_at, r.completed_at,
       CAST(round(CAST(epoch_us(r.completed_at) - epoch_us(r.started_at) AS DECIMAL(24,0)) / 1000000, 2) AS DECIMAL(18,2)) AS duration_seconds,
       r.status, r.records_fetched, r.records_passed, r.records_failed, r.records_duped, r.records_loaded,
       CAST(coalesce(round(CAST(r.records_failed AS DECIMAL(20,0)) * 100
                           / nullif(r.records_passed + r.records_failed, 0), 2), 0) AS DECIMAL(7,2)) AS quarantine_failure_rate_pct,
       coalesce(c.total, 0) AS total_checks_run, coalesce(c.passed, 0) AS checks_passed,
       coalesce(c.warned, 0) AS checks_warned, coalesce(c.failed, 0) AS checks_failed
FROM pipeline_runs r LEFT JOIN c USING (run_id)
"""

RECENT_RUNS_SQL = ("SELECT *, CAST(started_at AS DATE) AS run_date FROM (" + RUN_HEALTH_SQL +
                   ") ORDER BY started_at DESC, run_id DESC LIMIT 5")

RECENT_ANOMALIES_SQL = """
SELECT * FROM data_quality_checks WHERE status IN ('WARN', 'FAIL')
ORDER BY executed_at DESC, check_id DESC LIMIT 10
"""

LATEST_CHECKS_SQL = "SELECT * FROM data_quality_checks ORDER BY executed_at DESC, check_id DESC LIMIT 11"

LATEST_RUN_SQL = "SELECT run_id, started_at, status FROM pipeline_runs ORDER BY started_at DESC, run_id DESC LIMIT 1"

CHECK_PASS_RATE_SQL = """
SELECT count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) FILTER (WHERE status = 'WARN') AS warned,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'PASS' AND status IS DISTINCT FROM 'WARN') AS failed,
       CAST(coalesce(round(CAST(count(*) FILTER (WHERE status = 'PASS') AS DECIMAL(20,0)) * 100 / nullif(count(*), 0), 0), 0) AS INTEGER) AS pass_pct
FROM (""" + LATEST_CHECKS_SQL + ")"

CHECK_STATUS_TREND_SQL = """
SELECT CAST(executed_at AS DATE) AS check_date, check_name, count(*) AS total,
       count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) FILTER (WHERE status = 'WARN') AS warned,
       count(*) FILTER (WHERE status = 'FAIL') AS failed, avg(observed_value) AS mean_observed
FROM data_quality_checks GROUP BY 1, 2
"""

RUN_VOLUME_TREND_SQL = """
WITH d AS (
  SELECT CAST(started_at AS DATE) AS run_date, count(*) AS runs,
         count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed,
         count(*) FILTER (WHERE status = 'RUNNING') AS running,
         CAST(sum(coalesce(records_loaded, 0)) AS BIGINT) AS loaded, CAST(sum(coalesce(records_failed, 0)) AS BIGINT) AS rejected,
         sum(coalesce(records_passed, 0) + coalesce(records_failed, 0)) AS evaluated
  FROM pipeline_runs GROUP BY 1)
SELECT a.run_date, a.runs, a.succeeded, a.failed, a.running, a.loaded, a.rejected,
       a.rejected * 100.0 / nullif(a.evaluated, 0) AS quarantine_pct,
       (SELECT CAST(sum(b.loaded) AS BIGINT) FROM d b WHERE b.run_date BETWEEN a.run_date - 6 AND a.run_date) AS loaded_7d
FROM d a
"""

QUARANTINE_RATE_CHECK_SQL = """
WITH t AS (SELECT * FROM pipeline_runs ORDER BY started_at DESC, run_id DESC LIMIT 1),
s AS (SELECT (SELECT count(*) FROM t) AS found, coalesce((SELECT records_failed FROM t), 0) AS f,
             coalesce((SELECT records_passed FROM t), 0) + coalesce((SELECT records_failed FROM t), 0) AS e)
SELECT 'quarantine_rejection_rate' AS check_name, 'QUARANTINE_RATE' AS check_category,
       'staging.pipeline_runs' AS table_name, 'records_failed' AS column_name,
       CASE WHEN found = 0 THEN 'WARN' WHEN e = 0 THEN 'PASS' WHEN f / e <= 0.15 THEN 'PASS'
            WHEN f / e <= 0.30 THEN 'WARN' ELSE 'FAIL' END AS status,
       CASE WHEN found = 0 THEN NULL WHEN e = 0 THEN 0.0 ELSE round(f * 100.0 / e, 2) END AS observed_value,
       CASE WHEN found = 0 OR e = 0 THEN 0.15 ELSE 15.0 END AS threshold_value
FROM s
"""

ZERO_SKILLS_RATE_CHECK_SQL = """
WITH a AS (SELECT count(*) AS total, count(*) FILTER (WHERE coalesce(len(extracted_skills), 0) = 0) AS zero
           FROM raw_postings)
SELECT 'zero_skills_extraction_rate' AS check_name, 'COMPLETENESS' AS check_category,
       'staging.raw_postings' AS table_name, 'extracted_skills' AS column_name,
       CASE WHEN total = 0 THEN 'WARN' WHEN zero * 100.0 / total <= 85 THEN 'PASS'
            WHEN zero * 100.0 / total <= 127.5 THEN 'WARN' ELSE 'FAIL' END AS status,
       CASE WHEN total = 0 THEN 0.0 ELSE round(zero * 100.0 / total, 2) END AS observed_value,
       85.0 AS threshold_value
FROM a
"""

REFERENTIAL_INTEGRITY_CHECKS_SQL = MARTS_CTE + """,
o AS (
  SELECT 'integrity_bridge_orphan_postings' AS check_name, 'marts.fct_posting_skills' AS table_name,
         'posting_sk' AS column_name, (SELECT count(*) FROM bridge b WHERE b.posting_sk NOT IN (SELECT posting_sk FROM fct)) AS n
  UNION ALL
  SELECT 'integrity_bridge_orphan_skills', 'marts.fct_posting_skills', 'skill_sk',
         (SELECT count(*) FROM bridge b WHERE b.skill_sk NOT IN (SELECT skill_sk FROM dim_skill))
  UNION ALL
  SELECT 'integrity_fct_postings_dim_company', 'marts.fct_postings', 'company_sk',
         (SELECT count(*) FROM fct f WHERE f.company_sk IS NULL OR f.company_sk NOT IN (SELECT company_sk FROM dim_company)))
SELECT check_name, 'INTEGRITY' AS check_category, table_name, column_name,
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(n AS DOUBLE) AS observed_value,
       0.0 AS threshold_value
FROM o
"""

COLUMN_COMPLETENESS_CHECKS_SQL = MARTS_CTE + """,
s AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE title IS NULL OR trim(title, ' ') = '') AS t_bad,
             count(*) FILTER (WHERE company IS NULL OR trim(company, ' ') = '') AS c_bad FROM raw_postings),
f AS (SELECT count(*) AS total, count(*) FILTER (WHERE date_id IS NULL) AS d_bad FROM fct)
SELECT 'completeness_staging_title' AS check_name, 'COMPLETENESS' AS check_category,
       'staging.raw_postings' AS table_name, 'title' AS column_name,
       CASE WHEN t_bad = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       coalesce(round(t_bad * 100.0 / nullif(total, 0), 2), 0.0) AS observed_value, 0.0 AS threshold_value FROM s
UNION ALL
SELECT 'completeness_staging_company', 'COMPLETENESS', 'staging.raw_postings', 'company',
       CASE WHEN coalesce(c_bad * 100.0 / nullif(total, 0), 0) <= 15 THEN 'PASS'
            WHEN c_bad * 100.0 / total <= 30 THEN 'WARN' ELSE 'FAIL' END,
       coalesce(round(c_bad * 100.0 / nullif(total, 0), 2), 0.0), 15.0 FROM s
UNION ALL
SELECT 'completeness_marts_date_id', 'COMPLETENESS', 'marts.fct_postings', 'date_id',
       CASE WHEN d_bad = 0 THEN 'PASS' ELSE 'FAIL' END,
       coalesce(round(d_bad * 100.0 / nullif(total, 0), 2), 0.0), 0.0 FROM f
"""

ACCEPTED_VALUES_FAILURES_SQL = MARTS_CTE + """
SELECT skill_category, count(*) AS rows FROM dim_skill
WHERE skill_category IS NOT NULL AND skill_category NOT IN
  ('language', 'database', 'warehouse', 'orchestration', 'transformation', 'processing', 'streaming',
   'cloud', 'platform', 'iac', 'tool', 'bi', 'other')
GROUP BY skill_category
"""

_TESTED_TABLES = """,
stg_t AS (SELECT id AS posting_sk, source_id, title FROM raw_postings WHERE source_id IS NOT NULL AND title IS NOT NULL),
dim_date_t AS (SELECT DISTINCT date_id FROM raw_postings WHERE date_id IS NOT NULL)
"""

NOT_NULL_TEST_FAILURES_SQL = MARTS_CTE + _TESTED_TABLES + """
SELECT 'stg_postings' AS table_name, 'posting_sk' AS column_name, count(*) FILTER (WHERE posting_sk IS NULL) AS failures FROM stg_t
UNION ALL SELECT 'stg_postings', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM stg_t
UNION ALL SELECT 'stg_postings', 'title', count(*) FILTER (WHERE title IS NULL) FROM stg_t
UNION ALL SELECT 'dim_date', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM dim_date_t
UNION ALL SELECT 'dim_company', 'company_sk', count(*) FILTER (WHERE company_sk IS NULL) FROM dim_company
UNION ALL SELECT 'dim_company', 'company_name', count(*) FILTER (WHERE company_name IS NULL) FROM dim_company
UNION ALL SELECT 'dim_location', 'location_sk', count(*) FILTER (WHERE location_sk IS NULL) FROM dim_location
UNION ALL SELECT 'dim_skill', 'skill_sk', count(*) FILTER (WHERE skill_sk IS NULL) FROM dim_skill
UNION ALL SELECT 'dim_skill', 'skill_name', count(*) FILTER (WHERE skill_name IS NULL) FROM dim_skill
UNION ALL SELECT 'dim_skill', 'skill_category', count(*) FILTER (WHERE skill_category IS NULL) FROM dim_skill
UNION ALL SELECT 'fct_postings', 'posting_sk', count(*) FILTER (WHERE posting_sk IS NULL) FROM fct
UNION ALL SELECT 'fct_postings', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM fct
UNION ALL SELECT 'fct_postings', 'skill_count', count(*) FILTER (WHERE skill_count IS NULL) FROM fct
UNION ALL SELECT 'fct_posting_skills', 'posting_sk', count(*) FILTER (WHERE posting_sk IS NULL) FROM bridge
UNION ALL SELECT 'fct_posting_skills', 'skill_sk', count(*) FILTER (WHERE skill_sk IS NULL) FROM bridge
UNION ALL SELECT 'raw_postings', 'id', count(*) FILTER (WHERE id IS NULL) FROM raw_postings
UNION ALL SELECT 'raw_postings', 'source_id', count(*) FILTER (WHERE source_id IS NULL) FROM raw_postings
UNION ALL SELECT 'raw_postings', 'pull_batch_id', count(*) FILTER (WHERE pull_batch_id IS NULL) FROM raw_postings
UNION ALL SELECT 'raw_postings', 'title', count(*) FILTER (WHERE title IS NULL) FROM raw_postings
UNION ALL SELECT 'pipeline_runs', 'run_id', count(*) FILTER (WHERE run_id IS NULL) FROM pipeline_runs
UNION ALL SELECT 'pipeline_runs', 'status', count(*) FILTER (WHERE status IS NULL) FROM pipeline_runs
"""


def _dupes(table: str, source: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"(SELECT count(*) FROM (SELECT {col} FROM {source} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)) AS failures")


UNIQUE_TEST_FAILURES_SQL = MARTS_CTE + _TESTED_TABLES + "\nUNION ALL ".join([
    _dupes("stg_postings", "stg_t", "posting_sk"), _dupes("dim_date", "dim_date_t", "date_id"),
    _dupes("dim_company", "dim_company", "company_sk"), _dupes("dim_location", "dim_location", "location_sk"),
    _dupes("dim_skill", "dim_skill", "skill_sk"), _dupes("fct_postings", "fct", "posting_sk"),
    _dupes("raw_postings", "raw_postings", "id"), _dupes("pipeline_runs", "pipeline_runs", "run_id")])

RELATIONSHIP_TEST_FAILURES_SQL = MARTS_CTE + """
SELECT 'fct_posting_skills' AS table_name, 'posting_sk' AS column_name, 'fct_postings' AS parent_table,
       (SELECT count(*) FROM bridge WHERE posting_sk IS NOT NULL AND posting_sk NOT IN (SELECT posting_sk FROM fct)) AS failures
UNION ALL
SELECT 'fct_posting_skills', 'skill_sk', 'dim_skill',
       (SELECT count(*) FROM bridge WHERE skill_sk IS NOT NULL AND skill_sk NOT IN (SELECT skill_sk FROM dim_skill))
"""
