"""Reference SQL (DuckDB dialect) for the star schema and the reports.

Each constant states, as plain SQL over the staging table ``raw_postings``,
what the Spark job of the same name returns; the test suite runs both and
compares them. The shared common table expressions rebuild the marts the
straightforward way (window for the current version, joins to dimensions).
"""

from __future__ import annotations

from talentflow.taxonomy import DEFAULT_ENTRIES


def initcap_sql(col: str) -> str:
    """Word capitalisation where a word starts after any non-letter, non-digit."""
    return (f"array_to_string(list_transform(regexp_extract_all({col}, "
            f"'[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), lambda x: upper(x[1]) || lower(x[2:])), '')")


def _category_case(col: str) -> str:
    arms = " ".join(f"WHEN '{s}' THEN '{c}'" for s, c, _ in DEFAULT_ENTRIES)
    return f"CASE {col} {arms} ELSE 'other' END"


def _norm(col: str) -> str:
    return f"lower(trim({col}, ' '))"


MARTS_CTE = f"""
WITH stg AS (
  SELECT id AS posting_sk, pull_batch_id AS batch_id, source_id, title, company AS company_name,
         location_raw, city, state, country, posted_date AS posted_at, date_id AS post_date,
         salary_min, salary_max, description, extracted_skills, loaded_at
  FROM raw_postings WHERE source_id IS NOT NULL AND title IS NOT NULL),
cur AS (
  SELECT * FROM stg
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY loaded_at DESC, batch_id DESC) = 1),
unn_all AS (
  SELECT posting_sk, source_id, batch_id, skill_position, skill_name FROM (
    SELECT id AS posting_sk, source_id, pull_batch_id AS batch_id,
           generate_subscripts(extracted_skills, 1) AS skill_position,
           {_norm('unnest(extracted_skills)')} AS skill_name
    FROM raw_postings)
  WHERE skill_name IS NOT NULL AND skill_name <> ''),
dim_company AS (
  SELECT md5(company_name) AS company_sk, company_name, {initcap_sql('company_name')} AS company_display_name
  FROM (SELECT DISTINCT {_norm('company')} AS company_name FROM raw_postings)
  WHERE company_name IS NOT NULL AND company_name <> ''),
loc_parts AS (
  SELECT coalesce({_norm('city')}, 'unknown') AS city, coalesce({_norm('state')}, 'unknown') AS state,
         coalesce({_norm('country')}, 'unknown') AS country, location_raw
  FROM raw_postings),
dim_location AS (
  SELECT md5(city || '|' || state || '|' || country) AS location_sk, city, state, country,
         {initcap_sql('city')} AS city_display, {initcap_sql('state')} AS state_display,
         upper(country) AS country_display, min(location_raw) AS location_raw
  FROM loc_parts GROUP BY city, state, country),
dim_skill AS (
  SELECT md5(skill_name) AS skill_sk, skill_name, {initcap_sql('skill_name')} AS skill_display_name,
         {_category_case('skill_name')} AS skill_category
  FROM (SELECT DISTINCT skill_name FROM unn_all)),
fct AS (
  SELECT c.posting_sk, c.source_id, c.batch_id, c.title, dc.company_sk, dl.location_sk,
         c.post_date AS date_id, c.posted_at, c.salary_min, c.salary_max,
         CASE WHEN c.salary_min IS NOT NULL AND c.salary_max IS NOT NULL
              THEN CAST((c.salary_min + c.salary_max) / 2 AS DECIMAL(14,3)) END AS salary_midpoint,
         CAST(coalesce(len(c.extracted_skills), 0) AS INTEGER) AS skill_count, c.description, c.loaded_at
  FROM cur c
  LEFT JOIN dim_company dc ON dc.company_name = {_norm('c.company_name')}
  LEFT JOIN dim_location dl ON dl.city = coalesce({_norm('c.city')}, 'unknown')
       AND dl.state = coalesce({_norm('c.state')}, 'unknown')
       AND dl.country = coalesce({_norm('c.country')}, 'unknown')),
bridge AS (
  SELECT f.posting_sk, ds.skill_sk, f.company_sk, f.location_sk, f.date_id, u.skill_name,
         CAST(u.skill_position AS INTEGER) AS skill_position
  FROM unn_all u
  JOIN fct f ON f.posting_sk = u.posting_sk
  JOIN dim_skill ds ON ds.skill_name = u.skill_name)
"""

DIM_COMPANY_SQL = MARTS_CTE + "SELECT * FROM dim_company"
DIM_LOCATION_SQL = MARTS_CTE + "SELECT * FROM dim_location"
DIM_SKILL_SQL = MARTS_CTE + "SELECT * FROM dim_skill"
FCT_POSTINGS_SQL = MARTS_CTE + "SELECT * FROM fct"
FCT_POSTING_SKILLS_SQL = MARTS_CTE + "SELECT * FROM bridge"
POSTING_SKILLS_UNNESTED_SQL = MARTS_CTE + "SELECT posting_sk, source_id, batch_id, skill_name, CAST(skill_position AS INTEGER) AS skill_position FROM unn_all"

DIM_DATE_SQL = """
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month_num,
       rpad(monthname(date_id), 9, ' ') AS month_name, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(weekofyear(date_id) AS INTEGER) AS iso_week, CAST(dayofweek(date_id) AS INTEGER) AS day_of_week,
       rpad(dayname(date_id), 9, ' ') AS day_name,
       year(date_id) || '-Q' || quarter(date_id) AS year_quarter, strftime(date_id, '%Y-%m') AS year_month,
       dayofweek(date_id) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT date_id FROM raw_postings WHERE date_id IS NOT NULL)
"""

STG_POSTINGS_SQL = """
SELECT id AS posting_sk, pull_batch_id AS batch_id, source_id, title, company AS company_name, location_raw,
       city, state, country, posted_date AS posted_at, date_id AS post_date, salary_min, salary_max,
       description, extracted_skills, loaded_at
FROM raw_postings WHERE source_id IS NOT NULL AND title IS NOT NULL
"""

LATEST_POSTING_VERSION_SQL = """
SELECT source_id, id, pull_batch_id, loaded_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY source_id) AS versions,
         row_number() OVER (PARTITION BY source_id ORDER BY loaded_at DESC, pull_batch_id DESC) AS rn
  FROM raw_postings) WHERE rn = 1
"""

# Per-skill posting counts, and salary figures over mentions with a midpoint.
_SKILL_FACTS = """,
skill_postings AS (
  SELECT skill_sk, count(DISTINCT posting_sk) AS n FROM bridge GROUP BY skill_sk),
mention_salary AS (
  SELECT b.skill_sk, f.salary_midpoint, f.salary_min, f.salary_max
  FROM bridge b JOIN fct f ON f.posting_sk = b.posting_sk WHERE f.salary_midpoint IS NOT NULL),
total AS (SELECT count(*) AS all_postings FROM fct)
"""

TOP_SKILLS_SQL = MARTS_CTE + _SKILL_FACTS + """
SELECT ds.skill_display_name, ds.skill_category, sp.n AS total_postings,
       CAST(round(CAST(sp.n AS DECIMAL(20,0)) * 100 / t.all_postings, 2) AS DECIMAL(10,2)) AS market_penetration_pct
FROM skill_postings sp JOIN dim_skill ds USING (skill_sk) CROSS JOIN total t
ORDER BY total_postings DESC, skill_display_name LIMIT 15
"""

CATEGORY_DEMAND_SQL = MARTS_CTE + """
SELECT ds.skill_category, count(DISTINCT b.skill_sk) AS unique_skills_tracked, count(*) AS total_skill_mentions,
       CAST(round(sum(f.salary_midpoint) / count(f.salary_midpoint), 2) AS DECIMAL(18,2)) AS avg_category_salary
FROM bridge b JOIN dim_skill ds USING (skill_sk) JOIN fct f ON f.posting_sk = b.posting_sk
GROUP BY ds.skill_category
"""

CATEGORY_METRICS_SQL = MARTS_CTE + """,
m AS (SELECT ds.skill_category, count(*) AS total_mentions,
             sum(f.salary_midpoint) AS s, count(f.salary_midpoint) AS c
      FROM bridge b JOIN dim_skill ds USING (skill_sk) JOIN fct f ON f.posting_sk = b.posting_sk
      GROUP BY ds.skill_category),
d AS (SELECT skill_category, count(*) AS skills_count FROM dim_skill GROUP BY skill_category)
SELECT d.skill_category, d.skills_count, coalesce(m.total_mentions, 0) AS total_mentions,
       CAST(coalesce(round(m.s / nullif(m.c, 0), 0), 0) AS DECIMAL(16,0)) AS avg_salary
FROM d LEFT JOIN m USING (skill_category)
"""

_PAIRS = """,
pairs AS (
  SELECT a.skill_sk AS sk_a, b.skill_sk AS sk_b, count(*) AS n
  FROM bridge a JOIN bridge b ON a.posting_sk = b.posting_sk AND a.skill_sk < b.skill_sk
  GROUP BY 1, 2)
"""

SKILL_COOCCURRENCE_SQL = MARTS_CTE + _PAIRS + """
SELECT da.skill_display_name AS primary_skill, db.skill_display_name AS co_occurring_skill,
       p.n AS co_occurrence_count
FROM pairs p JOIN dim_skill da ON da.skill_sk = p.sk_a JOIN dim_skill db ON db.skill_sk = p.sk_b
WHERE p.n > 1
ORDER BY co_occurrence_count DESC, primary_skill, co_occurring_skill LIMIT 15
"""

SKILL_PAIRS_WITH_CATEGORIES_SQL = MARTS_CTE + _PAIRS + """
SELECT da.skill_display_name AS skill_a, da.skill_category AS category_a,
       db.skill_display_name AS skill_b, db.skill_category AS category_b, p.n AS pair_count
FROM pairs p JOIN dim_skill da ON da.skill_sk = p.sk_a JOIN dim_skill db ON db.skill_sk = p.sk_b
ORDER BY pair_count DESC, skill_a, skill_b LIMIT 15
"""

SALARY_BY_SKILL_SQL = MARTS_CTE + _SKILL_FACTS + """
SELECT ds.skill_display_name, ds.skill_category, count(*) AS postings_with_salary,
       CAST(round(min(ms.salary_min), 0) AS DECIMAL(14,0)) AS min_salary_disclosed,
       CAST(round(sum(ms.salary_midpoint) / count(*), 0) AS DECIMAL(16,0)) AS avg_midpoint_salary,
       CAST(round(max(ms.salary_max), 0) AS DECIMAL(14,0)) AS max_salary_disclosed
FROM mention_salary ms JOIN dim_skill ds USING (skill_sk)
GROUP BY ds.skill_display_name, ds.skill_category
ORDER BY avg_midpoint_salary DESC, skill_display_name LIMIT 15
"""


def _company_board_sql(limit: int, k: int) -> str:
    return MARTS_CTE + f""",
board AS (
  SELECT dc.company_sk, dc.company_name, count(*) AS active_postings,
         round(sum(f.salary_midpoint) / nullif(count(f.salary_midpoint), 0), 0) AS avg_mid
  FROM fct f JOIN dim_company dc USING (company_sk)
  GROUP BY dc.company_sk, dc.company_name
  ORDER BY active_postings DESC, company_name LIMIT {limit}),
skill_counts AS (
  SELECT b.company_sk, ds.skill_display_name, count(*) AS n
  FROM bridge b JOIN dim_skill ds USING (skill_sk) WHERE b.company_sk IN (SELECT company_sk FROM board)
  GROUP BY 1, 2),
stacks AS (
  SELECT company_sk, string_agg(skill_display_name, ', ' ORDER BY n DESC, skill_display_name) AS stack
  FROM (SELECT * FROM skill_counts
        QUALIFY row_number() OVER (PARTITION BY company_sk ORDER BY n DESC, skill_display_name) <= {k})
  GROUP BY company_sk)
"""


TOP_HIRING_COMPANIES_SQL = _company_board_sql(10, 5) + """
SELECT b.company_name, b.active_postings, CAST(b.avg_mid AS DECIMAL(16,0)) AS avg_company_salary,
       coalesce(s.stack, '') AS top_demanded_skills
FROM board b LEFT JOIN stacks s USING (company_sk)
ORDER BY active_postings DESC, company_name
"""

COMPANY_LEADERBOARD_SQL = _company_board_sql(15, 4) + """
SELECT b.company_sk, b.company_name, b.active_postings, CAST(coalesce(b.avg_mid, 0) AS DECIMAL(16,0)) AS avg_salary,
       coalesce(s.stack, '') AS top_skills
FROM board b LEFT JOIN stacks s USING (company_sk)
ORDER BY active_postings DESC, company_name
"""

GEOGRAPHIC_DEMAND_SQL = MARTS_CTE + """
SELECT dl.city, dl.state, dl.country, count(*) AS total_postings,
       CAST(round(sum(f.salary_midpoint) / nullif(count(f.salary_midpoint), 0), 0) AS DECIMAL(16,0)) AS avg_salary
FROM fct f JOIN dim_location dl USING (location_sk)
GROUP BY 1, 2, 3 ORDER BY total_postings DESC, city, state, country LIMIT 10
"""

HIRING_HUBS_SQL = MARTS_CTE + f"""
SELECT {initcap_sql('dl.city')} AS city, upper(dl.country) AS country, count(*) AS posting_count,
       CAST(coalesce(round(sum(f.salary_midpoint) / nullif(count(f.salary_midpoint), 0), 0), 0) AS DECIMAL(16,0)) AS avg_salary
FROM fct f JOIN dim_location dl USING (location_sk)
WHERE dl.city <> 'unknown'
GROUP BY dl.city, dl.country ORDER BY posting_count DESC, dl.city, dl.country LIMIT 10
"""

SKILL_EXPLORER_SQL = MARTS_CTE + _SKILL_FACTS + """,
sal AS (SELECT skill_sk, sum(salary_midpoint) / count(*) AS mid, min(salary_min) AS lo, max(salary_max) AS hi
        FROM mention_salary GROUP BY skill_sk)
SELECT ds.skill_sk, ds.skill_display_name, ds.skill_category, coalesce(sp.n, 0) AS posting_count,
       CAST(round(CAST(coalesce(sp.n, 0) AS DECIMAL(20,0)) * 100 / nullif(t.all_postings, 0), 2) AS DECIMAL(10,2)) AS market_penetration_pct,
       CAST(coalesce(round(s.mid, 0), 0) AS DECIMAL(16,0)) AS avg_midpoint_salary,
       CAST(coalesce(round(s.lo, 0), 0) AS DECIMAL(14,0)) AS min_disclosed_salary,
       CAST(coalesce(round(s.hi, 0), 0) AS DECIMAL(14,0)) AS max_disclosed_salary
FROM dim_skill ds LEFT JOIN skill_postings sp USING (skill_sk) LEFT JOIN sal s USING (skill_sk) CROSS JOIN total t
"""

SALARY_PERCENTILES_BY_SKILL_SQL = MARTS_CTE + """,
sp AS (SELECT DISTINCT b.skill_sk, f.posting_sk, CAST(f.salary_midpoint AS DOUBLE) AS mid
       FROM bridge b JOIN fct f ON f.posting_sk = b.posting_sk WHERE f.salary_midpoint IS NOT NULL)
SELECT ds.skill_display_name, ds.skill_category, count(*) AS n,
       quantile_cont(mid, 0.25) AS p25, quantile_cont(mid, 0.5) AS p50, quantile_cont(mid, 0.75) AS p75
FROM sp JOIN dim_skill ds USING (skill_sk) GROUP BY 1, 2
"""

SALARY_PERCENTILES_BY_LOCATION_SQL = MARTS_CTE + """
SELECT dl.country, dl.city, count(*) AS n,
       quantile_cont(CAST(f.salary_midpoint AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(f.salary_midpoint AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(f.salary_midpoint AS DOUBLE), 0.75) AS p75
FROM fct f JOIN dim_location dl USING (location_sk) WHERE f.salary_midpoint IS NOT NULL
GROUP BY 1, 2
"""

SKILL_DEMAND_TREND_SQL = MARTS_CTE + """,
per AS (SELECT b.skill_name, strftime(b.date_id, '%Y-%m') AS year_month, count(DISTINCT b.posting_sk) AS postings
        FROM bridge b WHERE b.date_id IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT strftime(date_id, '%Y-%m') AS year_month, count(*) AS month_total
        FROM fct WHERE date_id IS NOT NULL GROUP BY 1)
SELECT skill_name, year_month, postings, month_total, postings * 100.0 / month_total AS share_pct,
       lag(postings) OVER (PARTITION BY skill_name ORDER BY year_month) AS prev_postings,
       postings - lag(postings) OVER (PARTITION BY skill_name ORDER BY year_month) AS change
FROM per JOIN tot USING (year_month)
"""

SKILL_SHARE_BY_COUNTRY_SQL = MARTS_CTE + """,
per AS (SELECT dl.country, b.skill_name, count(DISTINCT b.posting_sk) AS postings
        FROM bridge b JOIN dim_location dl USING (location_sk) GROUP BY 1, 2),
tot AS (SELECT dl.country, count(*) AS country_postings FROM fct f JOIN dim_location dl USING (location_sk) GROUP BY 1)
SELECT country, skill_name, postings, country_postings, postings * 100.0 / country_postings AS share_pct
FROM per JOIN tot USING (country)
"""

SALARY_TREND_BY_SKILL_SQL = MARTS_CTE + """,
per AS (SELECT DISTINCT b.skill_name, strftime(b.date_id, '%Y-%m') AS year_month, b.posting_sk,
               CAST(f.salary_midpoint AS DOUBLE) AS mid
        FROM bridge b JOIN fct f ON f.posting_sk = b.posting_sk
        WHERE f.salary_midpoint IS NOT NULL AND b.date_id IS NOT NULL),
m AS (SELECT skill_name, year_month, count(*) AS n, quantile_cont(mid, 0.5) AS median_midpoint
      FROM per GROUP BY 1, 2)
SELECT skill_name, year_month, n, median_midpoint,
       lag(median_midpoint) OVER (PARTITION BY skill_name ORDER BY year_month) AS prev_median,
       median_midpoint - lag(median_midpoint) OVER (PARTITION BY skill_name ORDER BY year_month) AS change
FROM m
"""

REPOST_LATENCY_SQL = """
SELECT source_id, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) / 86400e6 AS days_between,
       count(DISTINCT title) > 1 AS title_changed
FROM raw_postings GROUP BY source_id HAVING count(*) >= 2
"""
