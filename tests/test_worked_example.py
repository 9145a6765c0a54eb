"""One landed file loaded into an empty warehouse, end to end: ingest, marts,
reports, audit, and a second load of the same file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentflow.operators import reports as R
from talentflow.operators.marts import Marts
from talentflow.plans.ingest import ingest_pages
from talentflow.sources.layout import Layout

RECORDS = [
    {"id": "1", "title": "Data Engineer", "company": {"display_name": "Acme Corp"},
     "location": {"display_name": "London, UK", "area": ["UK", "England", "London"]},
     "created": "2026-10-01T10:00:00Z", "salary_min": 50000, "salary_max": 70000,
     "description": "Python, SQL and AWS"},
    {"id": "2", "title": "Python Developer", "company": {"display_name": "ACME corp"},
     "location": {"display_name": "Central London", "area": ["UK", "England", "London"]},
     "created": "2026-10-03T09:00:00Z", "salary_min": 60000, "salary_max": 90000,
     "description": "<p>SQL&nbsp;daily</p>"},
    {"id": "3", "title": "Analyst", "company": {"display_name": "Beta Ltd"},
     "location": {"display_name": "Scotland", "area": ["UK", "Scotland"]},
     "created": "2026-10-04T09:00:00Z", "salary_min": 40000, "salary_max": None,
     "description": "SQL and Power BI"},
    {"id": "4", "title": "Manager", "company": {"display_name": "Beta Ltd"}, "location": None,
     "created": "2026-10-04T12:00:00Z", "description": "JavaScript, PySpark, GitHub"},
    {"id": "1", "title": "Repost", "company": {"display_name": "Acme Corp"}, "location": None,
     "created": "2026-10-02T10:00:00Z", "description": "Kafka"},
    {"id": "", "title": "Broken", "company": {"display_name": "Acme Corp"}, "location": None,
     "created": "2026-10-02T10:00:00Z", "description": "Docker"},
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    import json
    from tests.conftest import PAGE_SCHEMA, page_rows
    pages = spark.createDataFrame(page_rows([("2026-10-05_data-engineer.json", {"count": 6, "results": RECORDS})]),
                                  PAGE_SCHEMA)
    layout = Layout(root=str(tmp_path_factory.mktemp("warehouse")))
    first = ingest_pages(spark, layout, pages)
    json.dumps(first.counters)
    return spark, layout, pages, first


def test_run_counters(loaded):
    _, _, _, first = loaded
    assert first.counters == {"records_fetched": 6, "records_passed": 5, "records_failed": 1,
                              "records_duped": 1, "records_loaded": 4}


def test_loaded_rows(loaded):
    spark, layout, _, first = loaded
    rows = {r["source_id"]: r for r in first.rows.collect()}
    assert sorted(rows) == ["1", "2", "3", "4"]
    assert rows["1"]["extracted_skills"] == ["python", "sql", "aws"]
    assert rows["2"]["extracted_skills"] == ["python", "sql"]
    assert rows["3"]["extracted_skills"] == ["sql", "power bi"]
    assert rows["4"]["extracted_skills"] == []
    assert rows["2"]["description"] == "SQL daily"
    ids = [r["id"] for r in layout.staging(spark).orderBy("id").collect()]
    assert ids == sorted(set(ids)) and len(ids) == 4
    quarantined = spark.read.json(layout.quarantine).collect()
    assert len(quarantined) == 1 and quarantined[0]["title"] == "Broken"


def test_marts_and_reports(loaded):
    spark, layout, _, _ = loaded
    m = Marts.from_staging(layout.staging(spark))
    counts = {n: m.table(n).count() for n in ("dim_company", "dim_location", "dim_date", "dim_skill",
                                              "fct_postings", "fct_posting_skills")}
    assert counts == {"dim_company": 2, "dim_location": 3, "dim_date": 3, "dim_skill": 4, "fct_postings": 4,
                      "fct_posting_skills": 7}
    top = [(r[0], r[2], float(r[3])) for r in R.top_skills(m).collect()]
    assert top == [("Sql", 3, 75.0), ("Python", 2, 50.0), ("Aws", 1, 25.0), ("Power Bi", 1, 25.0)]
    cat = {r[0]: (r[1], r[2], r[3]) for r in R.category_demand(m).collect()}
    assert cat["language"][:2] == (2, 5) and float(cat["language"][2]) == 67500.0
    assert cat["bi"] == (1, 1, None) and float(cat["cloud"][2]) == 60000.0
    pairs = {(r[0], r[1]): r[2] for r in R.skill_cooccurrence(m, min_count=1).collect()}
    assert sorted(pairs.values()) == [1, 1, 1, 2]
    assert {frozenset(k) for k in pairs} == {frozenset(p) for p in
                                             [("Python", "Sql"), ("Python", "Aws"), ("Sql", "Aws"), ("Power Bi", "Sql")]}
    sal = {r[0]: (r[2], float(r[3]), float(r[4]), float(r[5])) for r in R.salary_by_skill(m).collect()}
    assert sal == {"Python": (2, 50000, 67500, 90000), "Sql": (2, 50000, 67500, 90000), "Aws": (1, 50000, 60000, 70000)}
    comp = [(r[0], r[1], r[2], r[3]) for r in R.top_hiring_companies(m).collect()]
    assert comp[0][0] == "acme corp" and comp[0][1] == 2 and float(comp[0][2]) == 67500
    assert comp[0][3] == "Python, Sql, Aws" and comp[1] == ("beta ltd", 2, None, "Power Bi, Sql")
    geo = [(r[0], r[1], r[2], r[3]) for r in R.geographic_demand(m).collect()]
    assert geo[0][:4] == ("london", "england", "uk", 2)
    assert {g[:4] for g in geo[1:]} == {("unknown", "scotland", "uk", 1), ("unknown", "unknown", "unknown", 1)}
    total_skill_count = m.fct_postings.agg(F.sum("skill_count")).first()[0]
    assert total_skill_count == counts["fct_posting_skills"]
