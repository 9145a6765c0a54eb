"""Spark jobs against their reference SQL (DuckDB) over the sf0.01 tables and
the odd-rows copy (nulls, repeated rows and keys)."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from talentflow.plans import modelling, modelling_sql, monitoring, monitoring_sql

TABLES = ("raw_postings", "landed_pages", "pipeline_runs", "data_quality_checks", "custom_skills")

CASES = [(modelling, modelling_sql, n[:-4].lower()) for n in dir(modelling_sql) if n.endswith("_SQL")
         and n != "MARTS_CTE"] + \
        [(monitoring, monitoring_sql, n[:-4].lower()) for n in dir(monitoring_sql) if n.endswith("_SQL")]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("plans, sqls, name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, folder, duck, plans, sqls, name):
    got = _rows(getattr(plans, name)(spark, folder).collect())
    want = _rows(duck.execute(getattr(sqls, name.upper() + "_SQL")).fetchall())
    assert got == want
