"""Landed-page queries against a plain-Python restatement of their rules,
over the sf0.01 tables and the odd-rows copy."""

import datetime as dt
import decimal
import html
import json
import os
import re

import duckdb
import pytest

from talentflow.plans import landing
from talentflow.taxonomy import DEFAULT_ENTRIES

DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[\s\S](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{6}|\d{3}))?)?)?"
                  r"(?:([+-])(\d{2}):(\d{2}))?)?$")
TAGS = [(s, c, re.compile(p, re.IGNORECASE)) for s, c, p in DEFAULT_ENTRIES]


def wall_clock(text):
    m = DATE.match(text.replace("Z", "+00:00"))
    if not m:
        return None
    g = [int(x) if x and x.isdigit() else 0 for x in m.groups()]
    try:
        stamp = dt.datetime(g[0], g[1], g[2], g[3], g[4], g[5])
    except ValueError:
        return None
    if g[8] >= 24 or g[9] >= 60:
        return None
    return stamp


def text_of(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def clean(v):
    t = text_of(v) or ""
    return " ".join(html.unescape(re.sub(r"<[^>]+>", " ", t)).split())


def reasons_of(rec):
    if not isinstance(rec, dict):
        return ["Record is not a JSON object"]
    out = []
    i = text_of(rec.get("id"))
    if i is None or i.strip() == "":
        out.append("Missing or empty 'id' (source_id)")
    t = rec.get("title")
    if not isinstance(t, str) or t.strip() == "":
        out.append("Missing or empty 'title'")
    c = rec.get("company")
    if not isinstance(c, dict):
        out.append("Missing 'company' object")
    else:
        n = text_of(c.get("display_name"))
        if n is None or n.strip() == "":
            out.append("Missing or empty 'company.display_name'")
    cr = rec.get("created")
    if not isinstance(cr, str) or cr.strip() == "":
        out.append("Missing or empty 'created' timestamp")
    elif wall_clock(cr) is None:
        out.append(f"Invalid date format for 'created': '{cr}'")
    return out


def records(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"SELECT DISTINCT * FROM '{folder}/landed_pages.parquet'").fetchall()
    cols = [d[0] for d in con.description]
    out = []
    for row in rows:
        r = dict(zip(cols, row))
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        items = doc.get("results") if isinstance(doc, dict) else doc if isinstance(doc, list) else None
        if not isinstance(items, list):
            continue
        for pos, rec in enumerate(items):
            key = (r["file_name"], r["country_code"], r["page_number"], r["fetched_at"].replace(tzinfo=None), pos)
            out.append((key, rec))
    return out


def location(rec):
    loc = rec.get("location")
    if isinstance(loc, dict):
        area = loc.get("area")
        area = area if isinstance(area, list) else []
        return (text_of(loc.get("display_name")), text_of(area[0]) if len(area) > 0 else None,
                text_of(area[1]) if len(area) > 1 else None, text_of(area[-1]) if len(area) > 2 else None)
    if isinstance(loc, str):
        return (loc, None, None, None)
    return (None, None, None, None)


def company_text(rec):
    c = rec.get("company")
    return c.get("display_name") if isinstance(c, dict) else c


def skills(rec):
    text = clean(rec.get("title")) + " " + clean(rec.get("description"))
    return [s for s, _, p in TAGS if p.search(text)]


def money(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    q = decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < 10**10 else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, records(folder)


def _key(r):
    return (r["file_name"], r["country_code"], r["page_number"], r["fetched_at"], r["position"])


def test_validate_records(spark, case):
    folder, recs = case
    got = {_key(r): (r["is_valid"], list(r["failure_reasons"]), r["source_id"])
           for r in landing.validate_records(spark, folder).collect()}
    want = {}
    for key, rec in recs:
        rs = reasons_of(rec)
        sid = text_of(rec.get("id")).strip() if isinstance(rec, dict) and rec.get("id") is not None else None
        want[key] = (not rs, rs, sid)
    assert got == want


def test_clean_tag_and_locate(spark, case):
    folder, recs = case
    objects = {k: r for k, r in recs if isinstance(r, dict)}
    got = {_key(r): (r["title"], r["company"], r["description"]) for r in landing.clean_html_text(spark, folder).collect()}
    assert got == {k: (clean(r.get("title")), clean(company_text(r)), clean(r.get("description"))) for k, r in objects.items()}
    tags = {_key(r): list(r["skills"]) for r in landing.tag_skills(spark, folder).collect()}
    assert tags == {k: skills(r) for k, r in objects.items()}
    locs = {_key(r): (r["location_raw"], r["country"], r["state"], r["city"])
            for r in landing.parse_location(spark, folder).collect()}
    assert locs == {k: location(r) for k, r in objects.items()}


def test_normalize_and_dedup(spark, case):
    folder, recs = case
    valid = [(k, r) for k, r in recs if not reasons_of(r)]
    got = {_key(r): (r["source_id"], r["posted_date"], r["salary_min"], r["salary_max"], list(r["extracted_skills"]))
           for r in landing.normalize_records(spark, folder).collect()}
    want = {k: (text_of(r["id"]).strip(), wall_clock(r["created"]), money(r.get("salary_min")),
                money(r.get("salary_max")), skills(r)) for k, r in valid}
    assert got == want
    first = {}
    for k, r in sorted(valid, key=lambda kr: (kr[0][3], kr[0][0], kr[0][1], kr[0][2], kr[0][4])):
        sid = text_of(r["id"]).strip()
        first.setdefault(sid, [k, 0])
        first[sid][1] += 1
    dd = {r["source_id"]: [_key(r), r["occurrences"]] for r in landing.dedup_within_batch(spark, folder).collect()}
    assert dd == first
    staged = {r[0] for r in duckdb.execute(f"SELECT DISTINCT source_id FROM '{folder}/raw_postings.parquet'").fetchall()}
    acc = landing.run_accounting(spark, folder).first()
    loaded = len(set(first) - staged)
    assert (acc["records_fetched"], acc["records_passed"], acc["records_loaded"]) == (len(recs), len(valid), loaded)
    assert acc["records_duped"] == len(valid) - loaded
