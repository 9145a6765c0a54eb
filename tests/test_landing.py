"""Scanning, validation, location and time parsing over landed pages."""

import datetime as dt

from talentflow.operators import enrich, validate as VAL
from talentflow.sources import landed as L


def good(**kw):
    rec = {"id": "90417", "title": "Data Engineer", "company": {"display_name": "Acme"},
           "created": "2026-09-14T07:45:10Z", "description": "Python"}
    rec.update(kw)
    return rec


def validate(make_pages, records):
    pages = make_pages([("2026-10-05_data-engineer.json", {"count": len(records), "results": records})])
    rows = VAL.validation_result(L.scan_landed_records(pages)).orderBy("position").collect()
    return [(r["is_valid"], r["failure_reasons"], r["source_id"]) for r in rows]


def test_scan_shapes(make_pages):
    pages = make_pages([
        ("a.json", {"count": 2, "results": [{"id": 1}, None]}),
        ("b.json", [{"id": 2}, "text", [1]]),
        ("c.json", {"count": 0}),
        ("d.json", '{"results": [{"id": 3}'),
        ("e.json", "5"),
        ("f.json", {"results": {"id": 4}}),
    ])
    rows = L.scan_landed_records(pages).select("file_name", "position").collect()
    assert sorted((r[0], r[1]) for r in rows) == [("a.json", 0), ("a.json", 1), ("b.json", 0), ("b.json", 1),
                                                   ("b.json", 2)]
    bad = L.unreadable_landings(pages).collect()
    assert [r["file_name"] for r in bad] == ["d.json"]


def test_duplicate_landed_rows_read_once(make_pages, spark):
    pages = make_pages([("a.json", {"results": [{"id": 1}]})])
    assert L.scan_landed_records(pages.unionByName(pages)).count() == 1


def test_each_rule_alone(make_pages):
    out = validate(make_pages, [good(), good(id="\t"), good(title=None), good(company={"display_name": " "}),
                                good(created="14 September")])
    assert out[0] == (True, [], "90417")
    assert [reasons for _, reasons, _ in out[1:]] == [
        ["Missing or empty 'id' (source_id)"], ["Missing or empty 'title'"],
        ["Missing or empty 'company.display_name'"], ["Invalid date format for 'created': '14 September'"]]


def test_all_rules_fail_in_order(make_pages):
    out = validate(make_pages, [{"id": " ", "title": 5, "company": "Acme", "created": 20261001}])
    assert out[0][1] == ["Missing or empty 'id' (source_id)", "Missing or empty 'title'",
                         "Missing 'company' object", "Missing or empty 'created' timestamp"]


def test_edge_values(make_pages):
    out = validate(make_pages, [good(id=0), good(id=" 77 "), good(title="\t"), good(company="Acme"),
                                good(company={"display_name": 5}), good(created="2026-10-01"),
                                good(created="2026"), good(created="2026-1-1"), good(created="12:00:00"),
                                good(created="2026-02-30T00:00:00Z"), good(created="2026-10-01T23:30:00-05:00"),
                                good(created="2026-10-01T10:00:00.123Z"), good(created="2026-10-01T24:00:00"),
                                good(created="20261001"), good(created="2026-W40-4"), good(created=""),
                                good(created="2026-10-01+00:00")])
    valid = [o[0] for o in out]
    assert valid == [True, True, False, False, True, True, False, False, False, False, True, True, False, False,
                     False, False, True]
    assert out[0][2] == "0" and out[1][2] == "77"
    assert out[3][1] == ["Missing 'company' object"]
    assert out[15][1] == ["Missing or empty 'created' timestamp"]


def test_non_object_records(make_pages):
    pages = make_pages([("x.json", [None, "s", 5, [1]])])
    rows = VAL.validation_result(L.scan_landed_records(pages)).collect()
    assert all(r["failure_reasons"] == ["Record is not a JSON object"] and r["source_id"] is None for r in rows)


def test_report_and_reasons(make_pages):
    pages = make_pages([("a.json", {"results": [good(), {"id": None, "title": None, "company": None, "created": None}]})])
    v = VAL.validate_records(L.scan_landed_records(pages))
    r = VAL.validation_report(v).first()
    assert (r["total_records"], r["passed"], r["failed"], float(r["pass_rate_pct"])) == (2, 1, 1, 50.0)
    reasons = {x["reason"]: x["n"] for x in VAL.failure_reason_counts(v).collect()}
    assert len(reasons) == 4 and set(reasons.values()) == {1}


def test_empty_report(spark, make_pages):
    pages = make_pages([("a.json", {"count": 0, "results": []})])
    r = VAL.validation_report(VAL.validate_records(L.scan_landed_records(pages))).first()
    assert (r["total_records"], float(r["pass_rate_pct"])) == (0, 0.0)


def test_location_parts(make_pages):
    recs = [good(location={"display_name": "Kent", "area": ["UK"]}),
            good(location={"display_name": "Wales", "area": ["UK", "Wales"]}),
            good(location={"display_name": "Dover", "area": ["UK", "England", "Kent", "Dover"]}),
            good(location="Somewhere"), good(location=None), good(location={"area": []}),
            good(location={"display_name": 7, "area": [" UK ", 5, "x"]})]
    pages = make_pages([("a.json", {"results": recs})])
    rows = enrich.parse_location(L.scan_landed_records(pages)).orderBy("position").collect()
    got = [(r["location_raw"], r["country"], r["state"], r["city"]) for r in rows]
    assert got == [("Kent", "UK", None, None), ("Wales", "UK", "Wales", None), ("Dover", "UK", "England", "Dover"),
                   ("Somewhere", None, None, None), (None, None, None, None), (None, None, None, None),
                   ("7", " UK ", "5", "x")]


def test_posted_time(make_pages):
    recs = [good(created="2026-10-01T23:30:00-05:00"), good(created="2026-10-01"),
            good(created="2026-10-01T10:00:00.999Z")]
    pages = make_pages([("a.json", {"results": recs})])
    v = VAL.validate_records(L.scan_landed_records(pages)).filter("is_valid")
    rows = enrich.normalize_posted_time(v).orderBy("position").collect()
    assert [r["posted_date"] for r in rows] == [dt.datetime(2026, 10, 1, 23, 30), dt.datetime(2026, 10, 1),
                                                dt.datetime(2026, 10, 1, 10, 0)]
    assert rows[0]["date_id"] == dt.date(2026, 10, 1)


def test_salaries_and_company_text(make_pages):
    recs = [good(salary_min=2.675, salary_max="50000", company={"display_name": "Acme &amp; Co"}),
            good(salary_min=1e15, salary_max=40000)]
    pages = make_pages([("a.json", {"results": recs})])
    v = VAL.validate_records(L.scan_landed_records(pages)).filter("is_valid")
    rows = enrich.normalize_records(v).orderBy("position").collect()
    assert float(rows[0]["salary_min"]) == 2.68 and rows[0]["salary_max"] is None
    assert rows[0]["company"] == "Acme & Co"
    assert rows[1]["salary_min"] is None and float(rows[1]["salary_max"]) == 40000.0
