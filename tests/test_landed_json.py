"""Which page bodies count as JSON."""

from talentflow.operators.enrich import tag_skills
from talentflow.operators.validate import validate_records
from talentflow.sources.landed import scan_landed_records, unreadable_landings
from talentflow.functions.isotime import iso_wall_clock
from pyspark.sql import functions as F


def test_bodies(spark, make_pages):
    # Made-up bodies, most of them deliberately broken.
    bodies = {"good": '{"results": [{"id": 1}]}', "after": '{"results": [{"id": 1}]} x', "two": "[1] [2]", "comma": "[1],[2]",
              "empty": "", "twice": '{"results": [{"id": 1, "a": 1, "a": 2}]}', "null": "null", "cut": '{"results": [{"id"'}
    pages = make_pages(list(bodies.items()))
    assert {r["file_name"] for r in scan_landed_records(pages).collect()} == {"good", "twice"}
    assert {r["file_name"] for r in unreadable_landings(pages).collect()} == {"after", "two", "comma", "empty", "cut"}


def test_line_break_after_time(spark):
    df = spark.createDataFrame([("2026-10-01",), ("2026-10-01\n",)], "t string")
    assert [r[0] for r in df.select(iso_wall_clock(F.col("t"))).collect()][1] is None


def test_body_with_an_end_of_its_own(spark, make_pages):
    # Made up to look complete to a parser that expects a fixed end mark.
    pages = make_pages([("sly", '{"results": [{"id": 1}]},"end"] garbage'), ("good", '[{"id": 2}]')])
    assert [r["file_name"] for r in scan_landed_records(pages).collect()] == ["good"]
    assert [r["file_name"] for r in unreadable_landings(pages).collect()] == ["sly"]


def test_bodies_are_parsed_once_and_rules_compiled(spark, make_pages):
    # Parsing a body for each use of it, or interpreting the rules and skill patterns for each
    # record, gives the same rows in much more time.
    records = scan_landed_records(make_pages([("good", '[{"id": 1}]')]))
    for df in (validate_records(records), tag_skills(records)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson(") == 1
        assert "lambdafunction(" not in plan
