"""Writing jobs and streams: idempotence, replacement, and streaming = batch."""

import os

import pytest
from pyspark.sql import functions as F

from talentflow.plans import ingest, streams


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    cols = ("source_id", "title", "company", "posted_date", "extracted_skills")
    batch = _set(ingest.ingest_landed_pages(spark, sf001), cols)
    streamed = _set(streams.streaming_ingest(spark, sf001), cols)
    assert streamed == batch and batch
    mentions = {r["skill"]: r["postings"] for r in streams.streaming_skill_mentions(spark, sf001).collect()}
    want = {}
    for row in ingest.ingest_landed_pages(spark, sf001).collect():
        for s in set(row["extracted_skills"]):
            want[s] = want.get(s, 0) + 1
    assert mentions == want


def test_stream_validation_counts_match_batch(spark, sf001):
    from talentflow.plans import landing
    got = {r["pull_date"]: (r["total"], r["passed"], r["failed"]) for r in
           streams.streaming_validation_counts(spark, sf001).collect()}
    v = landing.validated(spark, sf001)
    batch = {r["pull_date"]: (r["t"], r["p"], r["t"] - r["p"]) for r in
             landing.records(spark, sf001).join(v.select("file_name", "country_code", "page_number", "fetched_at",
                                                         "position", "is_valid"),
                                                ["file_name", "country_code", "page_number", "fetched_at", "position"])
             .groupBy("pull_date").agg(F.count(F.lit(1)).alias("t"), F.count_if("is_valid").alias("p")).collect()}
    assert {k: v for k, v in got.items() if v[0] > 0} == batch


def test_replay_loads_each_valid_id_once(spark, sf001):
    rows = ingest.replay_landings(spark, sf001).select("source_id")
    assert rows.count() == rows.distinct().count() > 0


def test_stream_restart_from_checkpoint(spark, sf001, workdir):
    from talentflow.plans.ingest import INGESTED_COLUMNS, ingest_pages
    from talentflow.sources.layout import layout_over
    from talentflow.streaming import landed_stream as S
    pages = spark.read.parquet(os.path.join(sf001, "landed_pages.parquet"))
    cut = pages.agg(F.expr("percentile_approx(unix_micros(fetched_at), 0.5)")).first()[0]
    early = pages.filter(F.unix_micros("fetched_at") <= cut)
    late = pages.filter(F.unix_micros("fetched_at") > cut)
    source = os.path.join(workdir, "landing")
    early.coalesce(1).write.parquet(os.path.join(source, "part=1"))
    layout = layout_over(spark, sf001, os.path.join(workdir, "stream"))
    checkpoint = os.path.join(workdir, "checkpoint")
    S.run_ingest_stream(spark, S.landed_stream(spark, source + "/*", pages.schema), layout, checkpoint)
    first = spark.read.parquet(layout.staging_batches).count()
    late.coalesce(1).write.parquet(os.path.join(source, "part=2"))
    S.run_ingest_stream(spark, S.landed_stream(spark, source + "/*", pages.schema), layout, checkpoint)
    streamed = spark.read.parquet(layout.staging_batches).select(*INGESTED_COLUMNS)
    batch = ingest_pages(spark, layout_over(spark, sf001, os.path.join(workdir, "batch")), pages).rows
    cols = ("source_id", "title", "posted_date", "extracted_skills")
    assert 0 < first < streamed.count()
    assert _set(streamed, cols) == _set(batch, cols)
    runs = layout.runs(spark).filter(F.col("run_id").startswith("stream-")).collect()
    assert len(runs) == 2 and all(r["status"] == "SUCCESS" for r in runs)


def test_raw_store_replaces_only_relanded_keys(spark, workdir):
    import datetime as dt
    from talentflow.sources.sinks import store_raw_landings
    path = os.path.join(workdir, "raw")
    schema = "pull_date date, query_slug string, country_code string, page_number int, fetched_at timestamp, body string"
    day = dt.date(2026, 1, 5)
    first = [(day, "data-engineer", "gb", 1, dt.datetime(2026, 1, 5, 8), "old"),
             (day, "data-engineer", "gb", 2, dt.datetime(2026, 1, 5, 8), "other page")]
    store_raw_landings(spark.createDataFrame(first, schema), path)
    store_raw_landings(spark.createDataFrame([(day, "data-engineer", "gb", 1, dt.datetime(2026, 1, 6, 8), "new")],
                                             schema), path)
    late = [(day, "data-engineer", "gb", 1, dt.datetime(2026, 1, 4, 8), "older than stored"),
            (day, "analyst", "gb", 1, dt.datetime(2026, 1, 5, 8), "other search")]
    store_raw_landings(spark.createDataFrame(late, schema), path)
    stored = {(r["page_number"], r["body"]) for r in spark.read.schema(
        "fetched_at timestamp, body string, pull_date date, query_slug string, country_code string, page_number int"
    ).parquet(path).collect()}
    assert stored == {(1, "new"), (2, "other page"), (1, "other search")}


def test_replay_replaces_staging_when_complete(spark, make_pages, workdir, monkeypatch):
    from talentflow.sources import sinks
    from talentflow.sources.layout import Layout
    job = lambda i, title: {"id": i, "title": title, "company": {"display_name": "Made Up Ltd"}, "created": "2026-01-01"}
    layout = Layout(root=workdir)
    staged = lambda: sorted((r["id"], r["source_id"], r["title"]) for r in layout.staging(spark).collect())
    ingest.ingest_pages(spark, layout, make_pages([("a.json", [job("1", "Old title"), job("2", "Gone")])]))
    before = staged()
    pages = make_pages([("b.json", [job("1", "New title"), job("3", "Added"), {"id": None}])])

    def stop(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(sinks, "append_staging_batch", stop)
        with pytest.raises(OSError):
            ingest.replay_pages(spark, layout, pages)
    assert staged() == before
    result = ingest.replay_pages(spark, layout, pages)
    assert [r[1:] for r in staged()] == [("1", "New title"), ("3", "Added")]
    assert result.counters["records_failed"] == 1
    ingest.ingest_pages(spark, layout, make_pages([("c.json", [job("3", "Known"), job("4", "Later")])]))
    assert [r[1] for r in staged()] == ["1", "3", "4"] and len({r[0] for r in staged()}) == 3


def test_quarantine_writes_only_files_with_rejects(spark, make_pages, workdir):
    from talentflow.operators import validate as VAL
    from talentflow.sources import landed as L
    from talentflow.sources.layout import Layout
    from talentflow.sources.sinks import write_quarantine
    good = {"id": "1", "title": "t", "company": {"display_name": "c"}, "created": "2026-01-01"}
    pages = make_pages([("clean.json", {"results": [good]}), ("dirty.json", {"results": [good, {"id": None}]})])
    layout = Layout(root=workdir)
    write_quarantine(VAL.quarantine_rows(VAL.validate_records(L.scan_landed_records(pages))), layout, "r1")
    folders = sorted(os.listdir(os.path.join(layout.quarantine, "run_id=r1")))
    assert [f for f in folders if f.startswith("batch=")] == ["batch=dirty"]


def test_rerun_after_a_stop_loads_nothing_twice(spark, sf001, workdir, monkeypatch):
    from talentflow.plans import ingest as I
    from talentflow.sources.layout import Layout, layout_over
    layout = layout_over(spark, sf001, os.path.join(workdir, "wh"))
    pages = spark.read.parquet(os.path.join(sf001, "landed_pages.parquet"))

    def stop(self, spark_, batch_id):
        raise RuntimeError("stopped after the staging write")

    monkeypatch.setattr(Layout, "batch", stop)
    with pytest.raises(RuntimeError):
        I.ingest_pages(spark, layout, pages, run_id="first")
    monkeypatch.undo()
    failed = {r["run_id"]: r for r in layout.runs(spark).collect()}["first"]
    assert failed["status"] == "FAILED" and failed["records_loaded"] == 0 and "stopped" in failed["error_message"]
    second = I.ingest_pages(spark, layout, pages, run_id="second")
    assert second.counters["records_loaded"] == 0
    appended = spark.read.parquet(layout.staging_batches)
    assert appended.count() == appended.select("source_id").distinct().count() > 0


def test_batches_written_together_have_few_files_and_ids_by_arrival(spark, workdir):
    from talentflow.sources import sinks
    from talentflow.sources.layout import STAGING_SCHEMA, Layout
    layout = Layout(root=workdir)
    number = F.col("n")
    rows = (spark.range(400).withColumnRenamed("id", "n").repartition(8, F.xxhash64("n"))
            .select(F.struct(number).alias("arrival"), F.format_string("day-%02d", F.floor(number / 20)).alias("pull_batch_id"), number.cast("string").alias("source_id"),
                    *[F.lit(None).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA if f.name not in ("id", "pull_batch_id", "source_id")]))
    sinks.append_staging_batches(rows, layout, spark.range(1).select(F.lit(7).alias("base")))
    stored = spark.read.parquet(layout.staging_folder(spark))
    assert [int(r["source_id"]) for r in stored.orderBy("id").collect()] == list(range(400))
    assert len(stored.inputFiles()) <= 20 + 4  # 20 batches over the session's four partitions
    # Made-up rejects of 20 landed files, spread over all partitions.
    rejects = rows.select(F.lit("r").alias("run_id"), F.col("pull_batch_id").alias("batch"), "source_id", "title", F.array().alias("failure_reasons"),
                          F.struct("source_id").alias("raw_record"), *[F.lit(None).cast("string").alias(c) for c in ("file_name", "country_code", "page_number", "fetched_at", "position")])
    sinks.write_quarantines(rejects, layout)
    quarantined = spark.read.json(layout.quarantine)
    assert quarantined.count() == 400 and len(quarantined.inputFiles()) == 20
