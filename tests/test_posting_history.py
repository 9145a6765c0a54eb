"""Posting history, demand at past moments, catching up and merging marts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from talentflow.operators.demand import month_starts, skill_demand_as_of
from talentflow.operators.enrich import normalize_records
from talentflow.operators.marts import Marts
from talentflow.plans import catch_up
from talentflow.plans.landing import run_accounting, valid_records
from talentflow.sources import sinks
from talentflow.sources.history import CONTENT, SEEN, PostingHistory
from talentflow.sources.layout import layout_over


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "landed_pages.parquet"))


@pytest.fixture(scope="module")
def versions(spark, pages, tmp_path_factory):
    history = PostingHistory(str(tmp_path_factory.mktemp("history")))
    history.extend(pages)
    return history.versions(spark).persist()


def plain_versions(rows):
    """Runs of equal content, posting by posting."""
    out, own = [], {}
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in SEEN)):
        runs, content = own.setdefault(r["source_id"], []), tuple(r[c] for c in CONTENT)
        if runs and runs[-1][0] == content:
            runs[-1][2] = r["fetched_at"]
        else:
            runs.append([content, r["fetched_at"], r["fetched_at"]])
    for key, runs in own.items():
        for i, (content, first, last) in enumerate(runs):
            out.append((key, i + 1, *content, first, last, runs[i + 1][1] if i + 1 < len(runs) else None))
    return sorted(out, key=lambda r: r[:2])


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def test_history_equals_plain_runs(spark, sf001, versions):
    assert rows_of(versions) == plain_versions(normalize_records(valid_records(spark, sf001)).collect())
    latest = versions.filter("valid_to IS NULL").groupBy("source_id").count().filter("count = 1").count()
    assert latest == versions.select("source_id").distinct().count()


def test_history_in_steps_equals_a_full_build(spark, pages, versions, workdir):
    # Later pages come first, and some come twice, as after a stop.
    late = F.pmod(F.xxhash64("file_name", "page_number"), F.lit(3)) == 0
    history = PostingHistory(workdir)
    assert history.versions(spark).count() == 0
    for part in (pages.filter(late), pages.filter(~late), pages.filter(late)):
        history.extend(part)
    assert rows_of(history.versions(spark)) == rows_of(versions)


def test_demand_at_past_moments(pages, versions):
    times = month_starts(pages)
    assert times and all((t.day, t.hour, t.minute) == (1, 0, 0) for t in times)
    rows, expected = versions.collect(), []
    first = min(r["valid_from"] for r in rows)
    asked = [first.replace(tzinfo=dt.timezone.utc) - dt.timedelta(days=1), first.replace(tzinfo=dt.timezone.utc), times[3], times[-1]]
    for t in asked:
        now = t.replace(tzinfo=None)
        known = [r for r in rows if r["valid_from"] <= now and (r["valid_to"] is None or r["valid_to"] > now)]
        for skill in {s for r in known for s in r["extracted_skills"]}:
            n = sum(skill in r["extracted_skills"] for r in known)
            expected.append((now, skill, n, len(known), 100.0 * n / len(known)))
    assert sorted(map(tuple, skill_demand_as_of(versions, asked).collect())) == sorted(expected)
    assert skill_demand_as_of(versions, []).count() == 0


def test_catch_up_survives_stops(spark, sf001, pages, workdir, monkeypatch):
    layout = layout_over(spark, sf001, workdir)
    kwargs = {"days_at_once": 13}
    published = []
    monkeypatch.setattr(catch_up, "publish", lambda *a, **k: published.append(a) or [])
    close, closed = sinks.close_runs, []

    def stop_after_first_days(spark, layout, runs, status, *rest):
        if status == sinks.SUCCESS and closed:
            raise KeyboardInterrupt  # rows of these days are staged, their ledger entries are not
        closed.append(len(runs))
        return close(spark, layout, runs, status, *rest)

    monkeypatch.setattr(sinks, "close_runs", stop_after_first_days)
    with pytest.raises(KeyboardInterrupt):
        catch_up.catch_up(spark, layout, pages, "made-up", **kwargs)
    monkeypatch.setattr(sinks, "close_runs", close)
    assert closed == [13] and not published
    days, _ = catch_up.catch_up(spark, layout, pages, "made-up", **kwargs)
    total = run_accounting(spark, sf001).first().asDict()
    assert days.agg(*[F.sum(c).alias(c) for c in total]).first().asDict() == total
    staged = layout.staging(spark)
    assert staged.count() == spark.read.parquet(layout.staging_base).count() + total["records_loaded"]
    assert staged.select("id").distinct().count() == staged.count() and len(published) == 1
    again, _ = catch_up.catch_up(spark, layout, pages, "another", from_date=dt.date(2026, 3, 1), terms=("Data Engineer",), **kwargs)
    assert again.agg(F.sum("records_loaded")).first()[0] == 0 and layout.staging(spark).count() == staged.count()
