"""Catching up missed daily runs.

Each day is a run of its own, with its batch in staging, its quarantine and
its entry in the ledger. Days are nevertheless worked on together, some at a
time: the first valid record of each id decides which day loads it. Run ids
follow from the name of the catch-up and the day. After a stop, a catch-up of
the same name leaves out the days that the ledger has as successful. A day
whose rows were written before the stop finds all of its ids staged, and its
counters still count them, as they are read back from its batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import dedup, enrich, validate as VAL
from talentflow.plans.jobs import STEP_SCHEMA, publish
from talentflow.session import scratch_path
from talentflow.sources import landed as L, sinks
from talentflow.sources.layout import Layout, layout_over
from talentflow.sources.warehouse import read_table, table_path
from talentflow.taxonomy import Taxonomy

DAY_COUNTS = ("records_fetched", "records_passed", "records_failed", "records_duped", "records_loaded")


def _ingest_days(spark: SparkSession, layout: Layout, pages: DataFrame, runs: dict[dt.date, dict], taxonomy: Taxonomy | None) -> None:
    """One run per day of ``runs``, over the pages of all of them."""
    opened = sinks.open_runs(spark, layout, list(runs.values()))
    run_of = F.create_map(*[F.lit(x) for day, run in runs.items() for x in (day, run["run_id"])])
    validated = VAL.validate_records(L.scan_landed_records(pages.filter(F.col("pull_date").isin(list(runs))))).persist(StorageLevel.MEMORY_AND_DISK)
    rows = None
    try:
        run_id = run_of[F.col("pull_date")]
        rejects = VAL.quarantine_rows(validated, keep=("pull_date",)).withColumn("run_id", run_id)
        sinks.write_quarantines(rejects, layout)
        staged = layout.staging(spark)
        firsts = dedup.first_valid_per_id(validated.filter("is_valid"), ("pull_date", "record"), ("pull_date", *L.ARRIVAL_ORDER))
        fresh = dedup.drop_known_ids(firsts, staged)
        # One load time per day, later for later days.
        start = dt.datetime.now(dt.timezone.utc)
        loaded_at = F.create_map(*[F.lit(x) for i, run in enumerate(runs.values()) for x in (run["run_id"], start + dt.timedelta(milliseconds=i))])
        rows = (enrich.normalize_records(fresh, taxonomy, keep=("pull_date", *L.ARRIVAL_ORDER))
                .withColumn("arrival", F.struct("pull_date", *L.ARRIVAL_ORDER)).withColumn("pull_batch_id", run_id)
                .withColumn("loaded_at", loaded_at[F.col("pull_batch_id")]).persist(StorageLevel.MEMORY_AND_DISK))
        sinks.append_staging_batches(rows, layout, staged.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base")))
        ids = [run["run_id"] for run in runs.values()]
        loaded = {r[0]: r[1] for r in layout.staging(spark).filter(F.col("pull_batch_id").isin(ids)).groupBy("pull_batch_id").count().collect()}
        counted = {r[0]: r for r in validated.groupBy("pull_date").agg(F.count(F.lit(1)).alias("fetched"), F.count_if("is_valid").alias("passed")).collect()}
        counters = []
        for day, run in runs.items():
            fetched, passed = (counted[day]["fetched"], counted[day]["passed"]) if day in counted else (0, 0)
            own = loaded.get(run["run_id"], 0)
            counters.append(dict(zip(DAY_COUNTS, (fetched, passed, fetched - passed, passed - own, own))))
        sinks.close_runs(spark, layout, opened, sinks.SUCCESS, counters)
    except Exception as exc:
        sinks.close_runs(spark, layout, opened, sinks.FAILED, [None] * len(opened), f"{type(exc).__name__}: {exc}")
        raise
    finally:
        for frame in (validated, rows):
            if frame is not None:
                frame.unpersist()


def catch_up(spark: SparkSession, layout: Layout, pages: DataFrame, name: str, from_date: dt.date | None = None,
             to_date: dt.date | None = None, terms: tuple[str, ...] | None = None, taxonomy: Taxonomy | None = None,
             days_at_once: int = 100, base_log: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the chosen days in order, then rebuild the marts, test and audit.

    By default all days and search terms are chosen. Returns one row of
    counters per day, and the outcome of the steps after the last day.
    """
    chosen = pages
    if from_date:
        chosen = chosen.filter(F.col("pull_date") >= F.lit(from_date))
    if to_date:
        chosen = chosen.filter(F.col("pull_date") <= F.lit(to_date))
    if terms is not None:
        chosen = chosen.filter(F.lower("query_term").isin([t.lower() for t in terms]))
    # One row per calendar day, with the few terms that a schedule searches for.
    days = chosen.groupBy("pull_date").agg(F.array_sort(F.collect_set(F.lower("query_term"))).alias("terms")).orderBy("pull_date").collect()
    run_ids = {r["pull_date"]: str(uuid.uuid5(uuid.NAMESPACE_URL, f"catch-up/{name}/{r['pull_date']}")) for r in days}
    finished = {r[0] for r in layout.runs(spark).filter((F.col("status") == sinks.SUCCESS) & F.col("run_id").isin(list(run_ids.values()))).select("run_id").collect()}
    left = [r for r in days if run_ids[r["pull_date"]] not in finished]
    for at in range(0, len(left), days_at_once):
        now = dt.datetime.now(dt.timezone.utc)
        runs = {r["pull_date"]: {"run_id": run_ids[r["pull_date"]], "started_at": now + dt.timedelta(milliseconds=i), "query_term": ", ".join(r["terms"])}
                for i, r in enumerate(left[at:at + days_at_once])}
        _ingest_days(spark, layout, chosen, runs, taxonomy)
    steps = publish(spark, layout, run_ids[days[-1]["pull_date"]], base_log=base_log) if days else []
    by_day = spark.createDataFrame([(day, run_id) for day, run_id in run_ids.items()], "pull_date date, run_id string")
    counters = layout.runs(spark).join(F.broadcast(by_day), "run_id")
    return counters.select("pull_date", *[F.col(c).cast("long") for c in DAY_COUNTS]), spark.createDataFrame(steps, STEP_SCHEMA)


def catch_up_daily_runs(spark: SparkSession, root: str, from_date: dt.date | None = None, to_date: dt.date | None = None,
                        terms: tuple[str, ...] | None = None) -> DataFrame:
    """Catch up the landed pages of ``root`` in a new warehouse folder over its staging; one row per day."""
    layout = layout_over(spark, root, scratch_path(spark, "catch-up"))
    days, steps = catch_up(spark, layout, read_table(spark, root, "landed_pages"), uuid.uuid4().hex, from_date, to_date, terms,
                           base_log=table_path(root, "data_quality_checks"))
    steps.write.parquet(f"{layout.root}/catch_up_steps")
    return days
