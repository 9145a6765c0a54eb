"""Sinks: run ledger events, quarantine, staging batches, raw landing store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.sources.layout import RUN_EVENT_SCHEMA, STAGING_SCHEMA, Layout
from talentflow.sources.warehouse import path_exists

RUNNING, SUCCESS, FAILED = "RUNNING", "SUCCESS", "FAILED"
COUNTERS = ("records_fetched", "records_passed", "records_failed", "records_duped", "records_loaded")
LANDING_SCHEMA = "country_code string, page_number int, fetched_at timestamp, body string, pull_date date, query_slug string"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _append_events(spark: SparkSession, layout: Layout, rows: list[dict]) -> None:
    values = [tuple(row.get(f.name) for f in RUN_EVENT_SCHEMA.fields) for row in rows]
    (spark.createDataFrame(values, RUN_EVENT_SCHEMA)
     .coalesce(1).write.mode("append").parquet(layout.run_events))


def open_run(spark: SparkSession, layout: Layout, run_id: str, query_term: str | None,
             country_code: str | None, page_number: int | None, started_at: dt.datetime | None = None) -> dict:
    """Record a run as RUNNING; returns the run row."""
    started = started_at or _now()
    return open_runs(spark, layout, [{"run_id": run_id, "started_at": started, "query_term": query_term,
                                      "country_code": country_code, "page_number": page_number}])[0]


def open_runs(spark: SparkSession, layout: Layout, runs: list[dict]) -> list[dict]:
    """Record several runs as RUNNING in one write; returns their rows."""
    rows = [{**r, "completed_at": None, "status": RUNNING, "event_order": 0, "event_at": r["started_at"]} for r in runs]
    _append_events(spark, layout, rows)
    return rows


def close_run(spark: SparkSession, layout: Layout, run: dict, status: str, counters: dict | None = None,
              error_message: str | None = None) -> dict:
    """Record the end of a run: SUCCESS with its counters, or FAILED with zeros."""
    return close_runs(spark, layout, [run], status, [counters], error_message)[0]


def close_runs(spark: SparkSession, layout: Layout, runs: list[dict], status: str, counters: list[dict | None],
               error_message: str | None = None) -> list[dict]:
    """Record the end of several runs in one write."""
    done, rows = _now(), []
    for run, counts in zip(runs, counters):
        counts = counts if status == SUCCESS and counts else {}
        rows.append({**run, **{c: int(counts.get(c, 0)) for c in COUNTERS}, "completed_at": done, "status": status,
                     "error_message": error_message if status == FAILED else None, "event_order": 1, "event_at": done})
    _append_events(spark, layout, rows)
    return rows


def write_quarantine(rejects: DataFrame, layout: Layout, run_id: str) -> None:
    """Invalid records of a run as JSON lines, one folder per batch (landed file stem).

    Only batches with rejects get a folder; the raw record is kept as JSON.
    """
    write_quarantines(rejects.withColumn("run_id", F.lit(run_id)), layout)


def write_quarantines(rejects: DataFrame, layout: Layout) -> None:
    """As :func:`write_quarantine`, for several runs named by ``run_id``.

    A run that writes its rejects again, after a stop, replaces them. The rejects
    of a batch come together first, or each task would add a file to each folder.
    The number of tasks is given, as opening many folders takes longer than their few rows.
    """
    out = rejects.select("run_id", "batch", "source_id", "title", "failure_reasons",
                         F.current_timestamp().alias("quarantined_at"),
                         F.to_json("raw_record").alias("raw_record"),
                         "file_name", "country_code", "page_number", "fetched_at", "position")
    tasks = int(rejects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (out.repartition(tasks, "run_id", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch")
     .json(layout.quarantine))


def append_staging_batch(rows: DataFrame, layout: Layout, batch_id: str, loaded_at: dt.datetime,
                         first_id: DataFrame) -> None:
    """Append one batch of staging rows under its own pull_batch_id folder."""
    append_staging_batches(rows.withColumn("pull_batch_id", F.lit(batch_id)).withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")),
                           layout, first_id)


def append_staging_batches(rows: DataFrame, layout: Layout, first_id: DataFrame) -> None:
    """Append staging rows of one or more batches, each under its own folder.

    ``rows`` must carry an ``arrival`` ordering column; ids continue after the
    greatest staged id (``first_id``: one row, column ``base``) and increase
    with arrival order. The write commits as one job, so its batches are either
    wholly visible or absent, and a re-run's anti-join sees exactly the
    committed rows.
    """
    # Sorted after the join, as the optimizer drops a sort before one. Tasks then hold
    # rows of few batches, and write few files.
    ordered = rows.crossJoin(F.broadcast(first_id)).orderBy("arrival")
    with_ids = ordered.withColumn(
        "id", F.col("base") + F.monotonically_increasing_id() + F.lit(1))
    out = with_ids.select(*[F.col(f.name).cast(f.dataType) for f in STAGING_SCHEMA.fields])
    out.write.mode("append").partitionBy("pull_batch_id").parquet(layout.staging_folder(rows.sparkSession))


def store_raw_landings(landings: DataFrame, path: str) -> None:
    """Store bodies in folders by pull date and query slug, one per country and page.

    Of several landings of a key the latest stays, whether it is new or stored
    before; on equal times the greater body. Only folders that get landings
    are written again, each as a whole when the write commits.
    """
    spark = landings.sparkSession
    if path_exists(spark, path):
        folders = landings.select(F.col("pull_date").alias("_date"), F.col("query_slug").alias("_slug")).distinct()
        stored = spark.read.schema(LANDING_SCHEMA).parquet(path)
        touched = stored.join(folders, F.col("pull_date").eqNullSafe(F.col("_date")) & F.col("query_slug").eqNullSafe(F.col("_slug")),
                              "left_semi")
        landings = landings.unionByName(touched)
    latest = (landings.groupBy("pull_date", "query_slug", "country_code", "page_number")
              .agg(F.max(F.struct("fetched_at", "body")).alias("w"))
              .select("country_code", "page_number", "w.*", "pull_date", "query_slug"))
    (latest.hint("rebalance", "pull_date", "query_slug").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pull_date", "query_slug").parquet(path))
