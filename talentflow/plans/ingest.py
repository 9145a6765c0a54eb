"""Incremental ingest: landed pages to staging, with quarantine and a run ledger.

One batch job: scan and validate every landed record, write the rejects to
quarantine, keep the first valid record of each id, skip ids staged before,
clean and tag the survivors and append them under one new batch id. The run
is recorded as RUNNING before any work and as SUCCESS (with its counters) or
FAILED afterwards.

Re-running over the same pages loads nothing: every id it would load is then
staged. A run that stopped part-way loads nothing twice either: the staging
append is a single committed write, and a later run's anti-join skips every
id that write made visible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import enrich, validate as VAL
from talentflow.plans.landing import new_postings
from talentflow.session import scratch_path
from talentflow.sources import landed as L, sinks
from talentflow.sources.layout import Layout, layout_over
from talentflow.sources.warehouse import read_table
from talentflow.taxonomy import Taxonomy

# Columns of an ingested posting as returned to the caller.
INGESTED_COLUMNS = ("source_id", "title", "company", "location_raw", "city", "state", "country",
                    "posted_date", "date_id", "salary_min", "salary_max", "description", "extracted_skills")


@dataclass
class IngestResult:
    run_id: str
    counters: dict
    rows: DataFrame


def _counters(validated: DataFrame, loaded: int) -> dict:
    row = validated.agg(F.count(F.lit(1)).alias("fetched"), F.count_if(F.col("is_valid")).alias("passed")).first()
    fetched, passed = int(row["fetched"]), int(row["passed"])
    return {"records_fetched": fetched, "records_passed": passed, "records_failed": fetched - passed,
            "records_duped": passed - loaded, "records_loaded": loaded}


def ingest_pages(spark: SparkSession, layout: Layout, pages: DataFrame, taxonomy: Taxonomy | None = None,
                 query_term: str | None = None, country_code: str | None = None, page_number: int | None = None,
                 run_id: str | None = None) -> IngestResult:
    """Load the new valid postings of ``pages`` into ``layout``'s staging."""
    run_id = run_id or str(uuid.uuid4())
    run = sinks.open_run(spark, layout, run_id, query_term, country_code, page_number)
    validated = rows = None
    try:
        validated = VAL.validate_records(L.scan_landed_records(pages)).persist(StorageLevel.MEMORY_AND_DISK)
        sinks.write_quarantine(VAL.quarantine_rows(validated), layout, run_id)
        staged = layout.staging(spark)
        fresh = new_postings(validated.filter("is_valid"), staged.select("source_id"))
        # Kept for the append: ordering ids by arrival samples the rows before
        # sorting them, and both would otherwise re-run cleaning and tagging.
        # A lost block is recomputed against the staging files listed above,
        # which never include this batch.
        rows = (enrich.normalize_records(fresh, taxonomy, keep=("fetched_at", "file_name", "country_code",
                                                                 "page_number", "position"))
                .withColumn("arrival", F.struct(*L.ARRIVAL_ORDER))
                .persist(StorageLevel.MEMORY_AND_DISK))
        base = staged.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base"))
        loaded_at = dt.datetime.now(dt.timezone.utc)
        sinks.append_staging_batch(rows, layout, run_id, loaded_at, base)
        written = layout.batch(spark, run_id)
        counters = _counters(validated, written.count())
        sinks.close_run(spark, layout, run, sinks.SUCCESS, counters)
        return IngestResult(run_id, counters, written)
    except Exception as exc:
        sinks.close_run(spark, layout, run, sinks.FAILED, error_message=f"{type(exc).__name__}: {exc}")
        raise
    finally:
        for frame in (validated, rows):
            if frame is not None:
                frame.unpersist()


def ingest_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed page of ``root`` over the staging stored there.

    The new batch, its quarantine and its ledger events are written to a new
    warehouse folder under the session's shared folder; returns the rows
    appended by this run.
    """
    layout = layout_over(spark, root, scratch_path(spark, "ingest"))
    result = ingest_pages(spark, layout, read_table(spark, root, "landed_pages"))
    return result.rows.select(*INGESTED_COLUMNS)


def replay_pages(spark: SparkSession, layout: Layout, pages: DataFrame, taxonomy: Taxonomy | None = None) -> IngestResult:
    """Replace ``layout``'s staging by what ``pages`` give when loaded from nothing.

    Rejects go to quarantine and the run to the ledger as in any ingest. The
    old staging stays in use until all rows are written, and its files stay.
    """
    run_id = str(uuid.uuid4())
    result = ingest_pages(spark, replace(layout, replay=run_id), pages, taxonomy, run_id=run_id)
    layout.switch_staging(spark, run_id)
    return result


def replay_landings(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the staging of ``root`` from every landed page, in a new
    warehouse folder under the shared folder; returns the staging rows."""
    layout = layout_over(spark, root, scratch_path(spark, "replay"))
    replay_pages(spark, layout, read_table(spark, root, "landed_pages"))
    return layout.staging(spark).select(*INGESTED_COLUMNS)
