"""Landed-page queries: scan, validation, cleaning, tagging and dedup views.

All of them read ``landed_pages`` (and, for known ids, ``raw_postings``) from
a warehouse folder and return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import dedup, enrich, validate as VAL
from talentflow.sources import landed as L
from talentflow.sources.warehouse import read_table


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def records(spark: SparkSession, root: str) -> DataFrame:
    return L.scan_landed_records(pages(spark, root))


def validated(spark: SparkSession, root: str) -> DataFrame:
    return VAL.validate_records(records(spark, root))


def valid_records(spark: SparkSession, root: str) -> DataFrame:
    return validated(spark, root).filter("is_valid")


def scan_landed_records(spark, root):
    return records(spark, root)


def unreadable_landings(spark, root):
    return L.unreadable_landings(pages(spark, root))


def validate_records(spark, root):
    return VAL.validation_result(records(spark, root))


def quarantine_rows(spark, root):
    """Every invalid record with its reasons (the rows the quarantine sink writes)."""
    return VAL.quarantine_rows(validated(spark, root))


def validation_report(spark, root):
    return VAL.validation_report(validated(spark, root))


def failure_reason_counts(spark, root):
    return VAL.failure_reason_counts(validated(spark, root))


def validation_by_file(spark, root):
    p = pages(spark, root)
    return VAL.validation_by_file(p, VAL.validate_records(L.scan_landed_records(p)))


def clean_html_text(spark, root):
    return enrich.clean_html_text(records(spark, root))


def tag_skills(spark, root):
    return enrich.tag_skills(records(spark, root))


def parse_location(spark, root):
    return enrich.parse_location(records(spark, root))


def normalize_posted_time(spark, root):
    return enrich.normalize_posted_time(valid_records(spark, root))


def normalize_records(spark, root):
    return enrich.normalize_records(valid_records(spark, root))


def dedup_within_batch(spark, root):
    return (dedup.first_valid_per_id(valid_records(spark, root).select(*L.RECORD_KEY, "source_id"), payload=())
            .select("source_id", "file_name", "country_code", "page_number", "fetched_at", "position",
                    "occurrences"))


def drop_known_postings(spark, root):
    ids = valid_records(spark, root).select("source_id").distinct()
    return dedup.drop_known_ids(ids, read_table(spark, root, "raw_postings"))


def new_postings(valid: DataFrame, staged: DataFrame | None) -> DataFrame:
    """First valid record of each id not yet staged: dedup by aggregation
    first (skew-safe), then one anti-join of unique ids against staging."""
    firsts = dedup.first_valid_per_id(valid.select(*L.RECORD_KEY, "source_id", "record"))
    return firsts if staged is None else dedup.drop_known_ids(firsts, staged)


def run_counters(validated_df: DataFrame, loaded: DataFrame) -> DataFrame:
    """Run counters: fetched = passed + failed, passed = duped + loaded."""
    counts = validated_df.agg(F.count(F.lit(1)).alias("records_fetched"),
                              F.count_if(F.col("is_valid")).alias("records_passed"))
    n_loaded = loaded.agg(F.count(F.lit(1)).alias("records_loaded"))
    return counts.crossJoin(n_loaded).select(
        "records_fetched", "records_passed",
        (F.col("records_fetched") - F.col("records_passed")).alias("records_failed"),
        (F.col("records_passed") - F.col("records_loaded")).alias("records_duped"),
        "records_loaded")


def run_accounting(spark, root):
    v = validated(spark, root)
    loaded = new_postings(v.filter("is_valid"), read_table(spark, root, "raw_postings"))
    return run_counters(v, loaded)


def quarantine_bad_records(spark, root):
    """Write every invalid landed record to a quarantine folder (one folder per
    landed file, none for files without rejects) under the shared folder, and
    return the quarantined rows."""
    from talentflow.session import scratch_path
    from talentflow.sources.layout import Layout
    from talentflow.sources.sinks import write_quarantine
    rejects = quarantine_rows(spark, root)
    layout = Layout(root=scratch_path(spark, "quarantine"))
    write_quarantine(rejects, layout, "all")
    return rejects
