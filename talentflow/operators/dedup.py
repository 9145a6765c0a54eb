"""Deduplication: first occurrence in a batch, known ids, latest staged version.

Every "one row per key" choice here is an aggregation with ``min_by`` /
``max_by`` rather than a window: the aggregation is combined map-side, so a
key that holds a large share of all rows is reduced inside each task before
the shuffle instead of being sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.sources.landed import ARRIVAL_ORDER, RECORD_KEY


def first_valid_per_id(valid: DataFrame, payload: tuple[str, ...] = ("record",),
                       order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``source_id``: the first valid record in ``order``.

    By default that is arrival: fetched_at, file_name, country_code, page_number, position.
    ``occurrences`` counts the valid records with that id.
    """
    keep = [c for c in (*RECORD_KEY, *payload) if c != "source_id"]
    winner = F.min_by(F.struct(*keep), F.struct(*order))
    return (valid.groupBy("source_id")
            .agg(winner.alias("w"), F.count(F.lit(1)).alias("occurrences"))
            .select("source_id", "w.*", "occurrences"))


def drop_known_ids(candidates: DataFrame, staged: DataFrame, col: str = "source_id") -> DataFrame:
    """Rows of ``candidates`` whose id no staged row has (exact text match)."""
    known = staged.select(col).distinct()
    return candidates.join(known, col, "left_anti")


def latest_posting_version(raw: DataFrame) -> DataFrame:
    """One row per source_id: the row with the greatest (loaded_at, pull_batch_id)."""
    chosen = F.max_by(F.struct("id", "pull_batch_id", "loaded_at"), F.struct("loaded_at", "pull_batch_id"))
    return (raw.groupBy("source_id")
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("versions"))
            .select("source_id", "c.id", "c.pull_batch_id", "c.loaded_at", "versions"))


def repost_latency(raw: DataFrame) -> DataFrame:
    """Postings staged more than once: how many versions, the first and last
    load times, days between them, and whether the title changed."""
    seconds = F.unix_micros(F.max("loaded_at")) - F.unix_micros(F.min("loaded_at"))
    return (raw.groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"), (seconds / F.lit(86400e6)).alias("days_between"),
                 (F.count_distinct("title") > 1).alias("title_changed"))
            .filter(F.col("versions") >= 2))
