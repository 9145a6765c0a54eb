"""Structured Streaming over arriving landed pages.

Each micro-batch runs the batch operators through ``foreachBatch``. Outputs
are keyed by the stream's epoch and written with dynamic partition overwrite,
so replaying an epoch after a failure rewrites exactly its own output; the
streaming checkpoint records which input has been consumed. Cross-batch
state (staged ids, rows already seen) lives in ordinary tables, so ids are
remembered without any time limit and no watermark drops late rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.operators import validate as VAL
from talentflow.plans.ingest import ingest_pages
from talentflow.sources import landed as L
from talentflow.sources.layout import Layout
from talentflow.sources.warehouse import read_or_empty

#: Timestamps in row hashes, to the microsecond.
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def landed_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages arriving as Parquet files in ``folder`` (only files whose
    name matches ``file_glob``, when given).

    All waiting files form one micro-batch, in which pages are taken in order
    of ``fetched_at``. A limit bounds a batch, but then file times decide.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def run_ingest_stream(spark: SparkSession, stream: DataFrame, layout: Layout, checkpoint: str,
                      count_skills: bool = False) -> None:
    """Ingest every micro-batch as one run; optionally keep per-epoch counts of
    the new postings per skill. Runs until the available input is consumed."""
    skills_path = os.path.join(layout.root, "stream_skill_counts")
    # A checkpoint folder belongs to one stream, so its path names the stream after a restart too.
    stream_id = hashlib.sha256(os.path.abspath(checkpoint).encode()).hexdigest()[:16]

    def each(batch: DataFrame, epoch: int) -> None:
        run_id = f"stream-{stream_id}-{epoch}"
        result = ingest_pages(spark, layout, batch, run_id=run_id)
        if count_skills:
            counts = (result.rows.select(F.explode(F.array_distinct("extracted_skills")).alias("skill"))
                      .groupBy("skill").agg(F.count(F.lit(1)).alias("postings")))
            _write_epoch(counts, skills_path, epoch)

    (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def streamed_skill_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    path = os.path.join(layout.root, "stream_skill_counts")
    return (read_or_empty(spark, path, "skill string, postings bigint, epoch int").groupBy("skill")
            .agg(F.sum("postings").cast("bigint").alias("postings")))


def run_validation_stream(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str) -> None:
    """Per micro-batch: drop landed rows seen in earlier epochs, validate the
    rest, and write per-pull-date partial totals for the epoch."""
    seen_rows = os.path.join(state_root, "seen_rows")
    seen_files = os.path.join(state_root, "seen_unreadable")
    partials = os.path.join(state_root, "partials")

    def earlier(path: str, epoch: int, schema: str) -> DataFrame:
        return read_or_empty(spark, path, f"{schema}, epoch int").filter(F.col("epoch") < epoch).drop("epoch")

    def each(batch: DataFrame, epoch: int) -> None:
        cols = sorted(batch.columns)
        rows = (batch.withColumn("row_hash", F.sha2(F.to_json(F.struct(*cols), {"timestampFormat": EXACT_TIME}), 256))
                .dropDuplicates(["row_hash"]))
        rows = rows.join(earlier(seen_rows, epoch, "row_hash string"), "row_hash", "left_anti").checkpoint()
        _write_epoch(rows.select("row_hash"), seen_rows, epoch)
        records = VAL.validate_records(L.scan_landed_records(rows.drop("row_hash")))
        counts = (records.groupBy("pull_date")
                  .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_valid")).alias("passed")))
        bad = (L.parsed_pages(rows.drop("row_hash")).filter(F.col("doc").isNull())
               .select("pull_date", *L.FILE_KEY).distinct())
        known = earlier(seen_files, epoch, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bad.schema))
        bad = bad.join(known, ["pull_date", *L.FILE_KEY], "left_anti").checkpoint()
        _write_epoch(bad, seen_files, epoch)
        unreadable = bad.groupBy("pull_date").agg(F.count(F.lit(1)).alias("unreadable"))
        dates = rows.select("pull_date").distinct()
        part = (dates.join(counts, "pull_date", "left").join(unreadable, "pull_date", "left")
                .select("pull_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ("total", "passed", "unreadable")]))
        _write_epoch(part, partials, epoch)

    (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def validation_totals(spark: SparkSession, state_root: str) -> DataFrame:
    path = os.path.join(state_root, "partials")
    schema = "pull_date date, total bigint, passed bigint, unreadable bigint, epoch int"
    sums = (read_or_empty(spark, path, schema).groupBy("pull_date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("total", "passed", "unreadable")]))
    return sums.select("pull_date", "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
                       "unreadable")
