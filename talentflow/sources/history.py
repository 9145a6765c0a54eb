"""The stored history of postings: every version of their content that landed pages showed.

A sighting is one valid landed record: when and where it was seen, and a hash
of its content. Contents are stored once each. Versions are runs of equal
content in the order of sightings, so ordering moves narrow rows only. All
three tables are split into buckets of postings. New pages add sightings and
contents, and only the buckets that they touch are derived anew, so pages may
come in any order and more than once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentflow.operators import enrich, validate as VAL
from talentflow.session import scratch_path
from talentflow.sources import landed as L
from talentflow.sources.warehouse import path_exists
from talentflow.taxonomy import Taxonomy

CONTENT = ("title", "company", "location_raw", "city", "state", "country", "posted_date", "salary_min", "salary_max", "description",
           "extracted_skills")
VERSION_COLUMNS = ("source_id", "version", *CONTENT, "valid_from", "last_seen", "valid_to")
SEEN = ("fetched_at", "file_name", "country_code", "page_number", "position")


def sighted_contents(pages: DataFrame, buckets: int, taxonomy: Taxonomy | None = None) -> DataFrame:
    """Each valid landed record with its place, content and the content's hash."""
    valid = VAL.validate_records(L.scan_landed_records(pages)).filter("is_valid")
    rows = enrich.normalize_records(valid, taxonomy, keep=SEEN)
    # JSON leaves out null fields and quotes text, so equal hashes mean equal content.
    return rows.select("source_id", *SEEN, F.sha2(F.to_json(F.struct(*CONTENT)), 256).alias("content"), *CONTENT,
                       F.pmod(F.xxhash64("source_id"), F.lit(buckets)).cast("int").alias("bucket"))


def runs_of_equal_content(sightings: DataFrame) -> DataFrame:
    """(bucket, source_id, version, content, valid_from, last_seen, valid_to) from sightings.

    Equal neighbours are first joined within each day, then over days, so a
    posting seen very often is not ordered in one task.
    """
    def merged(rows: DataFrame, *group: str) -> DataFrame:
        """Rows that begin a run, with when the run was last seen."""
        order = Window.partitionBy("source_id", *group).orderBy("first")
        marked = rows.withColumn("_new", ~F.col("content").eqNullSafe(F.lag("content").over(order)))
        starts = marked.withColumn("_run", F.sum(F.col("_new").cast("int")).over(order))
        return (starts.groupBy("bucket", "source_id", *group, "_run")
                .agg(F.min("first").alias("first"), F.max("last_seen").alias("last_seen"), F.first("content").alias("content")).drop("_run"))

    seen = sightings.select("bucket", "source_id", "content", F.struct(*SEEN, "content").alias("first"), F.col("fetched_at").alias("last_seen"),
                            F.to_date("fetched_at").alias("day"))
    order = Window.partitionBy("source_id").orderBy("first")
    return (merged(merged(seen, "day").drop("day"))
            .select("bucket", "source_id", F.row_number().over(order).alias("version"), "content", F.col("first.fetched_at").alias("valid_from"),
                    "last_seen", F.lead("first.fetched_at").over(order).alias("valid_to")))


@dataclass(frozen=True)
class PostingHistory:
    """The history stored under ``root``. The number of buckets stays as it began."""

    root: str
    buckets: int = 16

    def _path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def extend(self, pages: DataFrame, taxonomy: Taxonomy | None = None) -> None:
        """Take in landed pages. After a stop, taking in the same pages again completes the work."""
        spark = pages.sparkSession
        path = scratch_path(spark, "sightings")
        sighted_contents(pages, self.buckets, taxonomy).write.parquet(path)
        new = spark.read.parquet(path)
        contents = new.select("source_id", "content", *CONTENT, "bucket").dropDuplicates(["source_id", "content"])
        for table, rows in (("sightings", new.select("source_id", *SEEN, "content", "bucket")), ("contents", contents)):
            rows.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(self._path(table))
        touched = [r[0] for r in new.select("bucket").distinct().collect()]  # ``buckets`` at most
        if touched:
            (self._derived(spark, touched).hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(self._path("versions")))

    def _derived(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        own = F.col("bucket").isin(buckets)
        contents = (spark.read.parquet(self._path("contents")).filter(own).dropDuplicates(["source_id", "content"]).drop("bucket"))
        runs = runs_of_equal_content(spark.read.parquet(self._path("sightings")).filter(own))
        return runs.join(contents, ["source_id", "content"]).select(*VERSION_COLUMNS, "bucket")

    def versions(self, spark: SparkSession) -> DataFrame:
        """One row per version of each posting; the latest has no ``valid_to``."""
        path = self._path("versions")
        if not path_exists(spark, path):
            return spark.createDataFrame([], "source_id string, version int, title string, company string, location_raw string, city string, "
                                         "state string, country string, posted_date timestamp, salary_min decimal(12,2), salary_max decimal(12,2), "
                                         "description string, extracted_skills array<string>, valid_from timestamp, last_seen timestamp, valid_to timestamp")
        return spark.read.parquet(path).select(*VERSION_COLUMNS)
