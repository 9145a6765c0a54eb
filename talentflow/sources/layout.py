"""Where a warehouse keeps its tables, and how staging and the ledger are read.

Staging and the run ledger are append-only. Staging is an optional read-only
base table plus batches appended under ``staging_batches/pull_batch_id=<run>``;
the ledger is an optional base table of current run rows plus run events, and
a run's current row is its latest event. A replay builds staging anew in a
folder of its own; one committed row in ``staging_switches`` then makes that
folder the staging table, so a stop before it leaves the old table in use.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentflow.sources.warehouse import path_exists as _exists, table_path

STAGING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("pull_batch_id", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location_raw", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("posted_date", T.TimestampType()),
    T.StructField("date_id", T.DateType()),
    T.StructField("salary_min", T.DecimalType(12, 2)),
    T.StructField("salary_max", T.DecimalType(12, 2)),
    T.StructField("description", T.StringType()),
    T.StructField("extracted_skills", T.ArrayType(T.StringType())),
    T.StructField("loaded_at", T.TimestampType()),
])

RUN_COLUMNS = ("run_id", "started_at", "completed_at", "query_term", "country_code", "page_number",
               "records_fetched", "records_passed", "records_failed", "records_duped", "records_loaded",
               "status", "error_message")
RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("query_term", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("page_number", T.IntegerType()),
    *[T.StructField(c, T.IntegerType()) for c in RUN_COLUMNS[6:11]],
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])
RUN_EVENT_SCHEMA = T.StructType(RUN_SCHEMA.fields + [T.StructField("event_order", T.IntegerType()),
                                                     T.StructField("event_at", T.TimestampType())])

SWITCH_SCHEMA = "replay string, switched_at timestamp"


@dataclass(frozen=True)
class Layout:
    """Folders of one warehouse.

    ``root`` is writable. ``staging_base`` / ``runs_base`` optionally name
    read-only tables holding staging rows and run rows loaded before.
    ``replay`` names the replay whose staging is meant, ahead of the switch.
    """

    root: str
    staging_base: str | None = None
    runs_base: str | None = None
    replay: str | None = None

    @property
    def staging_batches(self) -> str:
        return os.path.join(self.root, "staging_batches")

    @property
    def staging_switches(self) -> str:
        return os.path.join(self.root, "staging_switches")

    def staging_folder(self, spark: SparkSession) -> str:
        """The folder to which staging batches belong now."""
        replay = self.replay
        if replay is None and _exists(spark, self.staging_switches):
            switches = spark.read.schema(SWITCH_SCHEMA).parquet(self.staging_switches)
            replay = switches.agg(F.max_by("replay", "switched_at")).first()[0]
        return os.path.join(self.root, "staging_replays", replay) if replay else self.staging_batches

    def switch_staging(self, spark: SparkSession, replay: str) -> None:
        """Make the rows of a finished replay the staging table."""
        (spark.range(1).select(F.lit(replay).alias("replay"), F.current_timestamp().alias("switched_at"))
         .coalesce(1).write.mode("append").parquet(self.staging_switches))

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def run_events(self) -> str:
        return os.path.join(self.root, "pipeline_run_events")

    @property
    def check_log(self) -> str:
        return os.path.join(self.root, "data_quality_checks")

    @property
    def alerts(self) -> str:
        return os.path.join(self.root, "pipeline_run_alerts")

    @property
    def marts(self) -> str:
        return os.path.join(self.root, "marts")

    @property
    def raw_landing(self) -> str:
        return os.path.join(self.root, "raw_landing")

    def staging(self, spark: SparkSession) -> DataFrame:
        """Base staging rows and every appended batch, as one table.

        After a replay its rows and later batches only."""
        parts, folder = [], self.staging_folder(spark)
        if self.staging_base and folder == self.staging_batches:
            parts.append(spark.read.parquet(self.staging_base).select(*STAGING_SCHEMA.fieldNames()))
        if _exists(spark, folder):
            batches = spark.read.schema(STAGING_SCHEMA).parquet(folder)
            parts.append(batches.select(*STAGING_SCHEMA.fieldNames()))
        if not parts:
            return spark.createDataFrame([], STAGING_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def batch(self, spark: SparkSession, batch_id: str) -> DataFrame:
        return (spark.read.schema(STAGING_SCHEMA).parquet(self.staging_folder(spark))
                .filter(F.col("pull_batch_id") == F.lit(batch_id)))

    def runs(self, spark: SparkSession) -> DataFrame:
        """Current row of every run: its latest event, or its base row."""
        parts = []
        if self.runs_base:
            base = spark.read.parquet(self.runs_base).select(
                *[F.col(f.name).cast(f.dataType) for f in RUN_SCHEMA.fields])
            parts.append(base.withColumn("event_order", F.lit(-1)).withColumn("event_at", F.col("started_at")))
        if _exists(spark, self.run_events):
            parts.append(spark.read.schema(RUN_EVENT_SCHEMA).parquet(self.run_events))
        if not parts:
            return spark.createDataFrame([], RUN_SCHEMA)
        events = parts[0]
        for p in parts[1:]:
            events = events.unionByName(p)
        latest = F.max_by(F.struct(*RUN_COLUMNS[1:]), F.struct("event_order", "event_at"))
        return events.groupBy("run_id").agg(latest.alias("r")).select("run_id", "r.*")

    def exists(self, spark: SparkSession, path: str) -> bool:
        return _exists(spark, path)


def layout_over(spark: SparkSession, data_root: str, work_root: str) -> Layout:
    """A writable warehouse under ``work_root`` whose earlier staging rows and
    runs are the tables stored in ``data_root``."""
    staging = table_path(data_root, "raw_postings")
    runs = table_path(data_root, "pipeline_runs")
    return Layout(root=work_root,
                  staging_base=staging if _exists(spark, staging) else None,
                  runs_base=runs if _exists(spark, runs) else None)
