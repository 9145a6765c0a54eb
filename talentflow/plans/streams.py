"""Streaming jobs over a warehouse folder's landed pages.

The landed-pages table is read as a file stream; the staging table stored
beside it is the staging that existed before the stream started. Work goes
to a new folder under the session's shared folder, checkpoint included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from talentflow.plans.ingest import INGESTED_COLUMNS
from talentflow.session import scratch_path, shared_dir
from talentflow.sources.layout import layout_over
from talentflow.sources.warehouse import is_file, read_or_empty, read_table, table_path
from talentflow.streaming import landed_stream as S


def _stream(spark: SparkSession, root: str) -> DataFrame:
    """The landed-pages table as a stream: its part files when it is a folder,
    the single file otherwise."""
    schema = read_table(spark, root, "landed_pages").schema
    path = table_path(root, "landed_pages")
    if is_file(spark, path):
        return S.landed_stream(spark, os.path.dirname(path), schema, file_glob=os.path.basename(path))
    return S.landed_stream(spark, path, schema)


def streaming_ingest(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    work = scratch_path(spark, "stream-ingest")
    layout = layout_over(spark, root, work)
    S.run_ingest_stream(spark, _stream(spark, root), layout, os.path.join(work, "checkpoint"))
    schema = StructType([f for f in layout.staging(spark).schema if f.name in INGESTED_COLUMNS])
    return read_or_empty(spark, layout.staging_folder(spark), schema).select(*INGESTED_COLUMNS)


def streaming_skill_mentions(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    work = scratch_path(spark, "stream-skills")
    layout = layout_over(spark, root, work)
    S.run_ingest_stream(spark, _stream(spark, root), layout, os.path.join(work, "checkpoint"), count_skills=True)
    return S.streamed_skill_counts(spark, layout)


def streaming_validation_counts(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    work = scratch_path(spark, "stream-validation")
    S.run_validation_stream(spark, _stream(spark, root), work, os.path.join(work, "checkpoint"))
    return S.validation_totals(spark, work)
