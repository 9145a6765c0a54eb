"""Warehouse tables stored as Parquet under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Tables of the staging and monitoring layers, and the taxonomy extension.
STAGING_TABLES = ("landed_pages", "raw_postings", "pipeline_runs", "data_quality_checks", "custom_skills")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet rows under ``path``; none where nothing has been written yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(root, name))


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table, or None when it is missing or unreadable."""
    try:
        df = read_table(spark, root, name)
        df.schema  # resolve now, so a broken table is reported here
        return df
    except AnalysisException:
        return None


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite",
                partition_by: tuple[str, ...] = ()) -> str:
    path = table_path(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
