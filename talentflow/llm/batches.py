"""Batches of texts that Python workers get at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20


def limit_batch_bytes() -> None:
    """Let Arrow batches of the active session hold few megabytes.

    By default a batch holds thousands of rows, which takes much memory where
    the rows are long texts.
    """
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
