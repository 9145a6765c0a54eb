"""Session construction and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every talentflow job expects: UTC wall clock, AQE for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion
# behind its size check), ANSI semantics. Landed JSON and posting text cost
# much CPU per byte (parsing, regexes), so coalesced partitions may be as
# small as 256 KiB; on large inputs partitions are far bigger anyway.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "talentflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with talentflow's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session may
    run without it; then a fresh folder is made once and recorded in the
    session, so that later calls agree.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        value = tempfile.mkdtemp(prefix="talentflow-")
        spark.conf.set("spark.checkpoint.dir", value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd-checkpoints"))
    return value


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder, for one job run."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")
