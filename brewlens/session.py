"""Session construction and the shared working folder for lineage cuts and state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
# Spark 4.1 takes the partitions of tables dealt by the same key for those of their union, also
# after adaptive execution merged them differently. Groups of such a union then fall apart.
UNION_PARTITIONS = "spark.sql.unionOutputPartitioning"


def build_session(master: str = "local[*]", app_name: str = "brewlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the engine's base settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf[UNION_PARTITIONS] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def deal_unions_anew(spark: SparkSession) -> None:
    """Have Spark shuffle the rows of a union before grouping or joining them, in any session."""
    spark.conf.set(UNION_PARTITIONS, "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    Jobs that cut lineage, keep stream progress or stage table versions write
    below it, so it must be on storage every executor can reach. Only a session
    on a local master, whose executors share the driver's disk, may fall back to
    a fresh folder in the machine's temporary directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="brewlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "sparkContext.setCheckpointDir() before running this job")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context checkpoints into the configured shared folder."""
    path = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder below the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def session_time_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.active()
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def run_folder(base: str, name: str) -> str:
    """A folder for one run's output below ``base``; a rerun never touches the
    output of an earlier, possibly interrupted, run."""
    return os.path.join(base.rstrip("/"), f"{name}-run-{uuid.uuid4().hex[:12]}")
