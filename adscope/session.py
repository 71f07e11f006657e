"""Session construction and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every session of the library relies on: UTC wall clock so that
# dates taken from timestamps do not move, and adaptive execution so that
# shuffle partition counts and skewed joins are re-planned at run time.
# Shuffles start wide and are coalesced to partitions of about 128 MB; a
# partition five times the median and over 256 MB is split in skewed joins.
# Scans cut files into 256 MB splits.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "adscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from
    the session.  Only a local-mode session without the setting gets a fresh
    temporary folder of its own, which is then registered on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="adscope-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The shared folder where a job keeps its tables for one data folder, from run to run."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/adscope-tables/{job}/{tag}"
