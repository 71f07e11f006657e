"""Keeping the ad archive current as pulls arrive as a stream.

Each micro-batch appends its rows, reduced to the latest row per ad id, to a
log of committed epoch folders; the archive is the latest row per id over the
whole log.  Writing an epoch costs as much as the epoch, not the archive, and
the log can grow for a long time before a compaction is worth it.

* Late rows (an older pull of an id) are stored but never win on read.
* A replayed epoch after a restart is skipped once committed; a half-written
  attempt has no commit marker and is never read; a second committed copy of
  an epoch only repeats rows, which keep-latest collapses.

The final archive equals the batch merge of all pulls, whatever the order
and split of arrival.  :func:`compact_archive` writes the resolved archive as
a snapshot; reads then start from the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.operators.dedupe import latest_per_key
from adscope.sources.tables import LIBRARY_ADS
from adscope.sources.versioned import VERSION_PREFIX, epoch_committed, list_versions, write_epoch_version
from adscope.streaming.common import run_available_now, table_stream, work_folder

STREAM_ARCHIVE_COLUMNS = ["id", "pulled_at", "page_id", "page_name", "ad_creative_body", "spend", "impressions"]
SNAPSHOTS = "_snapshots"


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select(*STREAM_ARCHIVE_COLUMNS), ["id"], ["pulled_at"])


def log_sink(log_root: str):
    """A ``foreachBatch`` function appending each epoch's latest rows per id to the log."""
    def sink(batch: DataFrame, epoch: int) -> None:
        if epoch_committed(batch.sparkSession, log_root, epoch):
            return
        write_epoch_version(_latest(batch), log_root, epoch)
    return sink


def _epoch(version: str) -> int:
    return int(version[len(VERSION_PREFIX):].split("-", 1)[0])


def read_archive(spark: SparkSession, log_root: str, schema) -> DataFrame:
    """The archive: latest row per id over the newest compaction and every later epoch of the log."""
    root = log_root.rstrip("/")
    snapshots = list_versions(spark, f"{root}/{SNAPSHOTS}")
    covered = _epoch(snapshots[-1]) if snapshots else -1
    paths = [f"{root}/{SNAPSHOTS}/{snapshots[-1]}"] if snapshots else []
    paths += [f"{root}/{v}" for v in list_versions(spark, root) if _epoch(v) > covered]
    if not paths:
        return spark.createDataFrame([], schema)
    return _latest(spark.read.parquet(*paths).select(*STREAM_ARCHIVE_COLUMNS))


def compact_archive(spark: SparkSession, log_root: str, schema) -> str | None:
    """Write the resolved archive as a snapshot covering every committed epoch so far.

    Later reads start from the snapshot and add only newer epochs, so the
    work of a read stops growing with the age of the log.  Epoch folders are
    left in place; a stopped compaction leaves no committed snapshot and
    changes nothing.  Returns the snapshot path, or None for an empty log.
    """
    root = log_root.rstrip("/")
    epochs = list_versions(spark, root)
    if not epochs:
        return None
    last = max(_epoch(v) for v in epochs)
    resolved = read_archive(spark, root, schema)
    return write_epoch_version(resolved, f"{root}/{SNAPSHOTS}", last)


def run_archive_upsert(pulls: DataFrame, folder: str) -> str:
    """Upsert a stream of pulls into the archive log under ``folder``; returns the log path."""
    log_root = f"{folder}/archive_log"
    rows = pulls.withColumn("pulled_at", F.col("pulled_at").cast("timestamp")).select(*STREAM_ARCHIVE_COLUMNS)
    run_available_now(rows, log_sink(log_root), f"{folder}/checkpoint", "append")
    return log_root


def stream_archive_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The archive after streaming every pull of the library table through the upsert."""
    pulls = table_stream(spark, root, LIBRARY_ADS)
    folder = work_folder(spark, "archive_upsert", root)
    log_root = run_archive_upsert(pulls, folder)
    schema = pulls.select(*STREAM_ARCHIVE_COLUMNS).withColumn("pulled_at", F.col("pulled_at").cast("timestamp")).schema
    return read_archive(spark, log_root, schema)
