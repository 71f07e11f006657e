"""Versioned Parquet tables: archives and result bundles.

A versioned table is a folder of versions ``<root>/v=<refresh time>/``.  A
version is written once, never in place, and counts only after Spark's
commit marker ``_SUCCESS`` exists, so a stopped run leaves no half version
behind for readers.  Each row carries the ``refreshed_at`` time of its
version.  A missing table reads as empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adscope.operators.completion import null_safe_join

VERSION_PREFIX = "v="
_STAMP = "%Y%m%dT%H%M%S%fZ"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[str]:
    """Committed version names under ``root``, oldest first.

    A version counts once its commit ``marker`` (a path inside the version
    folder) exists.
    """
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                names.append(name)
    return sorted(names)


def new_version_name(refreshed_at: dt.datetime | None = None) -> str:
    ts = refreshed_at or dt.datetime.now(dt.timezone.utc)
    return VERSION_PREFIX + ts.strftime(_STAMP)


def version_time(name: str) -> dt.datetime:
    return dt.datetime.strptime(name[len(VERSION_PREFIX):], _STAMP)


def write_version(df: DataFrame, root: str, refreshed_at: dt.datetime | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path."""
    refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    name = new_version_name(refreshed_at)
    path = f"{root.rstrip('/')}/{name}"
    out = df.withColumn("refreshed_at", F.lit(refreshed_at).cast("timestamp"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None, marker: str = "_SUCCESS", part: str = "") -> DataFrame | None:
    """The newest committed version, or ``None`` when there is none.

    With a ``schema`` a missing table reads as an empty table of that schema.
    ``part`` is the table to read where a version holds several.
    """
    versions = list_versions(spark, root, marker)
    if not versions:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root.rstrip('/')}/{versions[-1]}/{part}")


def epoch_committed(spark: SparkSession, root: str, epoch: int) -> bool:
    """True when a version for this streaming epoch has been committed."""
    prefix = f"{VERSION_PREFIX}{epoch:012d}-"
    return any(v.startswith(prefix) for v in list_versions(spark, root))


def write_epoch_version(df: DataFrame, root: str, epoch: int, partition_by: Sequence[str] = ()) -> str:
    """Write the table state after a streaming epoch as a new version.

    Each attempt writes under its own name, so a retried epoch never touches
    the files of an earlier attempt; readers see only committed versions.
    """
    import uuid

    name = f"{VERSION_PREFIX}{epoch:012d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}"
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    df.withColumn("refreshed_at", F.lit(now).cast("timestamp")).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def read_additions(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """All rows of a table that :func:`append_new` keeps at ``root``, or ``None`` when there is none."""
    root = root.rstrip("/")
    paths = [f"{root}/{v}" for v in list_versions(spark, root)]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(schema.names) if paths else None


def append_new(rows: DataFrame, root: str, keys: Sequence[str], partition_by: list[str] | None = None) -> DataFrame:
    """Add the rows whose keys the table at ``root`` doesn't hold yet; returns the whole table.

    Here every version is an addition, and the table is all of them. Rows with
    one key come in one go, so repeats within ``rows`` are kept. A run that was
    stopped before its commit leaves nothing behind, and the next adds the same rows.
    """
    spark, schema = rows.sparkSession, rows.schema
    known = read_additions(spark, root, schema)
    if known is not None:
        rows = null_safe_join(rows, known.select(*keys).distinct(), list(keys), "left_anti")
    write_version(rows, root, partition_by=partition_by)
    return read_additions(spark, root, schema)
