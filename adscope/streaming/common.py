"""Shared pieces of the streaming jobs: sources, work folders, merge sinks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StructType

from adscope.operators.completion import null_safe_join
from adscope.session import checkpoint_root
from adscope.sources.versioned import epoch_committed, read_latest, write_epoch_version


def read_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` whose names match ``pattern``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One input table of a data folder read as a stream of its files.

    A table stored as one file is matched by name inside the data folder; a
    table stored as a folder of part files is streamed as that folder, so
    new part files are picked up as they land.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return read_stream(spark, path, schema)
    return read_stream(spark, root.rstrip("/"), schema, pattern=f"{table}.parquet")


def work_folder(spark: SparkSession, job: str, source: str) -> str:
    """The shared folder of one job over one source: checkpoints and output tables.

    Running the job again over the same source resumes from its checkpoint.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/adscope-streams/{job}/{tag}"


def versioned_state_sink(table_root: str, merge: Callable[[DataFrame, DataFrame | None], DataFrame]):
    """A ``foreachBatch`` function that merges each micro-batch into a versioned table.

    An epoch that is already committed is skipped, so a restart that replays
    the last epoch neither loses nor doubles rows.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if epoch_committed(spark, table_root, epoch):
            return
        current = read_latest(spark, table_root)
        if current is not None:
            current = current.drop("refreshed_at")
        write_epoch_version(merge(batch, current), table_root, epoch)
    return sink


def replace_keys(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame | None], DataFrame]:
    """Merge rule for aggregate results: updated keys replace their old rows."""
    def merge(updated: DataFrame, current: DataFrame | None) -> DataFrame:
        if current is None:
            return updated
        kept = null_safe_join(current, updated.select(*keys), list(keys), "left_anti")
        return kept.unionByName(updated.select(*current.columns))
    return merge


def run_available_now(df: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop."""
    query = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_state(spark: SparkSession, table_root: str, schema: StructType | str) -> DataFrame:
    out = read_latest(spark, table_root, schema=schema)
    return out.drop("refreshed_at") if "refreshed_at" in out.columns else out


