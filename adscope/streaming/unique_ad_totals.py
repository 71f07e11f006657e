"""Unique-ad totals of every advertiser, kept current while pulls arrive as a stream.

An ad's newer pull takes the place of its older one in every figure, so its old
values are taken back before the new ones count. Each micro-batch adds to three tables:

* a log of changes: the new row of every ad that changed, and its old row once more
  with the sign -1, so that the signs of equal values add up to how many ads hold them;
* the medians of the unique ads that these rows belong to, computed again from the log;
* the totals of all advertisers, added up from the latest medians.

A step counts once its files are committed. A restart repeats the last micro-batch and
does only the steps that are missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.operators.dedupe import latest_per_key
from adscope.operators.library import MEASURES, ad_archive, measured, weighted_totals
from adscope.plans.library_marts import RANGE_COLUMNS
from adscope.plans.pull_history import STATE
from adscope.sources.tables import LIBRARY_ADS
from adscope.sources.versioned import epoch_committed, list_versions, write_epoch_version
from adscope.streaming.common import read_state, run_available_now, table_stream, work_folder

TOTALS = "advertiser_name string, n bigint, " + ", ".join(f"{c} double" for c in RANGE_COLUMNS)


def _all_epochs(spark: SparkSession, root: str) -> DataFrame | None:
    paths = [f"{root}/{v}" for v in list_versions(spark, root)]
    return spark.read.parquet(*paths).drop("refreshed_at") if paths else None


def changes(pulls: DataFrame, log: DataFrame | None, epoch: int) -> DataFrame:
    """New rows of the ads that newer pulls change, with the sign 1, and the rows that they replace, with -1."""
    fresh = ad_archive(pulls).select("id", "pulled_at", *STATE)
    sign = F.lit(1).alias("sign"), F.lit(epoch).cast("long").alias("epoch")
    if log is None:
        return fresh.select("*", *sign)
    # Only the ads of this micro-batch are looked up.
    held = latest_per_key(log.where("sign = 1").select(*fresh.columns).join(fresh.select("id"), "id", "left_semi"), ["id"], ["pulled_at"])
    both = fresh.select("id", F.struct(*fresh.columns).alias("new")).join(held.select("id", F.struct(*fresh.columns).alias("old")), "id", "left")
    newer = both.where("old is null or new.pulled_at > old.pulled_at")
    steps = F.array(F.struct("new", F.lit(1).alias("sign")), F.struct(F.col("old").alias("new"), F.lit(-1).alias("sign")))
    return newer.select(F.explode(steps).alias("step")).where("step.new is not null").select("step.new.*", F.col("step.sign").alias("sign"), sign[1])


def changed_medians(log: DataFrame, epoch: int) -> DataFrame:
    """Medians and numbers of ads of the unique ads that an epoch changed; those without ads left have none."""
    changed = log.where(F.col("epoch") == epoch).select("batch_id").distinct()
    values = (measured(log.join(changed, "batch_id", "left_semi")).groupBy("page_name", "batch_id", *MEASURES)
              .agg(F.sum("sign").alias("ads")).where("ads > 0"))
    medians = values.groupBy("page_name", "batch_id").agg(F.sum("ads").alias("n_ids"), *[
        F.when(F.count(m) == F.count("*"), F.percentile(m, F.lit(0.5), F.col("ads"))).alias(m) for m in MEASURES])
    return changed.join(medians, "batch_id", "left").withColumn("epoch", F.lit(epoch).cast("long"))


def totals_sink(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings the three tables under ``folder`` up to date."""
    log, medians, totals = f"{folder}/changes", f"{folder}/medians", f"{folder}/totals"

    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if not epoch_committed(spark, log, epoch):
            write_epoch_version(changes(batch, _all_epochs(spark, log), epoch), log, epoch)
        if not epoch_committed(spark, medians, epoch):
            write_epoch_version(changed_medians(_all_epochs(spark, log), epoch), medians, epoch)
        if not epoch_committed(spark, totals, epoch):
            current = latest_per_key(_all_epochs(spark, medians), ["batch_id"], ["epoch"]).where("n_ids > 0")
            write_epoch_version(weighted_totals(current).select("advertiser_name", "n", *RANGE_COLUMNS), totals, epoch)
    return sink


def run_unique_ad_totals(pulls: DataFrame, folder: str) -> DataFrame:
    """Take what a stream of pulls holds now, and return the totals after it."""
    rows = pulls.withColumn("pulled_at", F.col("pulled_at").cast("timestamp"))
    run_available_now(rows, totals_sink(folder), f"{folder}/checkpoint", "append")
    return read_state(pulls.sparkSession, f"{folder}/totals", TOTALS)


def stream_unique_ad_totals(spark: SparkSession, root: str) -> DataFrame:
    """Unique-ad totals after streaming every pull of the library table."""
    return run_unique_ad_totals(table_stream(spark, root, LIBRARY_ADS), work_folder(spark, "unique_ad_totals", root))
