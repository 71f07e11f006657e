"""Ingesting spend report files as they land, each file exactly once.

Report CSV files arrive in a landing folder day by day.  A Structured
Streaming file source lists the folder, and its checkpoint remembers which
files were processed, so a run after a stop (or the next day's run) reads
only new files.  Typed rows go to a Parquet file sink partitioned by report
date, rows whose file name carries no date go to a quarantine sink; both
sinks commit through their own logs, so a retried micro-batch is never
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adscope.functions.rules import collect_rules
from adscope.plans.landed_reports import describe_report_files, typed_rows
from adscope.plans.spend_marts import build_spend_report_rows
from adscope.sources.tables import PARTY_RULES, read_table
from adscope.sources.versioned import epoch_committed, list_versions, write_epoch_version
from adscope.streaming.common import run_available_now, table_stream, work_folder

# Columns of an advertiser spend report, in file order.
REPORT_CSV_SCHEMA = StructType([StructField(c, StringType()) for c in (
    "page_id", "page_name", "disclaimer", "amount_spent_eur", "number_of_ads_in_library")])


def report_file_stream(spark: SparkSession, landing: str, pattern: str = "*advertisers*.csv",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the report files in ``landing``, as a stream, with the file name."""
    reader = (spark.readStream.schema(REPORT_CSV_SCHEMA).option("header", "true").option("escape", '"')
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.csv(landing)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), *REPORT_CSV_SCHEMA.fieldNames())


def run_report_file_ingest(spark: SparkSession, landing: str, out: str, quarantine: str, checkpoint: str,
                           rules: list[tuple[str, str]], pattern: str = "*advertisers*.csv") -> None:
    """Type every new report file in ``landing`` into ``out``; undated rows go to ``quarantine``."""
    typed = build_spend_report_rows(report_file_stream(spark, landing, pattern), rules)
    dated = (typed.where(F.col("report_date").isNotNull()).writeStream.format("parquet")
             .partitionBy("report_date").option("checkpointLocation", f"{checkpoint}/rows")
             .trigger(availableNow=True).start(out))
    undated = (typed.where(F.col("report_date").isNull()).withColumn("reason", F.lit("no date in file name"))
               .writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
               .trigger(availableNow=True).start(quarantine))
    dated.awaitTermination()
    undated.awaitTermination()


#: What the sums of a day are kept as.
BOUNDS = ("daily_min", "daily_max", "region_min", "region_max")


def reported_by_day(rows: DataFrame) -> DataFrame:
    """Per report date and party the least and most that its daily and regional rows can stand for, added up exactly.

    A censored amount is 0.01 to 100, a missing one 0. Bounds of a kind without rows are null.
    """
    def total(kind: str, censored: float):
        amount = F.when(F.col("censored"), F.lit(censored)).otherwise(F.coalesce("amount_eur", F.lit(0.0)))
        return F.sum(F.when(F.col("kind") == kind, amount.cast("decimal(28,6)"))).alias(f"{kind}_{'min' if censored < 1 else 'max'}")

    return (rows.where("kind in ('daily', 'region')").groupBy("report_date", "party")
            .agg(*[total(kind, censored) for kind in ("daily", "region") for censored in (0.01, 100.0)]))


def report_totals_sink(folder: str, rules: list[tuple[str, str]]):
    """A ``foreachBatch`` function for whole report files (`file_name`, `body`), whose columns are found by their headers.

    Every micro-batch stores the typed rows, the files that give none, and its sums.
    A restart repeats only what isn't committed.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        files = describe_report_files(batch.select("file_name", "body"))
        rows = typed_rows(files, rules)
        if not epoch_committed(spark, f"{folder}/rows", epoch):
            write_epoch_version(rows, f"{folder}/rows", epoch, ["report_date"])
        if not epoch_committed(spark, f"{folder}/quarantine", epoch):
            empty = files.where("reason = ''").select("file_name").join(rows, "file_name", "left_anti").select("file_name", F.lit("no rows").alias("reason"))
            write_epoch_version(files.where("reason != ''").select("file_name", "reason").union(empty), f"{folder}/quarantine", epoch)
        if not epoch_committed(spark, f"{folder}/sums", epoch):
            write_epoch_version(reported_by_day(rows), f"{folder}/sums", epoch)
    return sink


def run_report_totals(files: DataFrame, folder: str, rules: list[tuple[str, str]]) -> DataFrame:
    """Take the files that a stream holds now, and return all sums after them."""
    run_available_now(files, report_totals_sink(folder, rules), f"{folder}/checkpoint", "append")
    spark = files.sparkSession
    schema = "report_date date, party string, " + ", ".join(f"{c} decimal(38,6)" for c in BOUNDS)
    paths = [f"{folder}/sums/{v}" for v in list_versions(spark, f"{folder}/sums")]
    sums = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return sums.groupBy("report_date", "party").agg(*[F.sum(c).cast("double").alias(c) for c in BOUNDS])


def stream_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Each party's reported spend per day, national reports beside regional ones, after streaming every landed file."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return run_report_totals(table_stream(spark, root, "report_files"), work_folder(spark, "report_files", root), rules)
