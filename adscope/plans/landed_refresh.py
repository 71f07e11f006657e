"""From landed files to results in one step: archive, reports and each listed party's figures.

Everything a run makes is written to new folders, and a commit record, written
last, names all folders that count: the archive, the loaded report rows, the
quarantined files, the names of the files taken, and the results. A run that stops
at any point before leaves the record of the last one in force, so its files are
taken again by the next run, and nothing is half done or done twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.rules import collect_rules
from adscope.operators.library import prepare_archive
from adscope.plans.landed_pages import merge_pages, parse_pages
from adscope.plans.landed_reports import describe_report_files, typed_rows
from adscope.plans.library_marts import build_unique_ad_totals
from adscope.plans.spend_marts import (
    build_baseline_spend, build_cumulative_spend, build_daily_spend, build_latest_reported_spend,
)
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.tables import LIBRARY_ADS, PARTIES, PARTY_RULES, read_table

#: What a commit record names, by kind; kinds that grow have one folder per run, the others only the newest.
GROWING = ("reports", "quarantine", "taken")


def committed(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The folders that the newest commit record names, by kind."""
    record = versioned.read_latest(spark, f"{folder}/commits", "kind string, path string")
    found: dict[str, list[str]] = {}
    for row in record.select("kind", "path").orderBy("path").collect():  # a few rows per run
        found.setdefault(row.kind, []).append(row.path)
    return found


def _read(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    return spark.read.parquet(*paths).drop("refreshed_at")


def party_figures(archive: DataFrame, report_rows: DataFrame, rules: list[tuple[str, str]], parties: DataFrame) -> DataFrame:
    """Per listed party: unique ads and estimated spend of the page of its name, and reported spend."""
    library = build_unique_ad_totals(archive, archive=prepare_archive(archive)).select(
        F.col("advertiser_name").alias("party"), F.col("n").alias("library_n"),
        F.col("spend_range_min").alias("library_spend_min"), F.col("spend_range_max").alias("library_spend_max"))
    rows = report_rows.where("kind in ('90_days', 'daily')")
    # The daily table reads amounts as the files write them.
    written = rows.where("kind = 'daily'").withColumn("amount_spent_eur", F.when(F.col("censored"), "≤100").otherwise(F.col("amount_eur").cast("string")))
    spend = build_latest_reported_spend(build_cumulative_spend(build_baseline_spend(rows), build_daily_spend(written, rules), parties))
    reported = spend.select("party", F.col("cum_spent").alias("reported_spend"), F.col("report_date").alias("reported_until"))
    return (parties.select(F.col("advertiser_name").alias("party")).join(library, "party", "left").join(reported, "party", "left")
            .select("party", "library_n", "library_spend_min", "library_spend_max", "reported_spend", "reported_until"))


def take_landed_files(folder: str, pages: DataFrame, reports: DataFrame, library_ads: DataFrame, rules: list[tuple[str, str]],
                      parties: DataFrame) -> DataFrame:
    """Take the files that no committed run has taken, and return the results in force.

    `pages` and `reports` hold all files that have landed (`file_name`, `body`; pages
    also `pulled_at`). Without new files nothing is written.
    """
    spark, before = pages.sparkSession, committed(pages.sparkSession, folder)
    if "taken" in before:
        taken = _read(spark, before["taken"])
        pages, reports = (files.join(taken, "file_name", "left_anti") for files in (pages, reports))
    # The names are stored first, so that a file which lands during the run waits for the next one.
    names = pages.select("file_name").union(reports.select("file_name"))
    if "results" in before and names.isEmpty():
        return _read(spark, before["results"])
    now = {"taken": versioned.write_version(names, f"{folder}/taken")}
    chosen = _read(spark, [now["taken"]])
    parsed = parse_pages(pages.join(chosen, "file_name", "left_semi"))
    files = describe_report_files(reports.join(chosen, "file_name", "left_semi"))

    archive = _read(spark, before["archive"]) if "archive" in before else None
    now["archive"] = versioned.write_version(merge_pages(library_ads, parsed, archive), f"{folder}/archive")
    now["reports"] = versioned.write_version(typed_rows(files, rules), f"{folder}/reports")
    now["quarantine"] = versioned.write_version(
        parsed.where("reason is not null").select("file_name", "reason").union(files.where("reason != ''").select("file_name", "reason")), f"{folder}/quarantine")
    rows = _read(spark, [*before.get("reports", []), now["reports"]])
    now["results"] = versioned.write_version(party_figures(_read(spark, [now["archive"]]), rows, rules, parties), f"{folder}/results")

    record = [(kind, path) for kind in GROWING for path in before.get(kind, [])] + list(now.items())
    versioned.write_version(spark.createDataFrame(record, "kind string, path string").coalesce(1), f"{folder}/commits")
    return _read(spark, [now["results"]])


def refresh_from_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Each listed party's unique ads, estimated spend and reported spend, from all files that have landed."""
    return take_landed_files(
        job_folder(spark, "landed_refresh", root), read_table(spark, root, "ad_pages").select("file_name", "pulled_at", "body"),
        read_table(spark, root, "report_files").select("file_name", "body"), read_table(spark, root, LIBRARY_ADS),
        collect_rules(read_table(spark, root, PARTY_RULES)), read_table(spark, root, PARTIES))
