"""Reported-spend result tables from the platform's advertiser spend reports.

Report amounts are whole euros, except that small amounts are censored as
``≤100``.  The tables differ in how they treat a censored amount: the
baseline leaves it out, daily spend counts it as 50, and regional spend
imputes a whole number from 1 to 100 fixed by the row's file and page.
"""

from __future__ import annotations

import datetime as dt


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.columns import censored_amount, keyed_whole_number, to_double
from adscope.functions.rules import collect_rules, rules_expression
from adscope.operators.aggregates import lenient_sum
from adscope.operators.completion import complete_dates, complete_labels
from adscope.operators.staging import cut_lineage
from adscope.operators.windows import latest_per_group, running_totals
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.tables import (
    LIBRARY_ADS, PARTIES, PARTY_RULES, REGION_REPORTS, SPEND_REPORTS, read_table,
)

DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def report_date(file_name: str = "file_name") -> F.Column:
    """The first ``YYYY-MM-DD`` in a report file name, else null."""
    found = F.regexp_extract(F.col(file_name), DATE_PATTERN, 1)
    return F.try_to_date(F.when(found != "", found), "yyyy-MM-dd")


def report_kind(file_name: str = "file_name") -> F.Column:
    return (F.when(F.col(file_name).contains("_yesterday_"), F.lit("daily"))
             .when(F.col(file_name).contains("_last_90_days_"), F.lit("90_days")))


def report_region(file_name: str = "file_name") -> F.Column:
    """The URL-decoded text between ``_yesterday_`` and ``.csv``, else null."""
    found = F.regexp_extract(F.col(file_name), r"_yesterday_(.+)\.csv$", 1)
    return F.when(found != "", F.try_url_decode(found))


# --------------------------------------------------------------------------- ingest

def build_spend_report_rows(reports: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Typed report rows: date and kind from the file name, amount, censoring, party."""
    amount = F.col("amount_spent_eur")
    censored = censored_amount(amount)
    return reports.select(
        "file_name", report_date().alias("report_date"), report_kind().alias("kind"),
        "page_id", "page_name", "disclaimer",
        F.when(~censored, to_double(amount)).alias("amount_eur"),
        censored.alias("censored"),
        rules_expression(rules, "disclaimer").alias("party"),
    )


def ingest_spend_reports(spark: SparkSession, root: str) -> DataFrame:
    """Add the rows of new spend reports to the typed table, by report date, and return it.

    Rows of files without a date in their name go to a quarantine table.
    """
    return _add_reports(_spend_report_rows(spark, root), job_folder(spark, "spend_reports", root), ["report_date"])


def _spend_report_rows(spark: SparkSession, root: str) -> DataFrame:
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_spend_report_rows(read_table(spark, root, SPEND_REPORTS), rules)


def _add_reports(rows: DataFrame, folder: str, needed: list[str]) -> DataFrame:
    """Store rows of files that aren't stored yet; those without a needed value go to quarantine with the reason."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"no {c} in the file name")) for c in needed])
    rows = rows.withColumn("reason", missing)
    stored = versioned.append_new(rows.where("reason = ''").drop("reason"), f"{folder}/rows", ["file_name"], ["report_date"])
    versioned.append_new(rows.where("reason != ''"), f"{folder}/quarantine", ["file_name"])
    return stored


def write_spend_report_rows(rows: DataFrame, out: str, quarantine: str, refreshed_at=None) -> tuple[str, str]:
    """Write dated rows partitioned by report date; rows without a date go to quarantine.

    Each run writes a new committed version of both tables, so a stopped run
    leaves the previous versions current and a re-run never doubles rows.
    Returns both paths.
    """
    refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    good = versioned.write_version(rows.where(F.col("report_date").isNotNull()), out, refreshed_at,
                                   partition_by=["report_date"])
    bad = versioned.write_version(rows.where(F.col("report_date").isNull())
                                  .withColumn("reason", F.lit("no date in file name")), quarantine, refreshed_at)
    return good, bad


def build_party_attribution(library_ads: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    pages = library_ads.select("page_id", "funding_entity").distinct()
    return pages.withColumn("party", rules_expression(rules, "funding_entity"))


def party_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every (page, disclaimer) pair of the ad library with the party the rules give."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_party_attribution(read_table(spark, root, LIBRARY_ADS), rules)


# --------------------------------------------------------------------------- baseline and daily

def build_baseline_spend(rows: DataFrame, report_day=presets.BASELINE_REPORT_DATE,
                         seeds=presets.SEED_PARTIES) -> DataFrame:
    """Spend of the 90-day report per party; censored amounts count as missing.

    Seed parties get an extra zero row whether or not they are present.
    """
    base = (rows.where((F.col("kind") == "90_days") & (F.col("report_date") == F.lit(report_day)))
            .groupBy("party")
            .agg(lenient_sum("amount_eur").alias("spent_since_sepfirst"),
                 (F.count(F.lit(1)) - F.count("amount_eur")).cast("bigint").alias("n_below_100")))
    spark = rows.sparkSession
    seed = spark.createDataFrame([(p, 0.0, 0) for p in seeds],
                                 "party string, spent_since_sepfirst double, n_below_100 bigint")
    return (base.unionByName(seed)
                .withColumn("report_date", F.lit(report_day))
                .select("party", "report_date", "spent_since_sepfirst", "n_below_100"))


def baseline_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per party: spend reported over the 90 days before the baseline date, censored rows counted."""
    return build_baseline_spend(_spend_report_rows(spark, root))


def build_daily_spend(reports: DataFrame, rules: list[tuple[str, str]],
                      since=presets.DAILY_REPORTS_SINCE,
                      estimate: float = presets.CENSORED_DAILY_ESTIMATE) -> DataFrame:
    """Daily spend per party: censored amounts count as 50 and a null amount as 0."""
    text = F.coalesce(F.col("amount_spent_eur"), F.lit("0"))
    amount = F.when(censored_amount(text), F.lit(estimate)).otherwise(to_double(text))
    rows = (reports.select(report_date().alias("report_date"), report_kind().alias("kind"),
                           amount.alias("amount"), rules_expression(rules, "disclaimer").alias("party"))
            .where((F.col("kind") == "daily") & (F.col("report_date") >= F.lit(since))))
    complete = F.count("amount") == F.count(F.lit(1))
    return rows.groupBy("party", "report_date").agg(
        lenient_sum("amount").alias("amount_spent_eur"),
        F.when(complete, F.count_if(F.col("amount") == estimate)).cast("bigint").alias("n_below_100"))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per party and day: reported spend with censored amounts as 50, and their count."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_daily_spend(read_table(spark, root, SPEND_REPORTS), rules)


# --------------------------------------------------------------------------- cumulative

def build_cumulative_spend(baseline: DataFrame, daily: DataFrame, parties: DataFrame,
                           backfill_start=presets.BACKFILL_START, backfill_days: int | None = presets.BACKFILL_DAYS,
                           bounds: str = "reported") -> DataFrame:
    """Cumulative reported spend per listed party from the 90-day baseline.

    ``after`` rows run from the baseline over the daily reports, with lower
    and upper bounds for days with censored amounts; ``before`` rows spread
    the baseline evenly over the days before it.  A party has one
    series, whose baseline is the sum of its baseline rows.  ``bounds="consistent"`` uses ``s - 49.99k``
    and ``s + 50k`` on every censored day instead of the reported formula.
    """
    listed = parties.select(F.col("advertiser_name").alias("party"), "color")
    # Baseline and daily rows are small aggregates read by several branches
    # below; cut their lineage so the report files are read once.
    baseline, daily = cut_lineage(baseline), cut_lineage(daily)
    # A seed party that is in the report as well has two baseline rows.
    base = (baseline.join(listed.select("party"), "party", "left_semi").groupBy("party")
            .agg(F.max("report_date").alias("base_date"), F.sum("spent_since_sepfirst").alias("b"),
                 F.sum("n_below_100").alias("base_n")))
    days = daily.join(listed.select("party"), "party", "left_semi")
    # Parties with daily rows but no baseline row still get one (null) series.
    no_base = (days.select("party").distinct().join(base.select("party"), "party", "left_anti")
               .select("party", F.lit(None).cast("date").alias("base_date"), F.lit(None).cast("double").alias("b"),
                       F.lit(None).cast("bigint").alias("base_n")))
    series = base.unionByName(no_base)
    after = days.join(series, "party", "inner")
    w = Window.partitionBy("party").orderBy("report_date")
    first = F.row_number().over(w) == 1
    s = F.col("amount_spent_eur") + F.when(first, F.col("b")).otherwise(F.lit(0.0))
    k = F.col("n_below_100")
    if bounds == "consistent":
        lower = F.when(k != 0, s - 49.99 * k).otherwise(s)
        upper = F.when(k != 0, s + 50.0 * k).otherwise(s)
    else:
        lower = (F.when((k != 0) & first, s - 49.99 * k).when(k != 0, 0.01 * k).otherwise(s))
        upper = (F.when((k != 0) & first, s + 100.0 * k).when(k != 0, 100.0 * k).otherwise(s))
    steps = after.select("party", "report_date", "n_below_100", "b",
                         s.alias("cum_spent"), lower.alias("spent_lower_bound"), upper.alias("spent_upper_bound"))
    # A party without a baseline is null throughout: the first step is null
    # and running sums stay null after a null.
    steps = steps.withColumn("cum_spent", F.when(F.col("b").isNotNull(), F.col("cum_spent")))
    for c in ("spent_lower_bound", "spent_upper_bound"):
        steps = steps.withColumn(c, F.when(F.col("b").isNotNull(), F.col(c)))
    after_rows = running_totals(steps, ["party"], ["report_date"],
                                ["cum_spent", "spent_lower_bound", "spent_upper_bound"])
    after_rows = after_rows.select("party", "report_date", F.lit("after").alias("type"),
                                   "cum_spent", "spent_lower_bound", "spent_upper_bound", "n_below_100", "b")
    base_rows = base.select("party", F.col("base_date").alias("report_date"), F.lit("after").alias("type"),
                            F.col("b").alias("cum_spent"), F.col("b").alias("spent_lower_bound"),
                            F.col("b").alias("spent_upper_bound"), F.col("base_n").alias("n_below_100"), "b")
    divisor = backfill_days
    span = F.datediff(F.col("base_date"), F.lit(backfill_start)) + 1
    before = (series.select("party", "b", "base_date",
                            F.posexplode(F.sequence(F.lit(backfill_start),
                                                    F.coalesce(F.col("base_date"), F.lit(presets.BASELINE_REPORT_DATE))))
                            .alias("pos", "report_date")))
    per_day = F.col("b") / (F.lit(float(divisor)) if divisor else span.cast("double"))
    value = (F.col("pos") + 1) * per_day
    before_rows = before.select("party", "report_date", F.lit("before").alias("type"),
                                value.alias("cum_spent"), value.alias("spent_lower_bound"),
                                value.alias("spent_upper_bound"), F.lit(0).cast("bigint").alias("n_below_100"), "b")
    rows = after_rows.unionByName(base_rows).unionByName(before_rows)
    growth = F.col("b") / float(divisor or (presets.BASELINE_REPORT_DATE - backfill_start).days + 1)
    return (rows.join(listed, "party", "left")
                .select("party", "report_date", "type", "cum_spent", "spent_lower_bound", "spent_upper_bound",
                        "n_below_100", F.col("b").alias("spent_since_sepfirst"), growth.alias("daily_growth"),
                        "color"))


def cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per listed party and day: cumulative reported spend with bounds and a backfilled series."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    reports = read_table(spark, root, SPEND_REPORTS)
    return build_cumulative_spend(build_baseline_spend(build_spend_report_rows(reports, rules)),
                                  build_daily_spend(reports, rules), read_table(spark, root, PARTIES))


def build_latest_reported_spend(cumulative: DataFrame) -> DataFrame:
    after = cumulative.where(F.col("type") == "after").select("party", "report_date", "cum_spent")
    latest = latest_per_group(after, ["party"], "report_date")
    # One row per listed party, so a single window is small.
    w = Window.orderBy(F.col("cum_spent").desc_nulls_last(), F.col("party").asc())
    return latest.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_reported_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per listed party: cumulative reported spend on its last reported day, ranked."""
    return build_latest_reported_spend(cumulative_spend(spark, root))


# --------------------------------------------------------------------------- regional

def build_region_report_rows(reports: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    amount = F.col("amount_spent_eur")
    censored = censored_amount(amount)
    return reports.select(
        "file_name", report_date().alias("report_date"), report_region().alias("region"),
        "page_id", "page_name",
        F.when(~censored, to_double(amount)).alias("amount_eur"),
        censored.alias("censored"),
        rules_expression(rules, "disclaimer").alias("party"),
    )


def ingest_region_reports(spark: SparkSession, root: str) -> DataFrame:
    """Add the rows of new regional reports to the typed table, by report date, and return it.

    Rows of files without a date or region in their name go to a quarantine table.
    """
    return _add_reports(_region_report_rows(spark, root), job_folder(spark, "region_reports", root), ["report_date", "region"])


def _region_report_rows(spark: SparkSession, root: str) -> DataFrame:
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_region_report_rows(read_table(spark, root, REGION_REPORTS), rules)


def write_region_report_rows(rows: DataFrame, out: str, quarantine: str, refreshed_at=None) -> tuple[str, str]:
    """Write rows with a date and region as a new version; the others go to quarantine with the reason."""
    refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    ok = F.col("report_date").isNotNull() & F.col("region").isNotNull()
    good = versioned.write_version(rows.where(ok), out, refreshed_at, partition_by=["report_date"])
    reason = F.concat_ws(",", F.when(F.col("report_date").isNull(), F.lit("no date")),
                         F.when(F.col("region").isNull(), F.lit("no region")))
    bad = versioned.write_version(rows.where(~ok).withColumn("reason", reason), quarantine, refreshed_at)
    return good, bad


def build_regional_spend(region_rows: DataFrame) -> DataFrame:
    """One row per regional report row with an imputed amount for censored rows.

    The imputed amount is a whole number from 1 to 100 fixed by the row's
    file name and page id, so re-reading or re-delivering a row cannot
    change it.
    """
    amount = F.when(F.col("censored"), keyed_whole_number(1, 100, "file_name", "page_id")).otherwise(F.col("amount_eur"))
    return region_rows.select("file_name", "page_id", "party", "report_date", "region",
                              amount.alias("amount_spent_eur"))


def regional_spend(spark: SparkSession, root: str) -> DataFrame:
    """Regional report rows with party, date, region and imputed censored amounts."""
    return build_regional_spend(_region_report_rows(spark, root))


def build_regional_budget_share(regional: DataFrame, parties: DataFrame) -> DataFrame:
    listed = regional.join(parties.select(F.col("advertiser_name").alias("party")), "party", "left_semi")
    sums = listed.groupBy("party", "region").agg(lenient_sum("amount_spent_eur").alias("amount_spent_eur"))
    full = complete_labels(sums, ["party"], "region", {"amount_spent_eur": 0.0})
    total = F.sum("amount_spent_eur").over(Window.partitionBy("party"))
    share = F.when(total != 0, F.col("amount_spent_eur") / total * 100)
    return full.withColumn("budget_share", share).select("party", "region", "amount_spent_eur", "budget_share")


def regional_budget_share(spark: SparkSession, root: str) -> DataFrame:
    """Per listed party and region: regional spend and its share of the party's regional budget."""
    return build_regional_budget_share(regional_spend(spark, root), read_table(spark, root, PARTIES))


def build_regional_cumulative_spend(regional: DataFrame, parties: DataFrame) -> DataFrame:
    listed = regional.join(parties.select(F.col("advertiser_name").alias("party")), "party", "left_semi")
    daily = cut_lineage(listed.groupBy("party", "region", "report_date")
                        .agg(lenient_sum("amount_spent_eur").alias("amount_spent_eur")))
    full = complete_dates(daily, ["party", "region"], "report_date", {"amount_spent_eur": 0.0})
    run = running_totals(full.withColumn("cum_spent", F.col("amount_spent_eur")),
                         ["party", "region"], ["report_date"], ["cum_spent"])
    last = daily.select(F.max("report_date")).scalar()
    return run.withColumn("is_latest", F.col("report_date") == last).select(
        "party", "region", "report_date", "amount_spent_eur", "cum_spent", "is_latest")


def regional_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running regional spend per listed party and region by day, gap-filled."""
    return build_regional_cumulative_spend(regional_spend(spark, root), read_table(spark, root, PARTIES))


