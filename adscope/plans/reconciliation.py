"""Do the 90-day spend reports agree with the daily reports of the same days?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.rules import collect_rules
from adscope.plans.spend_marts import build_spend_report_rows
from adscope.sources.tables import PARTY_RULES, SPEND_REPORTS, read_table

WINDOW_DAYS = 90
#: What a censored amount can be.
CENSORED_LOW, CENSORED_HIGH = 0.01, 100.0
BOUNDS = ["report_min", "report_max", "daily_min", "daily_max"]


def build_reconciliation(report_rows: DataFrame) -> DataFrame:
    """Per 90-day report and party: what both kinds of reports say was spent, at least and at most.

    The reports disagree when the highest sum of one is below the lowest of the
    other. ``missing_days`` counts days of the window without any daily report.
    """
    def total(censored: float) -> F.Column:
        # Exact sums, since two of them are compared.
        amount = F.when(F.col("censored"), F.lit(censored)).otherwise(F.coalesce("amount_eur", F.lit(0.0)))
        return F.sum(amount.cast("decimal(28,6)"))

    sums = (report_rows.where("report_date is not null and kind is not null").groupBy("kind", "report_date", "party")
            .agg(total(CENSORED_LOW).alias("low"), total(CENSORED_HIGH).alias("high")))
    long, daily = sums.where("kind = '90_days'"), sums.where("kind = 'daily'").withColumnRenamed("report_date", "day")
    first = F.date_sub("report_date", WINDOW_DAYS - 1)
    days = long.select("report_date").distinct().withColumn("day", F.explode(F.sequence(first, F.col("report_date"))))
    none = F.lit(0).cast("decimal(38,6)")
    both = long.select("report_date", "party", F.col("low").alias("report_min"), F.col("high").alias("report_max"),
                       none.alias("daily_min"), none.alias("daily_max")).unionByName(
        days.join(daily, "day").select("report_date", "party", none.alias("report_min"), none.alias("report_max"),
                                       F.col("low").alias("daily_min"), F.col("high").alias("daily_max")))
    missing = (days.join(daily.select("day", F.lit(1).alias("seen")).distinct(), "day", "left").groupBy("report_date")
               .agg(F.count_if(F.col("seen").isNull()).cast("int").alias("missing_days")))
    status = (F.when(F.col("daily_max") < F.col("report_min"), "daily_low")
              .when(F.col("daily_min") > F.col("report_max"), "daily_high").otherwise("agrees"))
    return (both.groupBy("report_date", "party").agg(*[F.sum(c).alias(c) for c in BOUNDS]).join(missing, "report_date")
            .select("report_date", "party", *[F.col(c).cast("double").alias(c) for c in BOUNDS], "missing_days",
                    status.alias("status")))


def reconcile_spend_reports(spark: SparkSession, root: str) -> DataFrame:
    """Check each 90-day spend report against the daily reports of its days, per party."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_reconciliation(build_spend_report_rows(read_table(spark, root, SPEND_REPORTS), rules))
