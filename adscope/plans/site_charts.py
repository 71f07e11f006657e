"""The rows behind the site's charts, published from the stored results of the last refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.operators.aggregates import strict_sum
from adscope.operators.windows import running_totals
from adscope.plans.refresh import MANIFEST, latest_bundle, refresh_folder, run_refresh
from adscope.sources import versioned

COLUMNS = ["chart", "platform", "advertiser_name", "day", "value", "rank"]


def build_site_charts(marts: dict[str, DataFrame]) -> DataFrame:
    """Ads, money and impressions charts of the listed parties, from the tables of one bundle.

    Charts with one value per name have a rank and no day; charts over time have days and no rank.
    """
    listed = marts["parties"].select("advertiser_name")

    def chart(name: str, platform: str, rows: DataFrame, value: str, advertiser: str = "advertiser_name", day: str | None = None) -> DataFrame:
        return rows.select(F.lit(name).alias("chart"), F.lit(platform).alias("platform"), F.col(advertiser).alias("advertiser_name"), (
            F.col(day) if day else F.lit(None).cast("date")).alias("day"), F.col(value).cast("double").alias("value")).join(listed, "advertiser_name", "left_semi")

    library = marts["unique_ad_totals"]
    # A name with several ids has one row for each, with the same totals.
    search = marts["creative_totals"].dropDuplicates(["advertiser_name"])
    single = (chart("ads", "library", library, "n").unionByName(chart("ads", "search", search, "n"))
              .unionByName(chart("spend", "library", marts["latest_reported_spend"], "cum_spent", "party"))
              .unionByName(chart("spend", "search", search, "spend_eur")))
    for bound in ("min", "max"):
        for platform, totals in (("library", library), ("search", search)):
            single = single.unionByName(chart(f"impressions_{bound}", platform, totals, f"impressions_range_{bound}").where("value is not null"))
    # No more rows than listed parties meet in a window.
    best = Window.partitionBy("chart", "platform").orderBy(F.col("value").desc_nulls_last(), "advertiser_name")
    single = single.withColumn("rank", F.row_number().over(best))

    weeks = (marts["creative_timeline"].groupBy("advertiser_name", "date_range_start")
             .agg(F.max("n").alias("n"), strict_sum("spend_eur").alias("spend_eur")))
    weeks = running_totals(weeks, ["advertiser_name"], ["date_range_start"], ["n", "spend_eur"])
    after = marts["cumulative_spend"].where("type = 'after'")
    timed = (chart("ads_over_time", "library", marts["cumulative_timeline"], "n", day="date_range_start")
             .unionByName(chart("ads_over_time", "search", weeks, "n", day="date_range_start"))
             .unionByName(chart("spend_over_time", "library", after, "cum_spent", "party", "report_date"))
             .unionByName(chart("spend_over_time", "search", weeks, "spend_eur", day="date_range_start")))
    return single.unionByName(timed.withColumn("rank", F.lit(None).cast("int"))).select(COLUMNS)


def publish_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the charts of the latest bundle under ``folder``, with the bundle's refresh time, and return them."""
    bundle = versioned.list_versions(spark, f"{folder}/bundles", marker=f"{MANIFEST}/_SUCCESS")[-1]
    # Charts have the name of their bundle, so each bundle is published once.
    if bundle not in versioned.list_versions(spark, f"{folder}/charts"):
        versioned.write_version(build_site_charts(latest_bundle(spark, folder)), f"{folder}/charts", versioned.version_time(bundle))
    return spark.read.parquet(f"{folder}/charts/{bundle}").select(COLUMNS)


def publish_site_charts(spark: SparkSession, root: str) -> DataFrame:
    """The chart rows of the data folder's last refresh; where there was none, one is run first."""
    folder = refresh_folder(spark, root)
    if not latest_bundle(spark, folder):
        run_refresh(spark, root, folder)
    return publish_charts(spark, folder)
