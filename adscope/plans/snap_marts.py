"""Short-video platform ads: typed list and daily activity per payer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope import presets
from adscope.operators.aggregates import strict_sum
from adscope.operators.completion import complete_dates
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.tables import SNAP_ADS, read_table


def build_snap_ads(snap_ads: DataFrame, country: str = presets.COUNTRY_CODE, since=presets.SNAP_SINCE) -> DataFrame:
    """Ads of the country (exact code) starting on or after ``since``.

    The start day is the date written as ``YYYY/MM/DD`` in the first ten
    characters; rows without a readable start day are dropped.
    """
    day = F.try_to_date(F.substring("start_date", 1, 10), "yyyy/MM/dd")
    return (snap_ads.where(F.col("country_code") == country)
            .select("ad_id", "paying_advertiser_name", day.alias("start_day"), "impressions")
            .where(F.col("start_day") >= F.lit(since)))


def ingest_snap_ads(spark: SparkSession, root: str) -> DataFrame:
    """Add new short-video ads for the country and period to the typed table, and return it."""
    ads = build_snap_ads(read_table(spark, root, SNAP_ADS))
    return versioned.append_new(ads, job_folder(spark, "snap_ads", root), ["ad_id"], ["start_day"])


def write_snap_ads(ads: DataFrame, out: str, refreshed_at=None) -> str:
    """Write the typed list as a new committed version, partitioned by start day."""
    refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return versioned.write_version(ads, out, refreshed_at, partition_by=["start_day"])


def build_snap_daily_activity(ads: DataFrame) -> DataFrame:
    daily = ads.groupBy("paying_advertiser_name", "start_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ads"),
        strict_sum("impressions").cast("bigint").alias("impressions"))
    return complete_dates(daily, ["paying_advertiser_name"], "start_day", {"n_ads": 0, "impressions": 0})


def snap_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Short-video ads and impressions per payer and day, gap-filled."""
    return build_snap_daily_activity(build_snap_ads(read_table(spark, root, SNAP_ADS)))
