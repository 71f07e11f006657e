"""How broadly advertisers aimed their ads in any period, from stored summaries per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope import presets
from adscope.operators.aggregates import strict_median
from adscope.operators.library import ad_archive, measured
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.tables import LIBRARY_ADS, read_table


def build_reach_summaries(library_ads: DataFrame, size: int = presets.REACH_SUMMARY_SIZE, archive: DataFrame | None = None) -> DataFrame:
    """One quantile sketch per advertiser and day of the potential reach of the unique ads that began then.

    A sketch holds a few times ``size`` values at most, however many ads it stands
    for, and sketches can be merged. Unique ads without a potential reach are left out.
    """
    reach = (measured(ad_archive(library_ads) if archive is None else archive).groupBy("page_name", "batch_id")
             .agg(strict_median("reach_lower").alias("reach"), F.min("start_day").alias("day")).where("reach is not null"))
    return (reach.groupBy(F.col("page_name").alias("advertiser_name"), "day")
            .agg(F.kll_sketch_agg_double("reach", F.lit(size)).alias("reach")))


def _merged(size: int) -> Column:
    return F.kll_merge_agg_double("reach", F.lit(size)).alias("reach")


def _quartiles() -> list[Column]:
    return [F.kll_sketch_get_n_double("reach").alias("n"),
            *[F.kll_sketch_get_quantile_double("reach", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75))]]


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date, size: int = presets.REACH_SUMMARY_SIZE) -> DataFrame:
    """Per advertiser the number of unique ads and the quartiles of their reach from ``first`` to ``last``, both included."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("advertiser_name").agg(_merged(size)).select("advertiser_name", *_quartiles())


def build_reach_over_months(summaries: DataFrame, size: int = presets.REACH_SUMMARY_SIZE) -> DataFrame:
    """As :func:`reach_between` for every period from one month to the same or a later one.

    Days are merged into months first, and each month then goes to the periods that
    hold it. The number of periods depends on the calendar, not on the number of ads.
    """
    month = F.trunc("day", "month").cast("date")
    months = summaries.select(F.collect_set(month)).scalar()
    monthly = summaries.groupBy("advertiser_name", month.alias("month")).agg(_merged(size)).withColumn("months", months)
    periods = (monthly.withColumn("first_month", F.explode(F.filter("months", lambda m: m <= F.col("month"))))
               .withColumn("last_month", F.explode(F.filter("months", lambda m: m >= F.col("month")))))
    return (periods.groupBy("advertiser_name", "first_month", "last_month").agg(_merged(size))
            .select("advertiser_name", "first_month", "last_month", *_quartiles()))


def reach_over_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Every advertiser's quartiles of potential reach in any stretch of months; the ads are read once, for the stored summaries."""
    stored = versioned.write_version(build_reach_summaries(read_table(spark, root, LIBRARY_ADS)), job_folder(spark, "reach-summaries", root))
    return build_reach_over_months(spark.read.parquet(stored))
