"""Search-platform result tables: creative archive, weekly spend, totals, timelines, targeting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.columns import floor_zero, week_start_sunday
from adscope.operators.aggregates import exact_sum, share_of_group, strict_sum
from adscope.operators.completion import complete_dates, complete_labels
from adscope.operators.dedupe import latest_per_key
from adscope.operators.reshape import recode_values
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.tables import CREATIVE_STATS, WEEKLY_SPEND, read_table

CREATIVE_COLUMNS = ["ad_id", "bundle_date", "advertiser_id", "advertiser_name", "impressions",
                    "gender_targeting", "age_targeting", "geo_targeting_included", "date_range_start",
                    "spend_range_min_eur", "spend_range_max_eur"]
RANGE_COLUMNS = ["spend_range_min", "spend_range_mid", "spend_range_max",
                 "impressions_range_min", "impressions_range_mid", "impressions_range_max"]


def build_search_ads(creative_stats: DataFrame, archive: DataFrame | None = None,
                     country: str = presets.COUNTRY_CODE, since=presets.SEARCH_SINCE,
                     aliases: dict[str, str] = presets.SEARCH_ALIASES) -> DataFrame:
    """Creative bundles merged into one row per ad: the row of the latest bundle.

    Rows must list the country among their regions and start on or after
    ``since``.  Merging an older bundle again changes nothing.
    """
    rows = (creative_stats.where(F.col("regions").contains(country) & (F.col("date_range_start") >= F.lit(since)))
            .select(*CREATIVE_COLUMNS))
    if archive is not None:
        rows = archive.select(*CREATIVE_COLUMNS).unionByName(rows)
    merged = latest_per_key(rows, ["ad_id"], ["bundle_date"])
    return merged.withColumn("advertiser_name", recode_values("advertiser_name", aliases)).select(*CREATIVE_COLUMNS)


def update_search_archive(bundles: DataFrame, archive_root: str, refreshed_at=None) -> DataFrame:
    """Merge creative ``bundles`` into the latest archive version and write a new version.

    A missing archive counts as empty; adding an older bundle again changes
    nothing.  Returns the new version as read back from storage.
    """
    spark = bundles.sparkSession
    current = versioned.read_latest(spark, archive_root)
    ads = build_search_ads(bundles, None if current is None else current.drop("refreshed_at"))
    path = versioned.write_version(ads, archive_root, refreshed_at)
    return spark.read.parquet(path).drop("refreshed_at")


def merge_creative_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Merge the search platform's bundles into the stored archive, and return its new version: one row per ad id."""
    return update_search_archive(read_table(spark, root, CREATIVE_STATS), job_folder(spark, "search_archive", root))


def build_weekly_spend(weekly: DataFrame, search_ads: DataFrame, since=presets.SEARCH_SINCE,
                       aliases: dict[str, str] = presets.SEARCH_ALIASES) -> DataFrame:
    """Reported weekly spend of advertisers with search ads, zero-filled over the week span.

    A reported 0 becomes 0.01.  Rows are not summed per name, so a name with
    two advertiser ids keeps both rows of a week.
    """
    names = search_ads.select("advertiser_name").distinct()
    rows = (weekly.select(recode_values("advertiser_name", aliases).alias("advertiser_name"),
                          F.col("week_start_date").alias("date_range_start"),
                          floor_zero("spend_eur").alias("spend_eur"))
            .where(F.col("date_range_start") >= F.lit(since))
            .join(names, "advertiser_name", "left_semi"))
    return complete_dates(rows, ["advertiser_name"], "date_range_start", {"spend_eur": 0.0}, step_days=7)


def weekly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Reported search-platform spend per advertiser and week, zero-filled."""
    return build_weekly_spend(read_table(spark, root, WEEKLY_SPEND),
                              build_search_ads(read_table(spark, root, CREATIVE_STATS)))


def impression_bounds(c: str, buckets: dict[str, tuple[float, float]] = presets.IMPRESSION_BUCKETS):
    """Lower and upper impressions of a bucket label; unknown or null labels give 0 and 0."""
    lo = F.create_map(*[F.lit(x) for k, (a, _) in buckets.items() for x in (k, a)])
    hi = F.create_map(*[F.lit(x) for k, (_, b) in buckets.items() for x in (k, b)])
    return (F.coalesce(F.try_element_at(lo, F.col(c)), F.lit(0.0)),
            F.coalesce(F.try_element_at(hi, F.col(c)), F.lit(0.0)))


def _measured_search_ads(search_ads: DataFrame) -> DataFrame:
    lo, hi = impression_bounds("impressions")
    return search_ads.select(
        "ad_id", "advertiser_id", "advertiser_name", "date_range_start",
        F.col("spend_range_min_eur").alias("s_lo"), F.col("spend_range_max_eur").alias("s_hi"),
        ((F.col("spend_range_min_eur") + F.col("spend_range_max_eur")) / 2).alias("s_mid"),
        lo.alias("i_lo"), hi.alias("i_hi"), ((lo + hi) / 2).alias("i_mid"))


def _range_sums() -> list[Column]:
    return [F.count(F.lit(1)).cast("bigint").alias("n"),
            strict_sum("s_lo").alias("spend_range_min"), strict_sum("s_mid").alias("spend_range_mid"),
            strict_sum("s_hi").alias("spend_range_max"), strict_sum("i_lo").alias("impressions_range_min"),
            strict_sum("i_mid").alias("impressions_range_mid"), strict_sum("i_hi").alias("impressions_range_max")]


def search_ids(search_ads: DataFrame) -> DataFrame:
    """Every (advertiser_name, advertiser_id) pair of the search ads."""
    return search_ads.select("advertiser_name", "advertiser_id").distinct()


def build_creative_totals(search_ads: DataFrame, weekly: DataFrame) -> DataFrame:
    totals = _measured_search_ads(search_ads).groupBy("advertiser_name").agg(*_range_sums())
    spend = weekly.groupBy("advertiser_name").agg(exact_sum("spend_eur").alias("spend_eur"))
    return (totals.join(spend, "advertiser_name", "left")
                  .join(search_ids(search_ads), "advertiser_name", "left")
                  .select("advertiser_name", "advertiser_id", "n", *RANGE_COLUMNS, "spend_eur"))


def creative_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per search advertiser: summed spend and impression ranges, ad count and reported spend."""
    ads = build_search_ads(read_table(spark, root, CREATIVE_STATS))
    return build_creative_totals(ads, build_weekly_spend(read_table(spark, root, WEEKLY_SPEND), ads))


def build_creative_timeline(search_ads: DataFrame, weekly: DataFrame) -> DataFrame:
    per_week = (_measured_search_ads(search_ads)
                .withColumn("date_range_start", week_start_sunday("date_range_start"))
                .groupBy("advertiser_name", "date_range_start").agg(*_range_sums()))
    fill = {"n": 0, **{c: 0.0 for c in RANGE_COLUMNS}}
    full = complete_dates(per_week, ["advertiser_name"], "date_range_start", fill, step_days=7)
    return (full.join(weekly, ["advertiser_name", "date_range_start"], "left")
                .select("advertiser_name", "date_range_start", "n", *RANGE_COLUMNS, "spend_eur"))


def creative_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per search advertiser and start week: summed ranges and ad count beside reported spend."""
    ads = build_search_ads(read_table(spark, root, CREATIVE_STATS))
    return build_creative_timeline(ads, build_weekly_spend(read_table(spark, root, WEEKLY_SPEND), ads))


# --------------------------------------------------------------------------- targeting

def gender_label(c: str = "gender_targeting", genders=presets.ALL_GENDERS) -> Column:
    cond = F.lit(True)
    for g in genders:
        cond = cond & F.col(c).contains(g)
    return F.when(cond, F.lit("Not targeted")).otherwise(F.col(c))


def age_label(c: str = "age_targeting", all_ages: str = presets.ALL_AGES) -> Column:
    return F.when(F.col(c).contains(all_ages), F.lit("Not targeted")).otherwise(F.col(c))


def geo_label(c: str = "geo_targeting_included", country: str = presets.COUNTRY_NAME,
              min_commas: int = presets.GEO_ALL_MIN_COMMAS) -> Column:
    commas = F.regexp_count(F.col(c), F.lit(","))
    return F.when((commas >= min_commas) | F.col(c).contains(country), F.lit("Not targeted")).otherwise(F.col(c))


def build_targeting_mix(search_ads: DataFrame, column: str, label: Column, complete: bool) -> DataFrame:
    """Ads per advertiser and targeting label, with each label's share of the advertiser's ads."""
    counts = (search_ads.select("advertiser_name", label.alias(column))
              .groupBy("advertiser_name", column).agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    if complete:
        counts = complete_labels(counts, ["advertiser_name"], column, {"n": 0})
    return share_of_group(counts, ["advertiser_name"], "n", "perc", digits=2)


def gender_targeting_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per search advertiser and gender-targeting label: ads and percentage."""
    ads = build_search_ads(read_table(spark, root, CREATIVE_STATS))
    return build_targeting_mix(ads, "gender_targeting", gender_label(), complete=False)


def age_targeting_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per search advertiser and age-targeting label: ads and percentage, zero-filled."""
    ads = build_search_ads(read_table(spark, root, CREATIVE_STATS))
    return build_targeting_mix(ads, "age_targeting", age_label(), complete=True)


def geo_targeting_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per search advertiser and geographic-targeting label: ads and percentage, zero-filled."""
    ads = build_search_ads(read_table(spark, root, CREATIVE_STATS))
    return build_targeting_mix(ads, "geo_targeting_included", geo_label(), complete=True)
