"""Whom ads were shown to, when they ran, and where parties spent and reached people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.columns import day_from_text, to_fraction
from adscope.functions.rules import collect_rules
from adscope.operators.library import ad_archive, measured
from adscope.plans.library_marts import build_audience_by_region
from adscope.plans.spend_marts import build_region_report_rows, build_regional_budget_share, build_regional_spend
from adscope.sources.tables import LIBRARY_ADS, PARTIES, PARTY_RULES, REGION_REPORTS, REGIONS, read_table


def build_impressions_by_audience_group(archive: DataFrame) -> DataFrame:
    """Impressions of each advertiser by gender and age group, from an archive that keeps `demographic_distribution`.

    A cell gets its share of the ad's bounds; shares that are no numbers count 0. Ads
    without cells count whole, in the group without gender and age.
    """
    own = F.transform("demographic_distribution", lambda c: F.struct(c["gender"].alias("gender"), c["age"].alias("age"), F.coalesce(
        to_fraction(c["percentage"]), F.lit(0.0)).alias("share")))
    none = F.lit(None).cast("string")
    whole = F.array(F.struct(none.alias("gender"), none.alias("age"), F.lit(1.0).alias("share")))
    groups = F.transform("cells", lambda c: F.struct(c["gender"], c["age"]))
    # Few ads have several cells of one group; only theirs are compared with each other.
    alike = F.size(F.array_distinct(F.transform("cells", lambda c: F.xxhash64(c["gender"], c["age"])))) < F.size("cells")
    cells = (measured(archive).select("page_name", "impressions_lower", "impressions_upper", F.when(F.size("demographic_distribution") > 0, own).otherwise(whole).alias("cells"))
             .select("page_name", "impressions_lower", "impressions_upper", F.when(alike, groups).alias("alike"), F.posexplode("cells").alias("at", "cell")))
    # An ad with several cells of one group counts once: at the first.
    first = F.col("alike").isNull() | (F.array_position("alike", F.struct("cell.gender", "cell.age")) == F.col("at") + 1)
    return cells.groupBy(F.col("page_name").alias("advertiser_name"), F.col("cell.gender").alias("gender"), F.col("cell.age").alias("age")).agg(
        F.count_if(first).alias("n_ads"), F.sum(F.col("impressions_lower") * F.col("cell.share")).alias("impressions_min"),
        F.sum(F.col("impressions_upper") * F.col("cell.share")).alias("impressions_max"))


def impressions_by_audience_group(spark: SparkSession, root: str) -> DataFrame:
    """How many impressions each advertiser bought in every gender and age group, at least and at most."""
    return build_impressions_by_audience_group(ad_archive(read_table(spark, root, LIBRARY_ADS), keep=("demographic_distribution",)))


def build_running_ads_by_day(archive: DataFrame) -> DataFrame:
    """Ads that ran on each day and their even daily parts of spend and impressions, from an archive that keeps `ad_delivery_stop_time`.

    An ad runs up to its stop day, but not beyond the pull that shows it, and one day at least.
    """
    pulled = F.to_date("pulled_at")
    last = F.greatest(F.col("start_day"), F.least(F.coalesce(day_from_text("ad_delivery_stop_time"), pulled), pulled))
    days = F.datediff(last, "start_day") + 1
    parts = {name: F.coalesce(F.col(column), F.lit(0.0)) / days for name, column in (
        ("spend_min", "spend_lower"), ("spend_max", "spend_upper"), ("impressions_min", "impressions_lower"), ("impressions_max", "impressions_upper"))}
    # Parts are added up where the ads are read, so few of the many ad days are shuffled.
    rows = measured(archive).select(F.col("page_name").alias("advertiser_name"), F.explode(F.sequence("start_day", last)).alias("day"), *[p.alias(n) for n, p in parts.items()])
    return rows.groupBy("advertiser_name", "day").agg(F.count("*").alias("n_running"), *[F.sum(n).alias(n) for n in parts])


def running_ads_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser and day, how many ads were running and what they account for."""
    return build_running_ads_by_day(ad_archive(read_table(spark, root, LIBRARY_ADS), keep=("ad_delivery_stop_time",)))


def build_regional_spend_vs_audience(budget: DataFrame, audience: DataFrame, parties: DataFrame, regions: DataFrame) -> DataFrame:
    """Budget shares beside audience shares, one row per listed party and region, also without data."""
    names = regions.select(F.collect_set("name")).scalar()
    grid = parties.select(F.col("advertiser_name").alias("party")).withColumn("region", F.explode(names))
    return (grid.join(budget.select("party", "region", "budget_share"), ["party", "region"], "left")
            .join(audience.select(F.col("advertiser_name").alias("party"), "region", F.col("percentage").alias("audience_share")), ["party", "region"], "left")
            .select("party", "region", "budget_share", "audience_share"))


def regional_spend_vs_audience(spark: SparkSession, root: str) -> DataFrame:
    """Each region's share of a party's reported regional budget beside its share of the party's audience."""
    parties, regions = read_table(spark, root, PARTIES), read_table(spark, root, REGIONS)
    reports = build_region_report_rows(read_table(spark, root, REGION_REPORTS), collect_rules(read_table(spark, root, PARTY_RULES)))
    return build_regional_spend_vs_audience(
        build_regional_budget_share(build_regional_spend(reports), parties), build_audience_by_region(read_table(spark, root, LIBRARY_ADS), regions), parties, regions)
