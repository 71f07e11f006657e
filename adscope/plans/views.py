"""Cross-platform views and the dashboard query.

These read result tables (or build them on the fly) and return the rows a
dashboard chart or table would show: rankings, directories, side-by-side
summaries, box statistics, cumulative series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.rules import collect_rules, rules_expression
from adscope.operators.boxstats import box_stats
from adscope.operators.decorate import FALLBACK_COLORS, attach_advertiser_id, attach_attribute
from adscope.operators.library import ad_archive, batch_medians, measured, weighted_totals
from adscope.operators.dedupe import latest_per_key
from adscope.operators.reshape import recode_values
from adscope.operators.ranking import rank_in_groups
from adscope.operators.windows import running_totals
from adscope.plans import library_marts as lib
from adscope.plans import search_marts as search
from adscope.plans import spend_marts as spend
from adscope.plans.snap_marts import build_snap_ads
from adscope.sources.tables import (
    CREATIVE_STATS, LIBRARY_ADS, PARTIES, PARTY_RULES, SNAP_ADS, WEEKLY_SPEND, read_table,
)

# Public profile pages of an advertiser on each platform; ``{id}`` is replaced.
PROFILE_URLS = {
    "library": "https://www.facebook.com/ads/library/?active_status=all&view_all_page_id={id}",
    "search": "https://adstransparency.google.com/advertiser/{id}",
}


def _url(platform: str, id_col: str) -> F.Column:
    before, after = PROFILE_URLS[platform].split("{id}")
    return F.concat(F.lit(before), F.col(id_col), F.lit(after))


def _search_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ads = search.build_search_ads(read_table(spark, root, CREATIVE_STATS))
    weekly = search.build_weekly_spend(read_table(spark, root, WEEKLY_SPEND), ads)
    return ads, weekly


def _search_totals_by_name(spark: SparkSession, root: str) -> DataFrame:
    """creative_totals with one row per name (a name with two ids counts once)."""
    ads, weekly = _search_tables(spark, root)
    return search.build_creative_totals(ads, weekly).drop("advertiser_id").dropDuplicates(["advertiser_name"])


# --------------------------------------------------------------------------- directories

def build_advertiser_id_lookup(library_ads: DataFrame, search_ads: DataFrame) -> DataFrame:
    archive = latest_per_key(library_ads.select("id", "pulled_at", "page_name", "page_id"), ["id"], ["pulled_at"])
    library = (archive.groupBy("page_name").agg(F.min(F.col("page_id").cast("string")).alias("advertiser_id"))
               .select(F.lit("library").alias("platform"), F.col("page_name").alias("advertiser_name"),
                       "advertiser_id"))
    searched = search.search_ids(search_ads).select(F.lit("search").alias("platform"), "advertiser_name",
                                                    "advertiser_id")
    return library.unionByName(searched)


def advertiser_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One id per advertiser name on both platforms (two rows when a name carries two ids)."""
    ads = search.build_search_ads(read_table(spark, root, CREATIVE_STATS))
    return build_advertiser_id_lookup(read_table(spark, root, LIBRARY_ADS), ads)


def build_advertiser_directory(library_ads: DataFrame, search_ads: DataFrame) -> DataFrame:
    archive = latest_per_key(library_ads.select("id", "pulled_at", "page_id", "page_name"), ["id"], ["pulled_at"])
    library = (archive.groupBy("page_id")
               .agg(F.max(F.struct("pulled_at", "page_name")).alias("_last"),
                    F.count_distinct("id").cast("bigint").alias("n_ads"))
               .select(F.lit("library").alias("platform"), F.col("page_id").alias("advertiser_id"),
                       F.col("_last.page_name").alias("advertiser_name"), "n_ads",
                       _url("library", "page_id").alias("profile_url")))
    searched = (search_ads.groupBy("advertiser_id")
                .agg(F.max(F.struct("bundle_date", "advertiser_name")).alias("_last"),
                     F.count_distinct("ad_id").cast("bigint").alias("n_ads"))
                .select(F.lit("search").alias("platform"), "advertiser_id",
                        F.col("_last.advertiser_name").alias("advertiser_name"), "n_ads",
                        _url("search", "advertiser_id").alias("profile_url")))
    return library.unionByName(searched)


def advertiser_directory(spark: SparkSession, root: str) -> DataFrame:
    """Advertisers of both platforms with their ad counts and profile links."""
    ads = search.build_search_ads(read_table(spark, root, CREATIVE_STATS))
    return build_advertiser_directory(read_table(spark, root, LIBRARY_ADS), ads)


# --------------------------------------------------------------------------- decorated totals

def build_decorated_unique_ad_totals(library_ads: DataFrame, parties: DataFrame,
                                     fallback=FALLBACK_COLORS, archive: DataFrame | None = None) -> DataFrame:
    """Unique-ad totals with each advertiser's colour and library id.

    Listed parties keep their colour; other advertisers get a fallback colour
    fixed by their name.  The id is the smallest page id of the name in the
    archive; totals and ids come from the same archive, so the pulls are
    shuffled once.
    """
    archive = ad_archive(library_ads) if archive is None else archive
    totals = weighted_totals(batch_medians(measured(archive))).select("advertiser_name", "n", *lib.RANGE_COLUMNS)
    ids = (archive.groupBy("page_name").agg(F.min("page_id").alias("advertiser_id"))
           .select(F.lit("library").alias("platform"), F.col("page_name").alias("advertiser_name"), "advertiser_id"))
    out = attach_attribute(totals, parties, "advertiser_name", "color", fallback)
    return attach_advertiser_id(out, ids, "library").select(
        "advertiser_name", "advertiser_id", "color", "n", *lib.RANGE_COLUMNS)


def decorated_unique_ad_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser: unique-ad totals with colour and library id, as dashboards show them."""
    return build_decorated_unique_ad_totals(read_table(spark, root, LIBRARY_ADS), read_table(spark, root, PARTIES))


def build_decorated_creative_totals(search_ads: DataFrame, weekly: DataFrame, parties: DataFrame,
                                    fallback=FALLBACK_COLORS) -> DataFrame:
    """Search-platform totals with each advertiser's colour (listed, else a fallback fixed by the name)."""
    totals = search.build_creative_totals(search_ads, weekly)
    return attach_attribute(totals, parties, "advertiser_name", "color", fallback).select(
        "advertiser_name", "advertiser_id", "color", *[c for c in totals.columns if c not in ("advertiser_name",
                                                                                            "advertiser_id")])


def decorated_creative_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per search advertiser and id: creative totals with colour, as dashboards show them."""
    ads, weekly = _search_tables(spark, root)
    return build_decorated_creative_totals(ads, weekly, read_table(spark, root, PARTIES))


# --------------------------------------------------------------------------- side by side

def build_party_platform_summary(parties: DataFrame, library_totals: DataFrame, search_totals: DataFrame) -> DataFrame:
    lib_t = library_totals.select(F.col("advertiser_name").alias("party"), F.col("n").alias("library_n"),
                                  F.col("spend_range_min").alias("library_spend_min"),
                                  F.col("spend_range_max").alias("library_spend_max"))
    srch = search_totals.select(F.col("advertiser_name").alias("party"), F.col("n").alias("search_n"),
                                F.col("spend_range_min").alias("search_spend_min"),
                                F.col("spend_range_max").alias("search_spend_max"))
    return (parties.select(F.col("advertiser_name").alias("party"), "color")
            .join(lib_t, "party", "left").join(srch, "party", "left")
            .select("party", "color", "library_n", "library_spend_min", "library_spend_max",
                    "search_n", "search_spend_min", "search_spend_max"))


def party_platform_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listed party: library and search ad counts and spend ranges side by side."""
    return build_party_platform_summary(read_table(spark, root, PARTIES),
                                        lib.unique_ad_totals(spark, root),
                                        _search_totals_by_name(spark, root))


def build_reported_vs_estimated(parties: DataFrame, latest: DataFrame, library_totals: DataFrame) -> DataFrame:
    reported = latest.groupBy("party").agg(F.min_by("cum_spent", "rank").alias("reported"))
    est = library_totals.select(F.col("advertiser_name").alias("party"), F.col("spend_range_min").alias("est_min"),
                                F.col("spend_range_max").alias("est_max"))
    inside = (F.col("est_min") <= F.col("reported")) & (F.col("reported") <= F.col("est_max"))
    return (parties.select(F.col("advertiser_name").alias("party"))
            .join(reported, "party", "left").join(est, "party", "left")
            .select("party", "reported", "est_min", "est_max", inside.alias("within_range")))


def reported_vs_estimated_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per listed party: latest cumulative reported spend beside the library range estimate."""
    return build_reported_vs_estimated(read_table(spark, root, PARTIES),
                                       spend.latest_reported_spend(spark, root),
                                       lib.unique_ad_totals(spark, root))


def build_snap_payer_totals(snap_ads: DataFrame, rules: list[tuple[str, str]], library_totals: DataFrame,
                            search_totals: DataFrame) -> DataFrame:
    """Totals per short-video payer beside those of advertisers with exactly that name; no payer is left out."""
    payers = snap_ads.groupBy("paying_advertiser_name").agg(
        F.count(F.lit(1)).alias("n_ads"), F.sum("impressions").alias("impressions"),
        F.count_if(F.col("impressions").isNull()).alias("n_unknown"))
    payers = payers.withColumn("party", rules_expression(rules, "paying_advertiser_name"))
    for platform, totals in (("library", library_totals), ("search", search_totals)):
        payers = payers.join(totals.select(
            F.col("advertiser_name").alias("paying_advertiser_name"), F.col("n").alias(f"{platform}_n"),
            *[F.col(f"impressions_range_{b}").alias(f"{platform}_impressions_{b}") for b in ("min", "max")]),
            "paying_advertiser_name", "left")
    return payers.select("paying_advertiser_name", "party", "n_ads", "impressions", "n_unknown",
                         *[f"{p}_{c}" for p in ("library", "search") for c in ("n", "impressions_min", "impressions_max")])


def snap_payer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per short-video payer: ads, impressions and party, beside its library and search totals."""
    return build_snap_payer_totals(
        build_snap_ads(read_table(spark, root, SNAP_ADS)), collect_rules(read_table(spark, root, PARTY_RULES)),
        lib.unique_ad_totals(spark, root), _search_totals_by_name(spark, root))


# --------------------------------------------------------------------------- rankings

def _ranked(rows: DataFrame, advertisers: Sequence[str] | None = None, drop_nulls: bool = False) -> DataFrame:
    if advertisers is not None:
        rows = rows.where(F.col("advertiser_name").isin(list(advertisers)))
    if drop_nulls:
        rows = rows.where(F.col("value").isNotNull())
    # Ranks within platform come from a distributed sort, so the number of
    # advertisers never has to fit one task.
    order = [F.col("value").desc_nulls_last(), F.col("advertiser_name").asc_nulls_first()]
    return rank_in_groups(rows, ["platform"], order).withColumn("rank", F.col("rank").cast("int"))


def build_ranked_ad_counts(library_totals: DataFrame, search_totals: DataFrame,
                           advertisers: Sequence[str] | None = None) -> DataFrame:
    rows = (library_totals.select(F.lit("library").alias("platform"), "advertiser_name", F.col("n").alias("value"))
            .unionByName(search_totals.select(F.lit("search").alias("platform"), "advertiser_name",
                                              F.col("n").alias("value"))))
    return _ranked(rows, advertisers).withColumnRenamed("value", "n")


def ranked_ad_counts(spark: SparkSession, root: str, advertisers: Sequence[str] | None = None) -> DataFrame:
    """Advertisers of both platforms ranked by their number of (unique) ads."""
    return build_ranked_ad_counts(lib.unique_ad_totals(spark, root), _search_totals_by_name(spark, root),
                                  advertisers)


def build_ranked_spend(library_totals: DataFrame, search_totals: DataFrame, bound: str = "min",
                       advertisers: Sequence[str] | None = None) -> DataFrame:
    if bound not in ("min", "max"):
        raise ValueError("bound must be 'min' or 'max'")
    rows = (library_totals.select(F.lit("library").alias("platform"), "advertiser_name",
                                  F.col(f"spend_range_{bound}").alias("value"))
            .unionByName(search_totals.select(F.lit("search").alias("platform"), "advertiser_name",
                                              F.col("spend_eur").alias("value"))))
    return _ranked(rows, advertisers)


def ranked_spend(spark: SparkSession, root: str, bound: str = "min",
                 advertisers: Sequence[str] | None = None) -> DataFrame:
    """Advertisers ranked by spend: a bound of the library estimate, reported search spend."""
    return build_ranked_spend(lib.unique_ad_totals(spark, root), _search_totals_by_name(spark, root), bound,
                              advertisers)


def build_ranked_impressions(library_totals: DataFrame, search_totals: DataFrame, bound: str = "min",
                             advertisers: Sequence[str] | None = None) -> DataFrame:
    if bound not in ("min", "max"):
        raise ValueError("bound must be 'min' or 'max'")
    col = f"impressions_range_{bound}"
    rows = (library_totals.select(F.lit("library").alias("platform"), "advertiser_name", F.col(col).alias("value"))
            .unionByName(search_totals.select(F.lit("search").alias("platform"), "advertiser_name",
                                              F.col(col).alias("value"))))
    return _ranked(rows, advertisers, drop_nulls=True)


def ranked_impressions(spark: SparkSession, root: str, bound: str = "min",
                       advertisers: Sequence[str] | None = None) -> DataFrame:
    """Advertisers ranked by a bound of their impression range; null ranges dropped."""
    return build_ranked_impressions(lib.unique_ad_totals(spark, root), _search_totals_by_name(spark, root), bound,
                                    advertisers)


# --------------------------------------------------------------------------- distributions

def build_gender_share_box_stats(by_gender: DataFrame, method: str = "hinges") -> DataFrame:
    rows = by_gender.where(F.col("gender").isin("male", "female"))
    return box_stats(rows, ["advertiser_name", "gender"], "percentage", method)


def gender_share_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of unique-ad audience shares per advertiser, male and female."""
    return build_gender_share_box_stats(
        lib.build_audience_by_gender(read_table(spark, root, LIBRARY_ADS), texts=False))


def build_age_share_box_stats(by_age: DataFrame, method: str = "hinges") -> DataFrame:
    return box_stats(by_age, ["advertiser_name", "age"], "percentage", method)


def age_share_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of unique-ad audience shares per advertiser and age band."""
    return build_age_share_box_stats(
        lib.build_audience_by_age(read_table(spark, root, LIBRARY_ADS), texts=False))


def build_reach_box_stats(reach: DataFrame, method: str = "hinges") -> DataFrame:
    logged = reach.select("advertiser_name",
                          F.when(F.col("potential_reach_min") > 0, F.log10("potential_reach_min")).alias("v"))
    return box_stats(logged, ["advertiser_name"], "v", method)


def reach_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of log10 unique-ad potential reach per advertiser."""
    return build_reach_box_stats(lib.build_reach_per_batch(read_table(spark, root, LIBRARY_ADS)))


# --------------------------------------------------------------------------- dashboard query

METRICS = ("ads", "spend", "impressions", "reported_spend", "gender", "age", "geo", "reach")


def build_metric_view(spark: SparkSession, root: str, platform: str, metric: str, view: str,
                      bound: str = "min", advertisers: Sequence[str] | None = None) -> DataFrame:
    """The rows a dashboard chart shows for a platform, metric, view, bound and advertisers.

    Views: ``ranked`` (one value per advertiser, ranked), ``cumulative``
    (running totals over time), ``latest`` (reported spend on each party's
    last day), ``distribution`` (box statistics or shares).  An unknown
    combination raises ``ValueError``.
    """
    if bound not in ("min", "max"):
        raise ValueError("bound must be 'min' or 'max'")
    key = (platform, metric, view)

    def keep(df: DataFrame, col: str = "advertiser_name") -> DataFrame:
        return df if advertisers is None else df.where(F.col(col).isin(list(advertisers)))

    if key in (("library", "ads", "ranked"), ("search", "ads", "ranked")):
        return ranked_ad_counts(spark, root, advertisers).where(F.col("platform") == platform)
    if key in (("library", "spend", "ranked"), ("search", "spend", "ranked")):
        return ranked_spend(spark, root, bound, advertisers).where(F.col("platform") == platform)
    if key in (("library", "impressions", "ranked"), ("search", "impressions", "ranked")):
        return ranked_impressions(spark, root, bound, advertisers).where(F.col("platform") == platform)
    if platform == "library" and view == "cumulative" and metric in ("ads", "spend", "impressions"):
        col = {"ads": "n", "spend": f"spend_range_{bound}", "impressions": f"impressions_range_{bound}"}[metric]
        timeline = keep(lib.unique_ad_timeline(spark, root))
        return running_totals(timeline.select("advertiser_name", "date_range_start", F.col(col).alias("value")),
                              ["advertiser_name"], ["date_range_start"], ["value"])
    if platform == "search" and view == "cumulative" and metric in ("ads", "spend", "impressions"):
        col = {"ads": "n", "spend": "spend_eur", "impressions": f"impressions_range_{bound}"}[metric]
        ads, weekly = _search_tables(spark, root)
        # A name with two ids has two spend rows in a week, and its ads on both.
        timeline = keep(search.build_creative_timeline(ads, weekly)).groupBy("advertiser_name", "date_range_start").agg(
            (F.sum(col) if metric == "spend" else F.max(col)).alias(col))
        return running_totals(timeline.select("advertiser_name", "date_range_start", F.col(col).alias("value")),
                              ["advertiser_name"], ["date_range_start"], ["value"])
    if key == ("library", "reported_spend", "latest"):
        return spend.build_latest_reported_spend(keep(spend.cumulative_spend(spark, root), "party"))
    if key == ("library", "reported_spend", "cumulative"):
        return keep(spend.cumulative_spend(spark, root).where(F.col("type") == "after"), "party")
    if key == ("library", "gender", "distribution"):
        return keep(gender_share_box_stats(spark, root))
    if key == ("library", "age", "distribution"):
        return keep(age_share_box_stats(spark, root))
    if key == ("library", "geo", "distribution"):
        return keep(lib.audience_by_region(spark, root))
    if key == ("library", "reach", "distribution"):
        return keep(reach_box_stats(spark, root))
    if key == ("search", "gender", "distribution"):
        return keep(search.gender_targeting_mix(spark, root))
    if key == ("search", "age", "distribution"):
        mix = search.age_targeting_mix(spark, root)
        return keep(mix.withColumn("age_targeting", recode_values("age_targeting", presets.COMPACT_AGES)))
    if key == ("search", "geo", "distribution"):
        return keep(search.geo_targeting_mix(spark, root).where(F.col("n") != 0))
    raise ValueError(f"no view for platform={platform!r}, metric={metric!r}, view={view!r}")


def metric_view(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard default: cumulative lower-bound library spend per advertiser over time."""
    return build_metric_view(spark, root, "library", "spend", "cumulative", "min")


