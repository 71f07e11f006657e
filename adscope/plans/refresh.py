"""The whole refresh: ingest, merge archives, compute every result table, store one bundle.

Layout under the output folder:

* ``library_archive/v=<time>/`` and ``search_archive/v=<time>/``: versioned
  archives.  Each refresh merges the new pulls or bundles into the latest
  version and writes a new one; a missing archive counts as empty.
* ``bundles/v=<time>/<table>/``: one folder per result table, plus
  ``_manifest/`` written last.  A bundle counts only once its manifest is
  committed, so readers never see a half-written bundle.

Result tables are computed from the archives and from each other as written
(read back from Parquet), so no table repeats the work of another.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.rules import collect_rules
from adscope.operators.library import derived_columns, prepare_archive
from adscope.operators.staging import cut_lineage
from adscope.plans import exposure
from adscope.plans import library_marts as lib
from adscope.plans import search_marts as search
from adscope.plans import snap_marts as snap
from adscope.plans import spend_marts as spend
from adscope.plans import text_marts as text
from adscope.plans import views
from adscope.plans.payer_networks import build_page_networks, build_payer_networks
from adscope.plans.pull_history import build_totals_as_of_each_pull
from adscope.plans.reach_summaries import build_reach_over_months, build_reach_summaries
from adscope.plans.reconciliation import build_reconciliation
from adscope.plans.term_history import build_top_terms_after_each_pull
from adscope.session import checkpoint_root
from adscope.sources import versioned
from adscope.sources.tables import (
    CREATIVE_STATS, LIBRARY_ADS, PARTIES, PARTY_RULES, REGION_REPORTS, REGIONS, SNAP_ADS, SPEND_REPORTS,
    STOP_TERMS, WEEKLY_SPEND, read_table,
)

MANIFEST = "_manifest"
#: What computes each table, called when the table is written: some start jobs of their own.
Builders = dict[str, Callable[[], DataFrame]]


def merge_archives(spark: SparkSession, root: str, out: str, refreshed_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Merge the new library pulls and search bundles into new archive versions."""
    archive = lib.update_ad_archive(read_table(spark, root, LIBRARY_ADS), f"{out}/library_archive", refreshed_at, derived_columns())
    search_ads = search.update_search_archive(read_table(spark, root, CREATIVE_STATS), f"{out}/search_archive",
                                              refreshed_at)
    return archive, search_ads


def marts_from_inputs(spark: SparkSession, root: str, archive: DataFrame, search_ads: DataFrame) -> Builders:
    """The result tables that are computed from the archives and the input tables."""
    def read(name: str) -> DataFrame:
        return read_table(spark, root, name)

    rules = collect_rules(read(PARTY_RULES))
    report_rows = spend.build_spend_report_rows(read(SPEND_REPORTS), rules)
    region_rows = spend.build_region_report_rows(read(REGION_REPORTS), rules)
    # The stored archive already holds one row per id with its parsed columns:
    # no table shuffles or parses it again.
    prepared = prepare_archive(archive, keep=lib.TEXT_KEYS + ("demographic_distribution", "region_distribution", "ad_delivery_stop_time"))
    return {
        "library_pulls": lambda: lib.build_ingested_pulls(read(LIBRARY_ADS)),
        "unique_ad_batches": lambda: lib.build_unique_ad_batches(archive, archive=prepared),
        "unique_ad_totals": lambda: lib.build_unique_ad_totals(archive, archive=prepared),
        "unique_ad_timeline": lambda: lib.build_unique_ad_timeline(archive, archive=prepared),
        "reach_by_unique_ad": lambda: lib.build_reach_by_unique_ad(archive, archive=prepared),
        "audience_by_gender": lambda: lib.build_audience_by_gender(archive, archive=prepared),
        "audience_by_age": lambda: lib.build_audience_by_age(archive, archive=prepared),
        "audience_by_region": lambda: lib.build_audience_by_region(archive, read(REGIONS), archive=prepared),
        "impressions_by_audience_group": lambda: exposure.build_impressions_by_audience_group(prepared),
        "running_ads_by_day": lambda: exposure.build_running_ads_by_day(prepared),
        "totals_as_of_each_pull": lambda: build_totals_as_of_each_pull(read(LIBRARY_ADS)),
        "top_terms_after_each_pull": lambda: build_top_terms_after_each_pull(read(LIBRARY_ADS), rules, read(STOP_TERMS)),
        "payer_networks": lambda: build_payer_networks(read(LIBRARY_ADS), cut_lineage(build_page_networks(read(LIBRARY_ADS))), rules),
        "reach_summaries": lambda: build_reach_summaries(archive, archive=prepared),
        "domestic_regions": lambda: lib.build_domestic_regions(archive, archive=prepared),
        "vanished_ads": lambda: lib.build_vanished_ads(archive),
        "snapshot_coverage": lambda: lib.build_snapshot_coverage(read(LIBRARY_ADS)),
        "decorated_unique_ad_totals": lambda: views.build_decorated_unique_ad_totals(archive, read(PARTIES), archive=prepared),
        "parties": lambda: read(PARTIES),
        "search_ads": lambda: search_ads,
        "weekly_spend": lambda: search.build_weekly_spend(read(WEEKLY_SPEND), search_ads),
        "gender_targeting_mix": lambda: search.build_targeting_mix(search_ads, "gender_targeting", search.gender_label(), False),
        "age_targeting_mix": lambda: search.build_targeting_mix(search_ads, "age_targeting", search.age_label(), True),
        "geo_targeting_mix": lambda: search.build_targeting_mix(search_ads, "geo_targeting_included", search.geo_label(), True),
        "advertiser_id_lookup": lambda: views.build_advertiser_id_lookup(archive, search_ads),
        "advertiser_directory": lambda: views.build_advertiser_directory(archive, search_ads),
        "snap_ads": lambda: snap.build_snap_ads(read(SNAP_ADS)),
        "spend_report_rows": lambda: report_rows,
        "region_report_rows": lambda: region_rows,
        "party_attribution": lambda: spend.build_party_attribution(read(LIBRARY_ADS), rules),
        "baseline_spend": lambda: spend.build_baseline_spend(report_rows),
        "daily_spend": lambda: spend.build_daily_spend(read(SPEND_REPORTS), rules),
        "reconcile_spend_reports": lambda: build_reconciliation(report_rows),
        "regional_spend": lambda: spend.build_regional_spend(region_rows),
        "top_words": lambda: text.build_top_words(archive, rules, read(STOP_TERMS)),
        "top_bigrams": lambda: text.build_top_bigrams(archive, rules, read(STOP_TERMS)),
    }


def marts_from_marts(stored: dict[str, DataFrame], parties: DataFrame) -> Builders:
    """The result tables that only need stored ones."""
    return {
        "cumulative_timeline": lambda: lib.build_cumulative_timeline(stored["unique_ad_timeline"]),
        "creative_totals": lambda: search.build_creative_totals(stored["search_ads"], stored["weekly_spend"]),
        "creative_timeline": lambda: search.build_creative_timeline(stored["search_ads"], stored["weekly_spend"]),
        "snap_daily_activity": lambda: snap.build_snap_daily_activity(stored["snap_ads"]),
        "cumulative_spend": lambda: spend.build_cumulative_spend(stored["baseline_spend"], stored["daily_spend"], parties),
        "regional_budget_share": lambda: spend.build_regional_budget_share(stored["regional_spend"], parties),
        "regional_cumulative_spend": lambda: spend.build_regional_cumulative_spend(stored["regional_spend"], parties),
        "gender_share_box_stats": lambda: views.build_gender_share_box_stats(stored["audience_by_gender"]),
        "age_share_box_stats": lambda: views.build_age_share_box_stats(stored["audience_by_age"]),
        "reach_box_stats": lambda: views.build_reach_box_stats(stored["reach_by_unique_ad"]),
        "reach_over_any_period": lambda: build_reach_over_months(stored["reach_summaries"]),
        "decorated_creative_totals": lambda: views.build_decorated_creative_totals(
            stored["search_ads"], stored["weekly_spend"], parties),
    }


def views_of_marts(stored: dict[str, DataFrame], parties: DataFrame, regions: DataFrame, rules: list[tuple[str, str]]) -> Builders:
    """Rankings and side-by-side tables of the stored totals."""
    library = stored["unique_ad_totals"]
    by_name = stored["creative_totals"].drop("advertiser_id").dropDuplicates(["advertiser_name"])
    return {
        "latest_reported_spend": lambda: spend.build_latest_reported_spend(stored["cumulative_spend"]),
        "reported_vs_estimated_spend": lambda: views.build_reported_vs_estimated(
            parties, spend.build_latest_reported_spend(stored["cumulative_spend"]), library),
        "regional_spend_vs_audience": lambda: exposure.build_regional_spend_vs_audience(
            stored["regional_budget_share"], stored["audience_by_region"], parties, regions),
        "party_platform_summary": lambda: views.build_party_platform_summary(parties, library, by_name),
        "snap_payer_totals": lambda: views.build_snap_payer_totals(stored["snap_ads"], rules, library, by_name),
        "ranked_ad_counts": lambda: views.build_ranked_ad_counts(library, by_name),
        "ranked_spend": lambda: views.build_ranked_spend(library, by_name),
        "ranked_impressions": lambda: views.build_ranked_impressions(library, by_name),
    }


def write_mart(spark: SparkSession, name: str, build: Callable[[], DataFrame], bundle: str,
               refreshed_at: dt.datetime) -> tuple[str, str, int]:
    """Write one result table into a bundle; returns its name, path and number of rows."""
    path = f"{bundle}/{name}"
    rows = build().withColumn("refreshed_at", F.lit(refreshed_at).cast("timestamp"))
    rows.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    # The row count comes from the Parquet footers just written.
    return name, path, spark.read.parquet(path).count()


def run_refresh(spark: SparkSession, root: str, out: str, refreshed_at: dt.datetime | None = None,
                parallel_writes: int = 4) -> str:
    """Run one refresh of the data folder ``root`` into ``out``; returns the bundle path.

    The result tables are written in three steps, each reading what the one
    before it stored. Within a step they are independent Spark jobs;
    up to ``parallel_writes`` of them are submitted at once so that small
    tables do not leave the cluster idle while a large one finishes.
    """
    refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    archive, search_ads = merge_archives(spark, root, out, refreshed_at)
    bundle = f"{out}/bundles/{versioned.new_version_name(refreshed_at)}"
    parties, regions = read_table(spark, root, PARTIES), read_table(spark, root, REGIONS)
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    entries, stored = [], {}
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for builders in (lambda: marts_from_inputs(spark, root, archive, search_ads),
                         lambda: marts_from_marts(stored, parties), lambda: views_of_marts(stored, parties, regions, rules)):
            written = list(pool.map(lambda item: write_mart(spark, *item, bundle, refreshed_at), builders().items()))
            stored |= {name: spark.read.parquet(path).drop("refreshed_at") for name, path, _ in written}
            entries += written
    manifest = spark.createDataFrame(entries, "mart string, path string, n_rows bigint").withColumn(
        "refreshed_at", F.lit(refreshed_at).cast("timestamp"))
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{bundle}/{MANIFEST}")
    return bundle


def latest_bundle(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The result tables of the newest committed bundle."""
    names = versioned.list_versions(spark, f"{out}/bundles", marker=f"{MANIFEST}/_SUCCESS")
    if not names:
        return {}
    bundle = f"{out}/bundles/{names[-1]}"
    manifest = spark.read.parquet(f"{bundle}/{MANIFEST}").collect()
    return {r["mart"]: spark.read.parquet(r["path"]) for r in manifest}


def refresh_folder(spark: SparkSession, root: str) -> str:
    """The shared folder that holds the archives and bundles of one data folder."""
    tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/adscope-refresh/{tag}"


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Run a refresh into the shared checkpoint folder; returns the bundle manifest."""
    bundle = run_refresh(spark, root, refresh_folder(spark, root))
    return spark.read.parquet(f"{bundle}/{MANIFEST}")
