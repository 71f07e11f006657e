"""Pages that common payers connect, and what each such network advertised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.columns import to_fraction
from adscope.functions.rules import collect_rules
from adscope.operators.aggregates import exact_sum
from adscope.operators.components import connected_groups
from adscope.operators.dedupe import latest_per_key
from adscope.plans.spend_marts import build_party_attribution
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.tables import LIBRARY_ADS, PARTY_RULES, read_table


def build_page_networks(library_ads: DataFrame) -> DataFrame:
    """Every page with its network: the pages that share a payer with it, directly or through others.

    Payers are compared without case and outer spaces; a missing or blank one connects nothing.
    """
    payer = F.lower(F.trim("funding_entity"))
    pages = library_ads.select("page_id", F.when(payer != "", payer).alias("payer")).distinct()
    return connected_groups(pages, "page_id", "payer", "network_id")


def build_payer_networks(library_ads: DataFrame, page_networks: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Per network its pages, the parties its payers point to, and its ads with their spend as last pulled."""
    parties = (build_party_attribution(library_ads, rules).join(page_networks, "page_id").groupBy("network_id")
               .agg(F.array_sort(F.collect_set("party")).alias("parties")))
    pulls = library_ads.select("id", "pulled_at", "page_id", to_fraction("spend.lower_bound").alias("low"), to_fraction("spend.upper_bound").alias("high"))
    # Ads are added up by page before they meet the networks.
    by_page = latest_per_key(pulls, ["id"], ["pulled_at"]).groupBy("page_id").agg(
        F.count("*").alias("n_ads"), exact_sum("low").alias("low"), exact_sum("high").alias("high"))
    totals = (page_networks.join(by_page, "page_id", "left").groupBy("network_id")
              .agg(F.count("*").alias("n_pages"), F.coalesce(F.sum("n_ads"), F.lit(0)).alias("n_ads"),
                   *[F.coalesce(exact_sum(c), F.lit(0.0)).alias(name) for c, name in (("low", "spend_min"), ("high", "spend_max"))]))
    return totals.join(parties, "network_id").select("network_id", "n_pages", "parties", "n_ads", "spend_min", "spend_max")


def payer_networks(spark: SparkSession, root: str) -> DataFrame:
    """Networks of pages with common payers, to see who advertises behind several pages; each page's network is stored."""
    library_ads = read_table(spark, root, LIBRARY_ADS)
    stored = versioned.write_version(build_page_networks(library_ads), job_folder(spark, "payer_networks", root))
    return build_payer_networks(library_ads, spark.read.parquet(stored).drop("refreshed_at"), collect_rules(read_table(spark, root, PARTY_RULES)))
