"""Reading the input tables of one data folder.

A data folder holds one Parquet table per input (``library_ads.parquet``,
``creative_stats.parquet`` ...).  Reading is lazy: filters and column
selections made later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIBRARY_ADS = "library_ads"
CREATIVE_STATS = "creative_stats"
WEEKLY_SPEND = "advertiser_weekly_spend"
SNAP_ADS = "snap_ads"
SPEND_REPORTS = "spend_reports"
REGION_REPORTS = "region_reports"
REGIONS = "regions"
PARTIES = "parties"
PARTY_RULES = "party_rules"
STOP_TERMS = "stop_terms"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if name == LIBRARY_ADS and "pulled_at" in df.columns:
        # Pull times are instants; keep them as session-zone timestamps.
        df = df.withColumn("pulled_at", F.col("pulled_at").cast("timestamp"))
    return df
