"""Regional budget shares per listed party, kept current from a stream of regional rows.

Censored amounts are imputed by a function of the row's file name and page
id, so re-delivered rows give the same value.  A streaming aggregation keeps
the spend per party and region; shares are derived from that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.rules import collect_rules
from adscope.plans.spend_marts import build_region_report_rows, build_regional_budget_share, build_regional_spend
from adscope.sources.tables import PARTIES, PARTY_RULES, REGION_REPORTS, read_table
from adscope.streaming.common import (
    read_state, replace_keys, run_available_now, table_stream, versioned_state_sink, work_folder,
)

STATE_SCHEMA = "party string, region string, amount_spent_eur double"


def stream_regional_budget_share(spark: SparkSession, root: str) -> DataFrame:
    """Regional budget shares after streaming every regional report row."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    parties = read_table(spark, root, PARTIES)
    folder = work_folder(spark, "regional_share", root)
    # A page is in a report once, so a second row for it is a repeated delivery.
    delivered = table_stream(spark, root, REGION_REPORTS).dropDuplicates(["file_name", "page_id"])
    rows = build_regional_spend(build_region_report_rows(delivered, rules))
    listed = rows.join(parties.select(F.col("advertiser_name").alias("party")), "party", "left_semi")
    sums = listed.groupBy("party", "region").agg(F.sum("amount_spent_eur").alias("amount_spent_eur"))
    table = f"{folder}/sums"
    run_available_now(sums, versioned_state_sink(table, replace_keys(["party", "region"])), f"{folder}/checkpoint")
    state = read_state(spark, table, STATE_SCHEMA)
    # The stored sums are already per party and region; the batch operator
    # completes the grid and derives the shares.
    as_rows = state.select("party", "region", F.lit(None).cast("date").alias("report_date"),
                           F.coalesce("amount_spent_eur", F.lit(0.0)).alias("amount_spent_eur"))
    return build_regional_budget_share(as_rows, parties)
