"""Daily reported spend per party, maintained from a stream of report rows.

A streaming aggregation keeps per party and day the sum of amounts and the
counts needed for the censored-row count; its state lives in the
checkpoint, so rows of a day that arrive after later days still count.
Updated groups replace their rows in a versioned result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.columns import censored_amount, to_double
from adscope.functions.rules import collect_rules, rules_expression
from adscope.plans.spend_marts import report_date, report_kind
from adscope.sources.tables import PARTY_RULES, SPEND_REPORTS, read_table
from adscope.streaming.common import (
    read_state, replace_keys, run_available_now, table_stream, versioned_state_sink, work_folder,
)

STATE_SCHEMA = "party string, report_date date, total double, n_fifty bigint, n_amounts bigint, n_rows bigint"


def daily_partials(reports: DataFrame, rules: list[tuple[str, str]], since=presets.DAILY_REPORTS_SINCE,
                   estimate: float = presets.CENSORED_DAILY_ESTIMATE) -> DataFrame:
    text = F.coalesce(F.col("amount_spent_eur"), F.lit("0"))
    amount = F.when(censored_amount(text), F.lit(estimate)).otherwise(to_double(text))
    rows = (reports.select(report_date().alias("report_date"), report_kind().alias("kind"), amount.alias("amount"),
                           rules_expression(rules, "disclaimer").alias("party"))
            .where((F.col("kind") == "daily") & (F.col("report_date") >= F.lit(since))))
    return rows.groupBy("party", "report_date").agg(
        F.sum("amount").alias("total"), F.count_if(F.col("amount") == estimate).cast("bigint").alias("n_fifty"),
        F.count("amount").cast("bigint").alias("n_amounts"), F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def finish_daily(state: DataFrame) -> DataFrame:
    return state.select("party", "report_date", F.coalesce("total", F.lit(0.0)).alias("amount_spent_eur"),
                        F.when(F.col("n_amounts") == F.col("n_rows"), F.col("n_fifty")).alias("n_below_100"))


def stream_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per party after streaming every report row."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    folder = work_folder(spark, "daily_spend", root)
    partials = daily_partials(table_stream(spark, root, SPEND_REPORTS), rules)
    table = f"{folder}/daily"
    run_available_now(partials, versioned_state_sink(table, replace_keys(["party", "report_date"])),
                      f"{folder}/checkpoint")
    return finish_daily(read_state(spark, table, STATE_SCHEMA))
