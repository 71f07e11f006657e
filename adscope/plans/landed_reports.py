"""Landed spend report files of all kinds as one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.columns import censored_amount, to_double
from adscope.functions.rules import collect_rules, rules_expression
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.files import parse_report_files
from adscope.sources.tables import PARTY_RULES, read_table

HEADERS = ("Page ID", "Page name", "Disclaimer", "Amount spent (EUR)")


def describe_report_files(files: DataFrame) -> DataFrame:
    """Add to report files their date, kind and region, all from the name, and the ``reason`` why one can't be used."""
    name, header = F.col("file_name"), F.split("body", "\r?\n")[0]
    kind = (F.when(name.contains("_last_90_days_"), "90_days").when(name.contains("_yesterday_advertisers"), "daily")
            .when(name.contains("_yesterday_"), "region"))
    region = F.try_url_decode(F.regexp_extract(name, r"_yesterday_(.*)\.csv", 1))
    described = files.withColumns({
        "report_date": F.try_to_date(F.regexp_extract(name, r"\d{4}-\d{2}-\d{2}", 0)), "kind": kind,
        "region": F.when(kind == "region", region)})
    return described.withColumn("reason", F.concat_ws(
        ",", F.when(F.col("report_date").isNull(), "no date"), F.when(F.col("kind").isNull(), "no kind"),
        *[F.when(~F.coalesce(header.contains(h), F.lit(False)), f"no column {h}") for h in HEADERS]))


def typed_rows(files: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """The rows of described report files that can be used."""
    good = files.where("reason = ''")
    rows = parse_report_files(good).join(good.select("file_name", "report_date", "kind", "region"), "file_name")
    amount = F.col("amount_spent_eur")
    return rows.select(
        "file_name", "report_date", "kind", "region", "page_id", "page_name", "disclaimer",
        F.when(~censored_amount(amount), to_double(amount)).alias("amount_eur"), censored_amount(amount).alias("censored"),
        rules_expression(rules, "disclaimer").alias("party"))


def load_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Add the rows of newly landed report files to the typed table, by report date, and return it.

    Files without a date, a kind or one of the needed columns go to a quarantine
    table with the reason. Each file is taken once, also after a stopped run.
    """
    folder = job_folder(spark, "landed_reports", root)
    files = describe_report_files(read_table(spark, root, "report_files"))
    typed = typed_rows(files, collect_rules(read_table(spark, root, PARTY_RULES)))
    versioned.append_new(files.where("reason != ''").select("file_name", "reason"), f"{folder}/quarantine", ["file_name"])
    return versioned.append_new(typed, f"{folder}/rows", ["file_name"], ["report_date"])
