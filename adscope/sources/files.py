"""Readers for landed export files: ad-library response pages and report CSVs.

The platforms deliver ads as JSON response pages (``{"data": [ad, ...],
"paging": {...}}``) and spend reports as CSV files whose names carry the
report date, kind and region.  Both are read with a fixed schema, so a
mistyped field becomes null instead of failing the file, and the file name
travels with every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_RANGE = StructType([StructField("lower_bound", StringType()), StructField("upper_bound", StringType())])

# Fields of one ad in a response page.
AD_SCHEMA = StructType([
    StructField("id", StringType()), StructField("page_id", StringType()), StructField("page_name", StringType()),
    StructField("funding_entity", StringType()), StructField("currency", StringType()),
    StructField("ad_creation_time", StringType()), StructField("ad_delivery_start_time", StringType()),
    StructField("ad_delivery_stop_time", StringType()), StructField("ad_creative_body", StringType()),
    StructField("ad_creative_link_title", StringType()), StructField("ad_creative_link_caption", StringType()),
    StructField("ad_creative_link_description", StringType()), StructField("ad_snapshot_url", StringType()),
    StructField("spend", _RANGE), StructField("impressions", _RANGE), StructField("potential_reach", _RANGE),
    StructField("publisher_platforms", ArrayType(StringType())),
    StructField("demographic_distribution", ArrayType(StructType([
        StructField("percentage", StringType()), StructField("age", StringType()),
        StructField("gender", StringType())]))),
    StructField("region_distribution", ArrayType(StructType([
        StructField("percentage", StringType()), StructField("region", StringType())]))),
])

PAGE_SCHEMA = StructType([
    StructField("data", ArrayType(AD_SCHEMA)),
    StructField("paging", StructType([StructField("next", StringType())])),
])

REPORT_COLUMNS = ["file_name", "page_id", "page_name", "disclaimer", "amount_spent_eur",
                  "number_of_ads_in_library"]


def read_ad_pages(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """One row per ad of every response page under ``path``, as library_ads rows.

    ``pulled_at`` is the modification time of the page file (when it was
    landed).  Pages are whole JSON documents, one per file.
    """
    pages = (spark.read.schema(PAGE_SCHEMA).option("multiLine", "true").option("mode", "PERMISSIVE")
             .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").json(path))
    rows = pages.select(F.col("_metadata.file_modification_time").alias("pulled_at"), F.inline("data"))
    return rows.select("id", "pulled_at", *[f.name for f in AD_SCHEMA.fields if f.name != "id"])


def parse_report_files(files: DataFrame) -> DataFrame:
    """Rows of report files given as ``file_name`` and ``body``, matched to columns by header name.

    Names count in snake case (``Amount spent (EUR)`` is ``amount_spent_eur``), in
    any order; a column that a file lacks is null. Every value stays text, and an
    empty field is null. A byte-order mark and either kind of line end are taken;
    fields hold no line breaks.
    """
    lines = F.split(F.regexp_replace("body", "^\uFEFF", ""), "\r?\n")
    # As many columns as the longest header has; commas in quotes count too, which does no harm.
    width = max(1, files.agg(F.max(F.size(F.split(lines[0], ",")))).first()[0] or 1)
    schema = ", ".join(f"c{i} string" for i in range(width))

    def fields(line: str) -> F.Column:
        row = F.from_csv(line, schema, {"escape": '"'})
        return F.array(*[row[f"c{i}"] for i in range(width)])

    rows = (files.select("file_name", lines.alias("lines"))
            .select("file_name", F.col("lines")[0].alias("header"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"))
            .where("trim(line) != ''").select("file_name", fields("header").alias("names"), fields("line").alias("fields")))
    names = F.transform("names", lambda n: F.regexp_replace(F.lower(F.trim(n)), "[^a-z0-9]+", "_"))
    names = F.transform(names, lambda n: F.coalesce(F.trim(n, F.lit("_")), F.lit("")))
    rows = rows.withColumn("names", names)
    return rows.select("file_name", *[
        F.get("fields", (F.array_position("names", c) - 1).cast("int")).alias(c) for c in REPORT_COLUMNS[1:]])


def read_report_csvs(spark: SparkSession, path: str, pattern: str = "*advertisers*.csv") -> DataFrame:
    """Rows of the spend report CSV files under ``path`` whose names match ``pattern``.

    ``file_name`` is the name of the file a row came from; the other columns are
    found by their header names, so files may order them differently.
    """
    files = (spark.read.option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").text(path, wholetext=True))
    return parse_report_files(files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")))


def read_region_report_csvs(spark: SparkSession, path: str, pattern: str = "*_yesterday_*.csv") -> DataFrame:
    """Rows of the regional report CSV files under ``path``.

    The region is the part of the file name after ``_yesterday_``.  Spark
    reports file names URL-encoded (a space becomes ``%20``); the regional
    jobs decode the region.
    """
    return read_report_csvs(spark, path, pattern).drop("number_of_ads_in_library")
