"""Landed response pages of the ad library, merged into an archive of ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from adscope.operators.dedupe import latest_per_key
from adscope.plans.library_marts import ARCHIVE_COLUMNS
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.files import AD_SCHEMA, PAGE_SCHEMA
from adscope.sources.tables import LIBRARY_ADS, read_table

COLUMNS = [*ARCHIVE_COLUMNS, "demographic_distribution", "region_distribution"]
#: What decides between two rows of an ad: the later pull, then a page over the table, the later file, the later place.
ORDER = ["pulled_at", "file_name", "place"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add to pages their ``ads``, or the ``reason`` why a page can't be read."""
    # As the only element of a list, a page that is cut off or followed by more text is no valid JSON.
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), ArrayType(PAGE_SCHEMA))
    parsed = pages.withColumn("page", F.when(F.size(whole) == 1, whole[0]))
    # One entry that is no object would cost the whole list, so such a list is read entry by entry.
    entries = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<data:array<string>>>")[0]["data"]
    ads = F.coalesce(F.col("page.data"), F.when(F.col("page").isNotNull(), F.transform(entries, lambda e: F.from_json(e, AD_SCHEMA))))
    reason = F.when(F.col("page").isNull(), "not one JSON object").when(F.col("ads").isNull(), "no list of ads")
    return parsed.withColumn("ads", ads).select("file_name", "pulled_at", "ads", reason.alias("reason"))


def page_ads(parsed: DataFrame) -> DataFrame:
    """The ads of readable pages, with the file and the place in it that each came from."""
    ads = parsed.where("reason is null").select("file_name", "pulled_at", F.posexplode("ads").alias("place", "ad"))
    return ads.where("ad.id is not null").select(
        *[F.col("pulled_at") if c == "pulled_at" else F.col(f"ad.{c}").alias(c) for c in COLUMNS], "file_name", "place")


def merge_pages(library_ads: DataFrame, parsed: DataFrame, archive: DataFrame | None) -> DataFrame:
    """One row per ad over an archive, the library table and parsed pages: that of the latest pull."""
    library = library_ads.select(*COLUMNS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("place"))
    rows = library.unionByName(page_ads(parsed))
    if archive is not None:
        rows = rows.unionByName(archive.select(rows.columns))
    return latest_per_key(rows, ["id"], ORDER)


def merge_ad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly landed pages and the library table into the archive, and return its new version.

    Per ad the row of the latest pull wins whole. Unreadable pages go to a
    quarantine table with the reason. Pages are noted as taken once the archive
    holds them; a run stopped in between merges them again, which changes nothing.
    """
    folder = job_folder(spark, "landed_pages", root)
    pages = read_table(spark, root, "ad_pages").select("file_name", "pulled_at", "body")
    names = pages.select("file_name")
    taken = versioned.read_additions(spark, f"{folder}/taken", names.schema)
    if taken is not None:
        pages = pages.join(taken, "file_name", "left_anti")
    parsed = parse_pages(pages)
    archive = versioned.read_latest(spark, f"{folder}/archive")
    path = versioned.write_version(merge_pages(read_table(spark, root, LIBRARY_ADS), parsed, archive), f"{folder}/archive")
    versioned.append_new(parsed.where("reason is not null").select("file_name", "reason"), f"{folder}/quarantine", ["file_name"])
    versioned.append_new(pages.select("file_name"), f"{folder}/taken", ["file_name"])
    return spark.read.parquet(path).select(COLUMNS)
