"""Ad-library result tables: unique-ad totals, timelines, reach and audiences."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.columns import SHARE_DECIMAL, day_from_text, to_double, to_exact_share, to_fraction
from adscope.operators.aggregates import all_present, strict_mean, strict_median, strict_sum
from adscope.operators.completion import complete_dates, null_safe_join
from adscope.operators.dedupe import latest_per_key
from adscope.operators.library import (
    DESCRIPTOR_COLUMNS, ad_archive, assign_batches, batch_medians, dated, excluded_cell,
    measured, region_cells, weighted_totals,
)
from adscope.operators.ranking import global_rank, middle_values
from adscope.operators.staging import cut_lineage
from adscope.operators.windows import running_totals
from adscope.session import job_folder
from adscope.sources import versioned
from adscope.sources.tables import LIBRARY_ADS, REGIONS, read_table

# Batch key texts carried through the archive when a table shows them.
TEXT_KEYS = ("ad_creative_body", "ad_creative_link_title")

RANGE_COLUMNS = ["spend_range_min", "spend_range_mid", "spend_range_max",
                 "impressions_range_min", "impressions_range_mid", "impressions_range_max",
                 "potential_reach_min"]


# --------------------------------------------------------------------------- ingest

def build_ingested_pulls(library_ads: DataFrame) -> DataFrame:
    """Typed, validated pulls: one row per distinct (id, pulled_at).

    ``is_valid`` is false when the start day or the spend lower bound is
    missing, or a demographic or region share is not a number in [0, 1].
    """
    def bad_share(arr: str) -> F.Column:
        return F.coalesce(F.exists(F.col(arr), lambda x: ~F.coalesce(
            to_fraction(x["percentage"]).between(0.0, 1.0), F.lit(False))), F.lit(False))

    typed = library_ads.select(
        "id", "pulled_at",
        F.col("page_id").alias("advertiser_id"), F.col("page_name").alias("advertiser_name"),
        "funding_entity",
        day_from_text("ad_delivery_start_time").alias("start_day"),
        day_from_text("ad_creation_time").alias("created_day"),
        day_from_text("ad_delivery_stop_time").alias("stop_day"),
        to_double(F.col("spend.lower_bound")).alias("spend_lower"),
        to_double(F.col("spend.upper_bound")).alias("spend_upper"),
        to_double(F.col("impressions.lower_bound")).alias("impressions_lower"),
        to_double(F.col("impressions.upper_bound")).alias("impressions_upper"),
        to_double(F.col("potential_reach.lower_bound")).alias("reach_lower"),
        to_double(F.col("potential_reach.upper_bound")).alias("reach_upper"),
        "demographic_distribution", "region_distribution",
        bad_share("demographic_distribution").alias("_bad_demo"),
        bad_share("region_distribution").alias("_bad_region"),
    )
    typed = latest_per_key(typed, ["id", "pulled_at"], [])
    reason = F.concat_ws(",",
                         F.when(F.col("start_day").isNull(), F.lit("start_day")),
                         F.when(F.col("spend_lower").isNull(), F.lit("spend_lower")),
                         F.when(F.col("_bad_demo"), F.lit("demographic_share")),
                         F.when(F.col("_bad_region"), F.lit("region_share")))
    return (typed.withColumn("invalid_reason", F.when(reason != "", reason))
                 .withColumn("is_valid", F.col("invalid_reason").isNull())
                 .drop("_bad_demo", "_bad_region"))


INGEST_COLUMNS = ["id", "pulled_at", "advertiser_id", "advertiser_name", "funding_entity", "start_day",
                  "created_day", "stop_day", "spend_lower", "spend_upper", "impressions_lower",
                  "impressions_upper", "reach_lower", "reach_upper", "is_valid"]


def ingest_library_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Add new pulls of the ad library to the cleaned table, and return it: one row per ad id and pull.

    Invalid rows are also added to a quarantine table, with the reason. Each run
    takes only pulls that the tables don't hold yet, so one that follows a
    stopped run neither loses nor doubles any.
    """
    folder, keys = job_folder(spark, "library_pulls", root), ["id", "pulled_at"]
    rows = build_ingested_pulls(read_table(spark, root, LIBRARY_ADS))
    cleaned = versioned.append_new(rows.drop("invalid_reason"), f"{folder}/cleaned", keys)
    versioned.append_new(rows.where(~F.col("is_valid")), f"{folder}/quarantine", keys)
    return cleaned.select(*INGEST_COLUMNS)


def write_ingested_pulls(ingested: DataFrame, out: str, quarantine: str, refreshed_at=None) -> tuple[str, str]:
    """Write valid rows to ``out`` and invalid rows, with the reason, to ``quarantine``.

    Each run writes a new committed version of both tables (valid rows
    partitioned by pull day), stamped with the same refresh time; earlier
    versions are never touched.  A stopped run leaves no committed version,
    so re-running neither loses nor doubles pulls.  Returns both paths.
    """
    refreshed_at = refreshed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    staged = ingested.withColumn("pull_day", F.to_date("pulled_at"))
    good = versioned.write_version(staged.where("is_valid").drop("invalid_reason"), out, refreshed_at,
                                   partition_by=["pull_day"])
    bad = versioned.write_version(staged.where(~F.col("is_valid")), quarantine, refreshed_at)
    return good, bad


# --------------------------------------------------------------------------- archive

ARCHIVE_COLUMNS = ["id", "pulled_at", "page_id", "page_name", "funding_entity", "ad_delivery_start_time",
                   "ad_creative_body", "ad_creative_link_title", "spend", "impressions", "potential_reach"]


def build_ad_archive(pulls: DataFrame, archive: DataFrame | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Upsert pulls into an archive: per id the row of the latest pull wins whole."""
    cols = columns or ARCHIVE_COLUMNS
    fresh = pulls.select(*cols)
    both = fresh if archive is None else archive.select(*cols).unionByName(fresh)
    return latest_per_key(both, ["id"], ["pulled_at"])


def update_ad_archive(pulls: DataFrame, archive_root: str, refreshed_at=None, derived: Sequence[Column] = ()) -> DataFrame:
    """Merge ``pulls`` into the latest version under ``archive_root`` and write a new version.

    The merge reads the newest committed version (none counts as empty) and
    writes the result as a new version folder stamped with ``refreshed_at``;
    nothing is overwritten, so a stopped run leaves the previous version as
    the current one and a re-run produces the same archive.  ``derived`` columns
    are computed from the merged rows and stored beside them.  Returns the new
    version as read back from storage.
    """
    spark = pulls.sparkSession
    current = versioned.read_latest(spark, archive_root)
    merged = build_ad_archive(pulls, None if current is None else current.drop("refreshed_at"),
                              columns=pulls.columns)
    path = versioned.write_version(merged.select("*", *derived), archive_root, refreshed_at)
    return spark.read.parquet(path).drop("refreshed_at")


def merge_ad_archive(spark: SparkSession, root: str) -> DataFrame:
    """Merge every pull of the library table into the stored ad archive, and return its new version."""
    pulls = read_table(spark, root, LIBRARY_ADS).select(*ARCHIVE_COLUMNS)
    return update_ad_archive(pulls, job_folder(spark, "ad_archive", root)).select(*ARCHIVE_COLUMNS)


# --------------------------------------------------------------------------- unique ads

def _archive(library_ads: DataFrame, archive: DataFrame | None, keep: tuple[str, ...] = (),
             cut: bool = False) -> DataFrame:
    """The prepared archive given by the caller, else one built from the pulls.

    A caller that already stores the archive (the refresh) passes it through
    :func:`prepare_archive`, which saves the keep-latest shuffle.  With
    ``cut`` a freshly built archive is checkpointed, for tables that read it
    from several branches.
    """
    if archive is not None:
        return archive
    built = ad_archive(library_ads, keep=keep)
    return cut_lineage(built) if cut else built


def build_unique_ad_batches(library_ads: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    return assign_batches(measured(_archive(library_ads, archive)))


def unique_ad_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every measured ad id with its unique-ad (batch) key and batch size."""
    return build_unique_ad_batches(read_table(spark, root, LIBRARY_ADS))


def build_unique_ad_totals(library_ads: DataFrame, approx: bool = False,
                           archive: DataFrame | None = None) -> DataFrame:
    per_batch = batch_medians(measured(_archive(library_ads, archive)), approx=approx)
    return weighted_totals(per_batch).select("advertiser_name", "n", *RANGE_COLUMNS)


def unique_ad_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser: unique ads and batch-weighted spend, impression and reach ranges."""
    return build_unique_ad_totals(read_table(spark, root, LIBRARY_ADS))


def unique_ad_totals_approx(spark: SparkSession, root: str) -> DataFrame:
    """As unique_ad_totals, with approximate medians, for archives whose batches hold millions of ids."""
    return build_unique_ad_totals(read_table(spark, root, LIBRARY_ADS), approx=True)


def build_unique_ad_timeline(library_ads: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    per_batch = batch_medians(measured(_archive(library_ads, archive)))
    daily = (weighted_totals(per_batch, by=("page_name", "first_day"))
             .withColumnRenamed("first_day", "date_range_start"))
    # The gap fill reads the daily table three times (advertisers, span, rows);
    # the cut keeps the pulls to one read.
    daily = cut_lineage(daily)
    fill = {"n": 0, **{c: 0.0 for c in RANGE_COLUMNS if c != "potential_reach_min"}}
    out = complete_dates(daily, ["advertiser_name"], "date_range_start", fill)
    return out.select("advertiser_name", "date_range_start", "n", *RANGE_COLUMNS)


def unique_ad_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser and day: batch-weighted figures, each batch dated at its first start."""
    return build_unique_ad_timeline(read_table(spark, root, LIBRARY_ADS))


def build_cumulative_timeline(timeline: DataFrame) -> DataFrame:
    return running_totals(timeline, ["advertiser_name"], ["date_range_start"], ["n", *RANGE_COLUMNS])


def cumulative_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of the unique-ad timeline per advertiser."""
    return build_cumulative_timeline(unique_ad_timeline(spark, root))


def build_reach_by_unique_ad(library_ads: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    rows = measured(_archive(library_ads, archive, TEXT_KEYS))
    per_batch = rows.groupBy("batch_id").agg(
        F.first("page_name").alias("advertiser_name"), *[F.first(c).alias(c) for c in DESCRIPTOR_COLUMNS],
        strict_median("reach_lower").alias("potential_reach_min"), F.count(F.lit(1)).cast("bigint").alias("n_ids"))
    return per_batch.select("advertiser_name", *DESCRIPTOR_COLUMNS, "potential_reach_min", "n_ids")


def reach_by_unique_ad(spark: SparkSession, root: str) -> DataFrame:
    """Per unique ad: median potential reach lower bound and number of ids."""
    return build_reach_by_unique_ad(read_table(spark, root, LIBRARY_ADS))


def build_reach_per_batch(library_ads: DataFrame) -> DataFrame:
    """Median potential reach lower bound per unique ad, without its texts."""
    return (measured(ad_archive(library_ads)).groupBy("page_name", "batch_id")
            .agg(strict_median("reach_lower").alias("potential_reach_min"))
            .select(F.col("page_name").alias("advertiser_name"), "potential_reach_min"))


# --------------------------------------------------------------------------- audiences

#: Labels whose medians travel together in one row per ad; more labels take more rows.
LABELS_PER_ROW = 8


def _audience_cells(archive: DataFrame, label: str, keep_without_cells: bool, texts: bool) -> DataFrame:
    """Dated ads with the cells of their audience that count for ``label``.

    Cells whose gender or age contains an excluded text are dropped (the
    gender table also drops cells without a gender).  An ad keeps its row when
    cells remain, or, with ``keep_without_cells``, when it had no cells at all.
    """
    def kept_cell(c: Column) -> Column:
        ok = ~excluded_cell([c["gender"], c["age"]])
        return ok & c["gender"].isNotNull() if label == "gender" else ok

    cells = F.filter("demographic_distribution", kept_cell)
    keep = F.coalesce(F.size(cells), F.lit(0)) > 0
    if keep_without_cells:
        keep = keep | (F.coalesce(F.size("demographic_distribution"), F.lit(0)) == 0)
    is_measured = F.col("impressions_lower").isNotNull() & F.col("impressions_upper").isNotNull()
    return (dated(archive).where(keep)
            .select("page_name", "batch_id", *(DESCRIPTOR_COLUMNS if texts else ()), is_measured.alias("is_measured"),
                    F.coalesce(cells, F.array().cast(archive.schema["demographic_distribution"].dataType)).alias("cells")))


def _per_batch_share(library_ads: DataFrame, archive: DataFrame | None, label: str, keep_without_cells: bool,
                     texts: bool) -> DataFrame:
    """Median share in percent per advertiser, batch and every ``label`` seen for an advertiser.

    An ad's cells are one array on its archive row, so its sums per label are
    computed in the row and stay together there: one shuffle, by batch, takes
    each ad once with all its labels, and the batch's key texts along with
    them.  A label the ad lacks counts 0; an unparseable share makes the ad's
    sum null.  Sums are exact decimals, rounded half-even to two decimals after
    scaling to percent.  Advertisers without any label have no rows.  Without
    ``texts`` these are not even read.
    """
    # The labels and the shares read this archive: write it once.
    keep = (TEXT_KEYS if texts else ()) + ("demographic_distribution",)
    rows = _audience_cells(_archive(library_ads, archive, keep, cut=True), label, keep_without_cells, texts)
    own_labels = F.filter(F.array_distinct(F.transform("cells", lambda c: c[label])), lambda x: x.isNotNull())
    advertisers = cut_lineage(rows.select("page_name", "is_measured", F.explode_outer(own_labels).alias(label)).groupBy("page_name")
                              .agg(F.collect_set(label).alias("labels"), F.bool_or("is_measured").alias("is_measured")))
    every = (advertisers.where("is_measured").select(F.explode("labels").alias(label))
             .agg(F.array_sort(F.collect_set(label)).alias("labels")).scalar())

    def share(name: Column) -> Column:
        total = F.aggregate(F.filter("cells", lambda c: c[label] == name), F.lit(0).cast(SHARE_DECIMAL),
                            lambda acc, c: (acc + to_exact_share(c["percentage"])).cast(SHARE_DECIMAL))
        return F.bround(total * 100, 2).cast("double")

    starts = F.sequence(F.lit(0), F.greatest(F.size("_labels") - 1, F.lit(0)), F.lit(LABELS_PER_ROW))
    per_id = rows.where("is_measured").withColumn("_labels", every).withColumn("_start", F.explode(starts))
    carried = DESCRIPTOR_COLUMNS if texts else ()
    per_batch = (per_id.select("page_name", "batch_id", *carried, "_start",
                               F.transform(F.slice("_labels", F.col("_start") + 1, LABELS_PER_ROW), share).alias("_shares"))
                 .groupBy("page_name", "batch_id", "_start")
                 .agg(F.array(*[strict_median(F.get("_shares", F.lit(i))) for i in range(LABELS_PER_ROW)]).alias("_medians"),
                      *[F.first(c).alias(c) for c in carried]))
    unlabelled = advertisers.where(F.size("labels") == 0).select("page_name")
    return (null_safe_join(per_batch, F.broadcast(unlabelled), ["page_name"], "left_anti")
            .select("*", F.posexplode("_medians").alias("_at", "percentage"))
            .withColumn(label, F.get(every, F.col("_start") + F.col("_at"))).where(F.col(label).isNotNull())
            .select(F.col("page_name").alias("advertiser_name"), *carried, label, "percentage"))


def build_audience_by_gender(library_ads: DataFrame, archive: DataFrame | None = None,
                             texts: bool = True) -> DataFrame:
    return _per_batch_share(library_ads, archive, "gender", False, texts)


def audience_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser, unique ad and gender: median audience share in percent."""
    return build_audience_by_gender(read_table(spark, root, LIBRARY_ADS))


def build_audience_by_age(library_ads: DataFrame, archive: DataFrame | None = None,
                          texts: bool = True) -> DataFrame:
    return _per_batch_share(library_ads, archive, "age", True, texts)


def audience_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Per advertiser, unique ad and age band: median audience share in percent."""
    return build_audience_by_age(read_table(spark, root, LIBRARY_ADS))


def _top_regions(cells: DataFrame, k: int) -> DataFrame:
    counts = cells.groupBy("region").agg(F.count(F.lit(1)).alias("n_cells"))
    top = counts.orderBy(F.col("n_cells").desc(), F.col("region").asc_nulls_last()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("n_cells").desc(), F.col("region").asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def build_domestic_regions(library_ads: DataFrame, k: int = presets.DOMESTIC_REGION_COUNT,
                           archive: DataFrame | None = None) -> DataFrame:
    return _top_regions(region_cells(_archive(library_ads, archive, ("region_distribution",))), k)


def domestic_regions(spark: SparkSession, root: str) -> DataFrame:
    """The 12 regions with the most cells in ad region breakdowns."""
    return build_domestic_regions(read_table(spark, root, LIBRARY_ADS))


def build_audience_by_region(library_ads: DataFrame, regions: DataFrame,
                             k: int = presets.DOMESTIC_REGION_COUNT,
                             renames: dict[str, str] = presets.REGION_RENAMES,
                             archive: DataFrame | None = None) -> DataFrame:
    # The main-region list (a scalar subquery) and the shares both read the
    # archive: write it once.
    archive = _archive(library_ads, archive, ("region_distribution",), cut=True)
    main = _top_regions(region_cells(archive), k).select(F.collect_list("region")).scalar()
    # Per ad, in its row: the cells of main regions, then one sum per main
    # region (0 where the ad has none, null if a share is unparseable).  The
    # sums stay together in the row, so each ad is shuffled once.
    cells = F.filter("region_distribution", lambda c: F.array_contains(F.col("_main"), c["region"]))
    is_measured = F.col("impressions_lower").isNotNull() & F.col("impressions_upper").isNotNull()

    def total(region: Column) -> Column:
        return F.aggregate(F.filter(cells, lambda c: c["region"] == region), F.lit(0).cast(SHARE_DECIMAL),
                           lambda acc, c: (acc + to_exact_share(c["percentage"])).cast(SHARE_DECIMAL))

    rows = (dated(archive).where(is_measured).withColumn("_main", main)
            .where(F.coalesce(F.size(cells), F.lit(0)) > 0)
            .select("page_name", "batch_id", F.transform("_main", total).alias("_sums")))
    # Exact decimals throughout: the batch mean is rounded once at 18
    # decimals, and the median of two middle means is scaled to percent
    # before rounding, so ties at two decimals do not depend on summation
    # order.  The median over batches is taken from ranked rows, so an
    # advertiser with most of the batches is not held by one task.
    sums = [F.get("_sums", F.lit(i)) for i in range(k)]
    per_batch = (rows.groupBy("page_name", "batch_id")
                 .agg(F.array(*[F.when(all_present(x), (F.sum(x) / F.count(F.lit(1))).cast(SHARE_DECIMAL)) for x in sums]).alias("_shares"))
                 .select("page_name", F.posexplode("_shares").alias("_at", "share"))
                 .withColumn("region", F.get(main, F.col("_at"))).where(F.col("region").isNotNull())
                 .select("page_name", "region", "share"))
    # Counts, ranks and the group list read the shares: compute them once.
    mids = middle_values(cut_lineage(per_batch), ["page_name", "region"], "share")
    per_adv = mids.select("page_name", "region", ((F.col("lo") + F.col("hi")) * 50).alias("pct"))
    mapping = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv]) if renames else None
    name = F.coalesce(F.try_element_at(mapping, F.col("region")), F.col("region")) if renames else F.col("region")
    shares = per_adv.select(name.alias("region"), F.col("page_name").alias("advertiser_name"),
                            F.bround(F.col("pct"), 2).cast("double").alias("percentage"))
    dims = regions.select(F.col("name").alias("region")).distinct()
    return dims.join(shares, "region", "left").select("region", "advertiser_name", "percentage")


def audience_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per domestic region and advertiser: median over unique ads of the mean regional share."""
    return build_audience_by_region(read_table(spark, root, LIBRARY_ADS),
                                    read_table(spark, root, REGIONS))


# --------------------------------------------------------------------------- pulls over time

def _latest_pull_day(library_ads: DataFrame) -> F.Column:
    return library_ads.select(F.max(F.to_date("pulled_at"))).scalar()


def build_vanished_ads(library_ads: DataFrame) -> DataFrame:
    """Ads whose own latest pull is before the last pull day, largest spend first."""
    archive = cut_lineage(latest_per_key(
        library_ads.select("id", "pulled_at", "page_name",
                           to_double(F.col("spend.upper_bound")).alias("spend_upper")),
        ["id"], ["pulled_at"]))
    gone = archive.where(F.to_date("pulled_at") < _latest_pull_day(archive)).select(
        "id", "page_name", F.col("pulled_at").alias("last_pulled_at"), "spend_upper")
    return global_rank(gone, [F.col("spend_upper").desc_nulls_last(), F.col("id").asc()], "rank")


def vanished_ads(spark: SparkSession, root: str) -> DataFrame:
    """Archived ads missing from the latest pull, largest spend first."""
    return build_vanished_ads(read_table(spark, root, LIBRARY_ADS))


def build_snapshot_coverage(library_ads: DataFrame) -> DataFrame:
    last_day = _latest_pull_day(library_ads)
    collection = F.when(F.to_date("pulled_at") == last_day, F.lit("new")).otherwise(F.lit("old"))
    rows = library_ads.select("id", "pulled_at", collection.alias("collection"),
                              day_from_text("ad_delivery_start_time").alias("start_day"))
    # Latest row per id within each collection, in one shuffle of the pulls.
    latest = latest_per_key(rows, ["id", "collection"], ["pulled_at"])
    return latest.groupBy("collection", "start_day").agg(F.count_distinct("id").cast("bigint").alias("n_ads"))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Ads per start day in the archive before the latest pull and in the latest pull."""
    return build_snapshot_coverage(read_table(spark, root, LIBRARY_ADS))
