"""Ad-library transforms: archive, measured ads, unique-ad batches, audience cells.

A *unique ad* (batch) is the set of ad ids that share body text, link title,
page name and page id.  Platforms report spend and impressions as ranges, so
a batch's figures are the median of its ids' bounds times its number of ids.

Every result starts from the *archive*: the latest pull of each ad id.  It
is built once per result table by :func:`ad_archive`, with all the columns
that table needs, and every later step (dated ads, measured ads, batches,
audience cells) is derived from that one DataFrame.  Spark then shuffles the
pulls once and reuses that exchange for every branch of the plan, instead of
re-reading and re-shuffling the largest table per branch.

Per-row work (date parsing, bound parsing, the batch key) is done before the
archive's shuffle, so the shuffle carries doubles and a 64-character key
instead of ad texts of up to ten thousand characters, unless a table asks
for the texts themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.columns import batch_key, day_from_text, floor_zero, to_double, to_exact_share, to_fraction
from adscope.operators.aggregates import approx_median, strict_exact_sum, strict_median
from adscope.operators.dedupe import latest_per_key

BATCH_KEYS = ("ad_creative_body", "ad_creative_link_title", "page_name", "page_id")
DESCRIPTOR_COLUMNS = ("page_id", "ad_creative_body", "ad_creative_link_title")
MEASURES = ("spend_lower", "spend_upper", "spend_mid",
            "impressions_lower", "impressions_upper", "impressions_mid", "reach_lower")
RANGE_OUTPUTS = {
    "spend_lower": "spend_range_min", "spend_mid": "spend_range_mid", "spend_upper": "spend_range_max",
    "impressions_lower": "impressions_range_min", "impressions_mid": "impressions_range_mid",
    "impressions_upper": "impressions_range_max", "reach_lower": "potential_reach_min",
}


def library_archive(library_ads: DataFrame, *derived: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Latest pull of every ad id, with only the columns asked for.

    ``derived`` are named column expressions computed on each pulled row
    before the shuffle; ``keep`` are input columns passed through.
    """
    cols = [F.col("id"), F.col("pulled_at")] + [F.col(c) for c in keep] + list(derived)
    return latest_per_key(library_ads.select(*cols), ["id"], ["pulled_at"])


#: What :func:`derived_columns` adds to a pulled row.
DERIVED = ("start_day", "batch_id", "spend_lower", "spend_upper", "impressions_lower", "impressions_upper", "reach_lower")


def derived_columns() -> list[Column]:
    """Parsed start day and bounds, and the batch key."""
    start_day, *bounds = parsed_columns()
    return [start_day, batch_key(*BATCH_KEYS).alias("batch_id"), *bounds]


def parsed_columns() -> list[Column]:
    """Parsed start day and bounds."""
    return [
        day_from_text("ad_delivery_start_time").alias("start_day"),
        to_double(F.col("spend.lower_bound")).alias("spend_lower"),
        to_double(F.col("spend.upper_bound")).alias("spend_upper"),
        to_double(F.col("impressions.lower_bound")).alias("impressions_lower"),
        to_double(F.col("impressions.upper_bound")).alias("impressions_upper"),
        to_double(F.col("potential_reach.lower_bound")).alias("reach_lower"),
    ]


def ad_archive(library_ads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The archive with parsed start day, bounds and batch key, plus ``keep`` columns.

    Columns: id, pulled_at, page_name, page_id, the ``keep`` columns,
    start_day, batch_id, spend_lower, spend_upper, impressions_lower,
    impressions_upper, reach_lower.
    """
    keep = [c for c in keep if c not in ("page_name", "page_id")]
    return library_archive(library_ads, *derived_columns(), keep=["page_name", "page_id", *keep])


def prepare_archive(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`ad_archive` for rows that already hold one row per id (a stored archive).

    Only a projection: no shuffle, and later steps read only the columns
    they use from the stored files. Derived columns that are stored already
    are taken from there, so ad texts aren't read again for the batch key.
    """
    derived = DERIVED if set(DERIVED) <= set(latest.columns) else derived_columns()
    keep = [c for c in keep if c not in ("page_name", "page_id")]
    return latest.select("id", "pulled_at", "page_name", "page_id", *keep, *derived)


def dated(archive: DataFrame, since=presets.LIBRARY_SINCE) -> DataFrame:
    """Archive rows whose start day is on or after ``since``."""
    return archive.where(F.col("start_day") >= F.lit(since))


def measured(archive: DataFrame, since=presets.LIBRARY_SINCE) -> DataFrame:
    """Dated archive rows with both impression bounds, zero lower bounds floored, and midpoints.

    Spend and impression lower bounds of exactly 0 become 0.01.
    """
    return (dated(archive, since)
            .where(F.col("impressions_lower").isNotNull() & F.col("impressions_upper").isNotNull())
            .withColumn("spend_lower", floor_zero("spend_lower"))
            .withColumn("impressions_lower", floor_zero("impressions_lower"))
            .withColumn("spend_mid", (F.col("spend_lower") + F.col("spend_upper")) / 2)
            .withColumn("impressions_mid", (F.col("impressions_lower") + F.col("impressions_upper")) / 2))


def measured_ads(library_ads: DataFrame, since=presets.LIBRARY_SINCE, keep_text: bool = False) -> DataFrame:
    """Measured ads straight from the pulls (builds its own archive)."""
    keep = ("ad_creative_body", "ad_creative_link_title") if keep_text else ()
    return measured(ad_archive(library_ads, keep), since)


def batch_sizes(measured_rows: DataFrame) -> DataFrame:
    """Number of ids per batch (partially aggregated before the shuffle)."""
    return measured_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_size"))


def assign_batches(measured_rows: DataFrame) -> DataFrame:
    """One row per measured id with its batch key and batch size.

    The sizes are joined back on the batch key; a batch holding a large share
    of all ids is a skewed join key, which adaptive execution splits (or the
    small size table is broadcast once its measured size allows).
    """
    return (measured_rows.select("id", "batch_id")
            .join(batch_sizes(measured_rows), "batch_id", "inner")
            .select("id", "batch_id", F.col("batch_size").cast("bigint")))


def batch_medians(measured_rows: DataFrame, approx: bool = False,
                  accuracy: int = presets.APPROX_MEDIAN_ACCURACY,
                  by: Sequence[str] = ("page_name", "batch_id")) -> DataFrame:
    """Per batch: its id count, first start day and the median of each measure.

    A null measure in any id makes that batch median null.  With ``approx``
    medians of large batches may be off by a few ranks in ``accuracy``.
    """
    aggs = [F.count(F.lit(1)).alias("n_ids"), F.min("start_day").alias("first_day")]
    for m in MEASURES:
        med = approx_median(m, accuracy) if approx else strict_median(m)
        aggs.append(med.alias(m))
    return measured_rows.groupBy(*by).agg(*aggs)


def weighted_totals(per_batch: DataFrame, by: Sequence[str] = ("page_name",)) -> DataFrame:
    """Sum of batch median × id count per group; ``n`` counts batches.

    Sums are exact (see ``exact_sum``), so totals do not depend on partitioning.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")]
    for m in MEASURES:
        aggs.append(strict_exact_sum(F.col(m) * F.col("n_ids")).alias(RANGE_OUTPUTS[m]))
    return per_batch.groupBy(*by).agg(*aggs).withColumnRenamed("page_name", "advertiser_name")


def excluded_cell(cols: Sequence[str | Column], patterns=presets.AUDIENCE_EXCLUDED) -> Column:
    """True when any of the columns contains one of the excluded texts (null never does).

    Columns may be names or expressions, such as fields of an array element
    inside a higher-order function.
    """
    cond = F.lit(False)
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        for p in patterns:
            cond = cond | F.coalesce(col.contains(p), F.lit(False))
    return cond


def demographic_cells(archive: DataFrame, since=presets.LIBRARY_SINCE, outer: bool = False) -> DataFrame:
    """One row per dated ad and demographic cell (id, page_name, gender, age, pct).

    ``archive`` must keep ``demographic_distribution``.  ``pct`` is an exact
    decimal so that per-ad sums, which are rounded to two decimals
    afterwards, do not depend on summation order.  With ``outer`` an ad
    without any cell keeps one row of nulls.
    """
    gen = F.inline_outer if outer else F.inline
    return (dated(archive, since).select("id", "page_name", gen("demographic_distribution"))
            .select("id", "page_name", "gender", "age", to_exact_share("percentage").alias("pct")))


def region_cells(archive: DataFrame, since=presets.LIBRARY_SINCE) -> DataFrame:
    """One row per dated ad and region cell (id, page_name, region, pct).

    ``archive`` must keep ``region_distribution``.
    """
    return (dated(archive, since).select("id", "page_name", F.inline("region_distribution"))
            .select("id", "page_name", "region", to_fraction("percentage").alias("pct")))
