"""Result tables as they stood after each pull day of the ad library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.operators.library import MEASURES, RANGE_OUTPUTS, ad_archive, batch_medians, measured
from adscope.operators.staging import cut_lineage
from adscope.sources.tables import LIBRARY_ADS, read_table

#: Exact money, as in the totals of one archive.
EXACT = "decimal(38,6)"
#: What a pull can change about an ad.
STATE = ("page_name", "batch_id", "start_day", "spend_lower", "spend_upper", "impressions_lower", "impressions_upper", "reach_lower")


def ad_versions(library_ads: DataFrame) -> DataFrame:
    """Measured ads as each pull day left them, with the days from and until which that holds.

    The last pull of a day counts. Days that change nothing about an ad don't
    begin a new version; one that no longer counts as measured ends the version
    before it. `until` is null for versions that still hold.
    """
    pulls = library_ads.withColumn("id", F.struct("id", F.to_date("pulled_at").alias("day")))
    latest = ad_archive(pulls).select("id.id", F.col("id.day").alias("from"), *STATE)
    by_day = Window.partitionBy("id").orderBy("from")
    state = F.struct(*STATE)
    changed = (latest.withColumn("same", F.coalesce(state.eqNullSafe(F.lag(state).over(by_day)), F.lit(False))).where("not same")
               .withColumn("until", F.lead("from").over(by_day)))
    return measured(changed.drop("same"))


def build_totals_as_of_each_pull(library_ads: DataFrame) -> DataFrame:
    """Unique-ad totals of every advertiser after each pull day.

    Only what changes is computed again: a unique ad's medians on the days when
    one of its ads gets another version, and an advertiser's totals by adding up
    the differences. The pulls are shuffled a fixed number of times, however many days there are.
    """
    versions = cut_lineage(ad_versions(library_ads))
    # A unique ad has no more such days than there are pull days.
    days = (versions.select("batch_id", F.explode(F.array("from", "until")).alias("day")).where("day is not null")
            .groupBy("batch_id").agg(F.collect_set("day").alias("days")))
    holds = (F.col("day") >= F.col("from")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    members = (versions.join(days, "batch_id").withColumn("day", F.explode("days")).where(holds)
               .withColumn("next", F.array_min(F.filter("days", lambda d: d > F.col("day")))))
    medians = batch_medians(members, by=("page_name", "batch_id", "day", "next"))

    # What a unique ad adds to its advertiser on one day, it takes back on the next day that changes it.
    amounts = {m: (F.col(m) * F.col("n_ids")).cast(EXACT) for m in MEASURES}
    steps = medians.select("page_name", F.explode(F.array(
        F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("next").alias("day"), F.lit(-1).alias("sign")))).alias("step"),
        *[a.alias(m) for m, a in amounts.items()]).select("page_name", "step.*", *MEASURES).where("day is not null")
    changes = steps.groupBy("page_name", "day").agg(
        F.sum("sign").alias("n"), *[F.sum(F.coalesce(F.when(F.col("sign") > 0, F.col(m)).otherwise(-F.col(m)), F.lit(0).cast(EXACT))).alias(m) for m in MEASURES],
        *[F.sum(F.when(F.col(m).isNull(), F.col("sign")).otherwise(0)).alias(f"no_{m}") for m in MEASURES])
    so_far = Window.partitionBy("page_name").orderBy("day")
    totals = changes.select(
        "page_name", "day", F.lead("day").over(so_far).alias("next"), F.sum("n").over(so_far).alias("n"),
        *[F.when(F.sum(f"no_{m}").over(so_far) == 0, F.sum(m).over(so_far)).cast("double").alias(RANGE_OUTPUTS[m]) for m in MEASURES])
    every = library_ads.select(F.collect_set(F.to_date("pulled_at"))).scalar()
    return (totals.where("n > 0").withColumn("every", every)
            .withColumn("pull_day", F.explode(F.filter("every", lambda d: (d >= F.col("day")) & (F.col("next").isNull() | (d < F.col("next"))))))
            .select("pull_day", F.col("page_name").alias("advertiser_name"), "n", *[RANGE_OUTPUTS[m] for m in (
                "spend_lower", "spend_mid", "spend_upper", "impressions_lower", "impressions_mid", "impressions_upper", "reach_lower")]))


def totals_as_of_each_pull(spark: SparkSession, root: str) -> DataFrame:
    """Every advertiser's totals after each pull day, to show how published figures were later revised."""
    return build_totals_as_of_each_pull(read_table(spark, root, LIBRARY_ADS))
