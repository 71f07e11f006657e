"""Top words and word pairs of each party as they stood after each pull day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.columns import batch_key
from adscope.functions.rules import collect_rules, rules_expression
from adscope.functions.text import bigrams, tokens
from adscope.operators.completion import null_safe_join
from adscope.operators.dedupe import latest_per_key
from adscope.operators.staging import cut_lineage
from adscope.sources.tables import LIBRARY_ADS, PARTY_RULES, STOP_TERMS, read_table


def text_versions(library_ads: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Which text each ad showed for which party, with the days from and until which that holds.

    The last pull of a day counts. `until` is null for versions that still hold;
    an ad that loses its text ends its version.
    """
    pulls = library_ads.select("id", F.to_date("pulled_at").alias("from"), "pulled_at", "funding_entity",
                               F.col("ad_creative_body").isNotNull().alias("has_body"), batch_key("ad_creative_body").alias("text_key"))
    latest = latest_per_key(pulls, ["id", "from"], ["pulled_at"]).select(
        "id", "from", rules_expression(rules, "funding_entity").alias("party"), F.when(F.col("has_body"), F.col("text_key")).alias("text_key"))
    by_day = Window.partitionBy("id").orderBy("from")
    state = F.struct("party", "text_key")
    return (latest.withColumn("same", F.coalesce(state.eqNullSafe(F.lag(state).over(by_day)), F.lit(False))).where("not same")
            .withColumn("until", F.lead("from").over(by_day)).where("text_key is not null").drop("same"))


def text_owners(versions: DataFrame, excluded=presets.TEXT_EXCLUDED_PARTIES) -> DataFrame:
    """The days on which a text begins (+1) or ceases (-1) to count for a party: text_key, kind, party, day, sign.

    A text counts once, for the party of the smallest id that shows it. For words
    the ads of excluded parties are passed over; for pairs a text that such a party owns doesn't count.
    """
    days = (versions.select("text_key", F.explode(F.array("from", "until")).alias("day")).where("day is not null")
            .groupBy("text_key").agg(F.collect_set("day").alias("days")))
    shown = (F.col("day") >= F.col("from")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    counted = ~F.coalesce(F.col("party").isin(*excluded), F.lit(False))
    ad = F.struct("id", "party", counted.alias("counted"))
    owners = (versions.join(days, "text_key").withColumn("day", F.explode("days")).where(shown)
              .withColumn("next", F.array_min(F.filter("days", lambda d: d > F.col("day"))))
              .groupBy("text_key", "day", "next").agg(F.min(F.when(counted, ad)).alias("word"), F.min(ad).alias("pair")))
    spans = owners.select("text_key", "day", "next", F.explode(F.array(
        F.struct(F.lit("word").alias("kind"), F.col("word").alias("ad")), F.struct(F.lit("pair").alias("kind"), F.col("pair").alias("ad")))).alias("owner")
    ).where("owner.ad.counted")
    steps = spans.select("text_key", "owner.kind", "owner.ad.party", F.explode(F.array(
        F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("next").alias("day"), F.lit(-1).alias("sign")))).alias("step"))
    # Where the owner's party stays the same, its end and its new beginning cancel out.
    return (steps.select("text_key", "kind", "party", "step.*").where("day is not null")
            .groupBy("text_key", "kind", "party", "day").agg(F.sum("sign").alias("sign")).where("sign != 0"))


def term_counts_by_day(library_ads: DataFrame, owners: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """How often each party's texts hold each term, with the days from and until which that holds."""
    changes = owners.groupBy("text_key", "kind").agg(F.collect_list(F.struct("party", "day", "sign")).alias("changes"))
    texts = (library_ads.where("ad_creative_body is not null")
             .select(batch_key("ad_creative_body").alias("text_key"), "ad_creative_body").dropDuplicates(["text_key"])
             .select("text_key", tokens("ad_creative_body").alias("words")))
    terms = texts.join(changes, "text_key").select(
        "kind", "changes", F.explode(F.when(F.col("kind") == "word", F.col("words")).otherwise(bigrams("words"))).alias("term"))
    stop = stop_terms.select(F.when(F.col("kind") == "phrase", "pair").otherwise(F.col("kind")).alias("kind"), "term")
    steps = (terms.join(stop, ["kind", "term"], "left_anti").select("kind", "term", F.inline("changes"))
             .groupBy("party", "kind", "term", "day").agg(F.sum("sign").alias("step")).where("step != 0"))
    by_day = Window.partitionBy("party", "kind", "term").orderBy("day")
    return steps.select("party", "kind", "term", F.col("day").alias("from"), F.lead("day").over(by_day).alias("until"),
                        F.sum("step").over(by_day).alias("n")).where("n > 0")


def least_counts(counts: DataFrame, every: Column, k: int) -> DataFrame:
    """Per party and kind, for each pull day the count that a term needs to be among the ``k`` most frequent.

    Terms with equal counts are added up first, so this takes as many rows as
    there are different counts, not terms.
    """
    changes = (counts.select("party", "kind", "n", F.explode(F.array(
        F.struct(F.col("from").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))).alias("step"))
               .where("step.day is not null").groupBy("party", "kind", "n", "step.day").agg(F.sum("step.sign").alias("terms")))
    held = (changes.withColumn("every", every).withColumn("pull_day", F.explode(F.filter("every", lambda d: d >= F.col("day"))))
            .groupBy("party", "kind", "pull_day", "n").agg(F.sum("terms").alias("terms")).where("terms > 0"))
    above = Window.partitionBy("party", "kind", "pull_day").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (held.withColumn("above", F.coalesce(F.sum("terms").over(above), F.lit(0))).where(F.col("above") < k)
            .groupBy("party", "kind", "pull_day").agg(F.min("n").alias("least"))
            .groupBy("party", "kind").agg(F.collect_list(F.struct("pull_day", "least")).alias("days"), F.min("least").alias("lowest")))


def build_top_terms_after_each_pull(library_ads: DataFrame, rules: list[tuple[str, str]], stop_terms: DataFrame,
                                    k: int = presets.TOP_TERMS, excluded=presets.TEXT_EXCLUDED_PARTIES) -> DataFrame:
    """The ``k`` most frequent words and word pairs per party after each pull day; `is_new` marks those not there the day before.

    Each text is split into terms once. A term's count rises when a text begins to
    count for a party and falls when it ceases to, so no day is counted from the start.
    """
    versions = cut_lineage(text_versions(library_ads, rules))
    # Both the least counts and the terms themselves are read from here, so the texts are split once.
    counts = cut_lineage(term_counts_by_day(library_ads, text_owners(versions, excluded), stop_terms))
    every = library_ads.select(F.collect_set(F.to_date("pulled_at"))).scalar()
    # Most terms are rare: those that can't be among the best are left out before any are sorted.
    # The least counts are few, one row per party of the rules and kind.
    held = null_safe_join(counts, F.broadcast(least_counts(counts, every, k)), ["party", "kind"], "inner").where("n >= lowest").withColumn(
        "pull_day", F.explode(F.transform(F.filter("days", lambda d: (d["pull_day"] >= F.col("from")) & (
            F.col("until").isNull() | (d["pull_day"] < F.col("until"))) & (F.col("n") >= d["least"])), lambda d: d["pull_day"])))
    best = Window.partitionBy("pull_day", "party", "kind").orderBy(F.col("n").desc(), "term")
    top = (held.select("pull_day", "party", "kind", "term", "n").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
           .withColumn("every", every).withColumn("before", F.array_max(F.filter("every", lambda d: d < F.col("pull_day")))))
    listed = F.lag("pull_day").over(Window.partitionBy("party", "kind", "term").orderBy("pull_day"))
    return top.select("pull_day", "party", "kind", "term", "n", "rank", (~F.coalesce(listed == F.col("before"), F.lit(False))).alias("is_new"))


def top_terms_after_each_pull(spark: SparkSession, root: str) -> DataFrame:
    """Each party's most frequent words and word pairs after each pull day, to show how its talking points changed."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_top_terms_after_each_pull(read_table(spark, root, LIBRARY_ADS), rules, read_table(spark, root, STOP_TERMS))
