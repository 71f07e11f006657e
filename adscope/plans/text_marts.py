"""Top words and word pairs per party in ad texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope import presets
from adscope.functions.columns import batch_key
from adscope.functions.rules import collect_rules, rules_expression
from adscope.functions.text import bigrams, tokens
from adscope.operators.dedupe import first_per_key, latest_per_key
from adscope.operators.reshape import filter_members
from adscope.sources.tables import LIBRARY_ADS, PARTY_RULES, STOP_TERMS, read_table


def text_keys(library_ads: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Archive rows (latest pull per id, any date) with a body, narrow: id, party, body key.

    The 256-bit key of the body is computed on every pull row before the
    shuffle, so choosing the latest pull per id moves keys, not texts.
    """
    rows = library_ads.select("id", "pulled_at", "funding_entity",
                              F.col("ad_creative_body").isNotNull().alias("has_body"),
                              batch_key("ad_creative_body").alias("body_key"))
    archive = latest_per_key(rows, ["id"], ["pulled_at"])
    return (archive.where("has_body")
            .select("id", rules_expression(rules, "funding_entity").alias("party"), "body_key"))


def _drop_parties(df: DataFrame, excluded) -> DataFrame:
    # A deny-list keeps rows without a party: unattributed text is its own group.
    return filter_members(df, "party", excluded, negate=True)


def _one_per_text(keys: DataFrame) -> DataFrame:
    """One row per distinct body key: the row with the smallest id (narrow rows only)."""
    return first_per_key(keys, ["body_key"], ["id"])


def chosen_texts(library_ads: DataFrame, chosen: DataFrame) -> DataFrame:
    """The body of each chosen id's latest pull, with the chosen row's party.

    Pulls are joined to the chosen ids and reduced to the latest pull per id
    on the same id partitioning, so each text crosses the network once.
    """
    pulls = library_ads.select("id", "pulled_at", "ad_creative_body").join(chosen.select("id", "party"), "id", "inner")
    return latest_per_key(pulls, ["id"], ["pulled_at"]).select("id", "party", "ad_creative_body")


def _top_terms(terms: DataFrame, term: str, k: int) -> DataFrame:
    counts = terms.groupBy("party", term).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy("party").orderBy(F.col("n").desc(), F.col(term).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k).select("party", term, "n", "rank"))


def build_top_words(library_ads: DataFrame, rules: list[tuple[str, str]], stop_terms: DataFrame,
                    k: int = presets.TOP_TERMS, excluded=presets.TEXT_EXCLUDED_PARTIES) -> DataFrame:
    """Per party the ``k`` most frequent words; excluded parties go before texts are deduplicated."""
    kept = chosen_texts(library_ads, _one_per_text(_drop_parties(text_keys(library_ads, rules), excluded)))
    words = kept.select("party", F.explode(tokens("ad_creative_body")).alias("word"))
    stop = stop_terms.where(F.col("kind") == "word").select(F.col("term").alias("word"))
    return _top_terms(words.join(stop, "word", "left_anti"), "word", k)


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """Per party, the ten most frequent words in ad texts, stop words removed."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_top_words(read_table(spark, root, LIBRARY_ADS), rules, read_table(spark, root, STOP_TERMS))


def build_top_bigrams(library_ads: DataFrame, rules: list[tuple[str, str]], stop_terms: DataFrame,
                      k: int = presets.TOP_TERMS, excluded=presets.TEXT_EXCLUDED_PARTIES) -> DataFrame:
    """Per party the ``k`` most frequent word pairs; texts are deduplicated before parties are excluded."""
    kept = chosen_texts(library_ads, _drop_parties(_one_per_text(text_keys(library_ads, rules)), excluded))
    pairs = kept.select("party", F.explode(bigrams(tokens("ad_creative_body"))).alias("bigram"))
    stop = stop_terms.where(F.col("kind") == "phrase").select(F.col("term").alias("bigram"))
    return _top_terms(pairs.join(stop, "bigram", "left_anti"), "bigram", k)


def top_bigrams(spark: SparkSession, root: str) -> DataFrame:
    """Per party, the ten most frequent word pairs in ad texts, stop phrases removed."""
    rules = collect_rules(read_table(spark, root, PARTY_RULES))
    return build_top_bigrams(read_table(spark, root, LIBRARY_ADS), rules, read_table(spark, root, STOP_TERMS))
