"""Decorating result tables with advertiser attributes: colours and platform ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import keyed_whole_number

# Colours for advertisers that have none listed: twelve that are easy to tell apart.
FALLBACK_COLORS = ("#1b9e77", "#d95f02", "#7570b3", "#e7298a", "#66a61e", "#e6ab02",
                   "#a6761d", "#666666", "#1f78b4", "#b2df8a", "#fb9a99", "#cab2d6")


def attach_attribute(df: DataFrame, dim: DataFrame, key: str, attribute: str,
                     fallback: Sequence[str] | None = FALLBACK_COLORS, dim_key: str | None = None) -> DataFrame:
    """Left-join one attribute of a small dimension; unmatched keys take a fallback value.

    The fallback is picked from ``fallback`` by a hash of the key, so an
    advertiser keeps the same colour across runs and tables.  The dimension is
    expected to hold one row per key.
    """
    dk = dim_key or key
    side = dim.select(F.col(dk).alias(key), F.col(attribute).alias("_attr"))
    out = df.join(side, key, "left")
    if fallback:
        choices = F.array(*[F.lit(c) for c in fallback])
        pick = F.element_at(choices, keyed_whole_number(1, len(fallback), key).cast("int"))
        value = F.coalesce(F.col("_attr"), pick)
    else:
        value = F.col("_attr")
    return out.withColumn(attribute, value).drop("_attr")


def attach_advertiser_id(df: DataFrame, lookup: DataFrame, platform: str, name_col: str = "advertiser_name",
                         unique: bool = False) -> DataFrame:
    """Add ``advertiser_id`` by name from an id lookup (platform, advertiser_name, advertiser_id).

    A name that carries two ids repeats its rows, once per id, unless
    ``unique`` keeps only the smallest id.
    """
    ids = lookup.where(F.col("platform") == platform).select(
        F.col("advertiser_name").alias(name_col), "advertiser_id")
    if unique:
        ids = ids.groupBy(name_col).agg(F.min("advertiser_id").alias("advertiser_id"))
    return df.join(ids, name_col, "left")
