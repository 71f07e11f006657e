"""Connected groups: everything that can be reached over links, however long the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.operators.staging import cut_lineage


def _links(members: DataFrame, member: str, shared: str) -> DataFrame:
    """Each member linked to the smallest one with which it shares a value: as many links as rows, never all pairs."""
    smallest = members.groupBy(shared).agg(F.min(member).alias("b"))
    return members.join(smallest, shared).where(F.col(member) > F.col("b")).select(F.col(member).alias("a"), "b").distinct()


def _to_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Point neighbours at the smallest value around them; links lead from `a` to a smaller `b`.

    Every value's larger neighbours are pointed at its smallest neighbour, or, with
    ``only_smaller``, its smaller neighbours and itself are. Neither joins or parts groups.
    """
    around = links if only_smaller else links.union(links.select("b", "a"))
    least = around.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("least"))
    joined = around.join(least, "a")
    moved = joined.where("b > least" if only_smaller else "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.union(least.select("a", F.col("least").alias("b"))) if only_smaller else moved).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_groups(members: DataFrame, member: str, shared: str, out: str = "group_id") -> DataFrame:
    """The group of each ``member``, named by its smallest one, where members that share a value of ``shared`` are linked.

    Null shared values link nothing; members without links are their own group.
    Both kinds of moves take turns until no link changes, so a chain of links is
    halved each time. Links stay in tables; only their count and checksum are looked at.
    """
    links = cut_lineage(_links(members.where(F.col(shared).isNotNull()).select(member, shared).distinct(), member, shared))
    before, now = None, _state(links)
    while now != before:
        links = cut_lineage(_to_smallest(_to_smallest(links, only_smaller=False), only_smaller=True))
        before, now = now, _state(links)
    every = members.select(member).where(F.col(member).isNotNull()).distinct()
    return (every.join(links.select(F.col("a").alias(member), "b"), member, "left")
            .select(member, F.coalesce("b", member).alias(out)))
