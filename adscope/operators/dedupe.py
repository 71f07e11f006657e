"""Keeping one whole row per key.

Both helpers aggregate a struct whose first fields are the ordering columns.
The aggregate runs partially on every map task before the shuffle, so a key
with many copies is reduced where it is read instead of in one task, and the
surviving row is fixed by the ordering (ties are broken by the remaining
fields, never by arrival order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_W = "_adscope_row"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (df.groupBy(*keys).agg(agg(packed).alias(_W))
              .select(*keys, *[F.col(f"{_W}.{c}").alias(c) for c in order + rest])
              .select(*df.columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values."""
    return _pick(df, keys, order, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values."""
    return _pick(df, keys, order, F.min)


def merge_snapshot(fresh: DataFrame, archive: DataFrame | None, keys: Sequence[str],
                   order: Sequence[str]) -> DataFrame:
    """Upsert: per key the row with the greatest ``order`` wins whole.

    Keys only in the archive stay.  Merging the same rows twice changes
    nothing, and merging pulls one at a time equals merging them at once.
    """
    if archive is None:
        return latest_per_key(fresh, keys, order)
    both = archive.select(*fresh.columns).unionByName(fresh)
    return latest_per_key(both, keys, order)
