"""Projections, filters and recodes used by the result tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snake_case(name: str) -> str:
    """A header as a lower-case name with underscores (``Amount Spent (EUR)`` -> ``amount_spent_eur``)."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return s or "column"


def normalize_columns(df: DataFrame, renames: Mapping[str, str] | None = None,
                      keep: Sequence[str] | None = None) -> DataFrame:
    """Snake-case every header, then rename and optionally keep only some columns.

    Repeated names after snake-casing get a numeric suffix, so no column is lost.
    """
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        n = snake_case(c)
        seen[n] = seen.get(n, 0) + 1
        names.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    out = df.toDF(*names)
    if renames:
        out = out.withColumnsRenamed(dict(renames))
    if keep is not None:
        out = out.select(*keep)
    return out


def filter_since(df: DataFrame, col: str | Column, since) -> DataFrame:
    """Rows on or after ``since`` (inclusive); nulls drop out."""
    return df.where(_col(col) >= F.lit(since))


def filter_members(df: DataFrame, col: str | Column, values: Iterable, negate: bool = False) -> DataFrame:
    """Allow-list, or with ``negate`` a deny-list that keeps null values as their own group."""
    inside = _col(col).isin(list(values))
    return df.where(~F.coalesce(inside, F.lit(False))) if negate else df.where(inside)


def filter_matching(df: DataFrame, col: str | Column, patterns: Sequence[str]) -> DataFrame:
    """Rows whose text matches any of the regular expressions (one alternation, unanchored)."""
    if not patterns:
        return df.limit(0)
    return df.where(_col(col).rlike("|".join(f"(?:{p})" for p in patterns)))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows without a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def recode_values(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact-match replacement; other values (and nulls) stay as they are."""
    col = _col(c)
    if not mapping:
        return col
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col), col)


def append_rows(frames: Sequence[DataFrame], tag: str | None = None,
                labels: Sequence[str] | None = None) -> DataFrame:
    """Union by column name, padding missing columns with nulls; optionally tag each part."""
    parts = list(frames)
    if tag is not None:
        labels = list(labels or [str(i) for i in range(len(parts))])
        parts = [df.withColumn(tag, F.lit(label)) for df, label in zip(parts, labels)]
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
