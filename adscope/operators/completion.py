"""Grid completion: adding missing key combinations with fill values.

Completion is defined as a product of observed key values, so the grid is
built from aggregated, distinct values only, on the executors. The (aggregated,
small) input of a completion is checkpointed first: the grid and the join with it
then read it instead of re-deriving it from the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.operators.staging import cut_lineage


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def _fill(df: DataFrame, fill: Mapping[str, object], present: str) -> DataFrame:
    """Fill columns on rows added by the grid (``present`` is null there).

    Existing rows keep their values, including nulls.
    """
    cols = []
    for c in df.columns:
        if c == present:
            continue
        if c in fill:
            cols.append(F.when(F.col(present).isNull(), F.lit(fill[c]).cast(df.schema[c].dataType))
                         .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


#: Labels are dealt into this many groups, and every entity meets each group once.
LABEL_GROUPS = 16


def complete_labels(df: DataFrame, entity: Sequence[str], label: str, fill: Mapping[str, object]) -> DataFrame:
    """Give every entity every label seen anywhere; added rows take ``fill``.

    ``df`` is an aggregated table with at most one row per entity and label.
    Any number of labels is possible: pairs come from a join on groups of labels.
    """
    entity = list(entity)
    df = cut_lineage(df)
    group = F.pmod(F.xxhash64(label), F.lit(LABEL_GROUPS)).cast("int")
    labels = df.select(label).distinct().withColumn("_group", group)
    entities = df.select(*entity).distinct().withColumn(
        "_group", F.explode(F.sequence(F.lit(0), F.lit(LABEL_GROUPS - 1))))
    grid = entities.join(labels, "_group").drop("_group")
    marked = df.withColumn("_present", F.lit(True))
    out = null_safe_join(grid, marked, entity + [label], "left")
    return _fill(out, fill, "_present").select(*df.columns)


def complete_labels_within(df: DataFrame, group: Sequence[str], entity: Sequence[str], label: str,
                           fill: Mapping[str, object]) -> DataFrame:
    """Give every entity every label seen within its group; added rows take ``fill``.

    The labels of a group come from the aggregated table itself, so each group
    contributes only its distinct labels to the grid.
    """
    group, entity = list(group), list(entity)
    labels = df.select(*group, label).distinct()
    entities = df.select(*group, *entity).distinct()
    grid = null_safe_join(entities, labels, group, "inner")
    marked = df.withColumn("_present", F.lit(True))
    out = null_safe_join(grid, marked, group + entity + [label], "left")
    return _fill(out, fill, "_present").select(*df.columns)


def complete_dates(df: DataFrame, entity: Sequence[str], date: str, fill: Mapping[str, object],
                   step_days: int = 1, start=None, end=None) -> DataFrame:
    """Give every entity every date from the table-wide first to last date.

    Dates advance in steps of ``step_days``; ``start`` and ``end`` override the
    observed limits. Rows whose date is null, between two steps or outside the
    limits stay as they are.  The limits are scalar subqueries, so the grid of each
    entity is generated on the executors.
    """
    entity = list(entity)
    if start is None or end is None:
        df = cut_lineage(df)
        # One scalar subquery gives both limits.
        span = df.select(F.struct(F.min(date).alias("lo"), F.max(date).alias("hi"))).scalar()
    lo = F.lit(start) if start is not None else span["lo"]
    hi = F.lit(end) if end is not None else span["hi"]
    days = F.sequence(lo, hi, F.expr(f"INTERVAL {int(step_days)} DAYS"))
    grid = df.select(*entity).distinct().select(*entity, F.explode(days).alias(date))
    marked = df.withColumn("_present", F.lit(True))
    out = null_safe_join(grid, marked, entity + [date], "left")
    on_grid = F.col(date).between(lo, hi) & (F.pmod(F.datediff(date, lo), F.lit(int(step_days))) == 0)
    off_grid = df.where(~F.coalesce(on_grid, F.lit(False)))
    return _fill(out, fill, "_present").select(*df.columns).unionByName(off_grid)
