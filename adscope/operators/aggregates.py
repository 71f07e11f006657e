"""Aggregates with explicit null rules, batch-weighted totals and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c: str | Column) -> Column:
    """True when no input row of the group has a null in ``c``."""
    return F.count(_col(c)) == F.count(F.lit(1))


def strict_sum(c: str | Column) -> Column:
    """Sum that is null as soon as one input is null."""
    return F.when(all_present(c), F.sum(_col(c)))


def strict_median(c: str | Column) -> Column:
    """Exact median that is null as soon as one input is null.

    Spark's exact percentile keeps a count per distinct value and merges
    partial buffers across tasks, so memory grows with the number of distinct
    values of a group, not with its rows.
    """
    return F.when(all_present(c), F.median(_col(c)))


def strict_mean(c: str | Column) -> Column:
    """Mean that is null as soon as one input is null."""
    return F.when(all_present(c), F.avg(_col(c)))


def exact_sum(c: str | Column, scale: int = 6) -> Column:
    """Sum of money amounts as an exact decimal, returned as a double.

    Amounts with at most ``scale`` decimals (bounds, their midpoints and
    medians, floored zeros of 0.01) are summed without rounding error, so the
    total does not depend on the order rows arrive in, and equal totals stay
    equal for ranking.
    """
    return F.sum(_col(c).cast(f"decimal(38,{scale})")).cast("double")


def strict_exact_sum(c: str | Column, scale: int = 6) -> Column:
    """:func:`exact_sum` that is null as soon as one input is null."""
    # A NaN has no decimal value, so it counts as missing like a null.
    return F.when(all_present(_col(c).cast(f"decimal(38,{scale})")), exact_sum(c, scale))


def lenient_sum(c: str | Column) -> Column:
    """Sum of the non-null inputs; 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def approx_median(c: str | Column, accuracy: int) -> Column:
    """Median with a rank error of at most ``1 / accuracy`` of the rows; null as soon as one input is null.

    The mean of the two middle ranks, so groups of fewer rows than the accuracy get the exact median.
    """
    middle = F.percentile_approx(_col(c), F.array(F.lit(0.5), F.lit(0.500001)), accuracy)
    return F.when(all_present(c), (middle[0] + middle[1]) / 2)


def share_of_group(df: DataFrame, group: Sequence[str], value: str, out: str,
                   digits: int | None = None) -> DataFrame:
    """Percentage that ``value`` is of its group total.

    The group total comes from a window over an already aggregated table, so
    each window partition holds one group's labels, not its rows.  A zero
    total gives null instead of an error.
    """
    from pyspark.sql import Window

    total = F.sum(F.col(value)).over(Window.partitionBy(*group))
    pct = F.try_divide(F.col(value).cast("double"), total.cast("double")) * 100
    if digits is not None:
        pct = F.bround(pct, digits)
    return df.withColumn(out, pct)
