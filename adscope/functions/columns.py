"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adscope import presets


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_text(c: str | Column) -> Column:
    """The date written in the first ten characters (``YYYY-MM-DD``), else null.

    Date-times such as ``2020-09-01T23:10:00+0000`` give the date as written,
    without a time-zone shift.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def to_double(c: str | Column) -> Column:
    """Text to double; unparseable text gives null instead of an error."""
    return _col(c).try_cast("double")


def to_fraction(c: str | Column) -> Column:
    """Text share to double; unparseable text and ``NaN`` give null."""
    v = _col(c).try_cast("double")
    return F.when(~F.isnan(v), v)


SHARE_DECIMAL = "decimal(24,18)"


def to_exact_share(c: str | Column) -> Column:
    """Text share to an exact decimal(24,18); unparseable text and ``NaN`` give null.

    Sums of exact decimals do not depend on the order rows are added in, so
    a share rounded after summing is the same however the rows are
    partitioned.  Six integer digits leave room for sums of many shares while
    keeping additions and products within Spark's 38-digit limit, so no
    step drops a decimal.
    """
    return _col(c).try_cast(SHARE_DECIMAL)


def floor_zero(c: str | Column, eps: float = presets.ZERO_FLOOR) -> Column:
    """Replace an exact zero by a small positive amount; nulls stay null."""
    v = _col(c)
    return F.when(v == 0, F.lit(eps)).otherwise(v)


def midpoint(lo: str | Column, hi: str | Column) -> Column:
    """Mean of the two bounds of a range."""
    return (_col(lo) + _col(hi)) / 2


def week_start_sunday(c: str | Column) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    d = _col(c)
    return F.date_sub(d, F.dayofweek(d) - 1)


def parse_number(c: str | Column) -> Column:
    """The first number found in a text, ignoring any prefix such as ``≤``."""
    found = F.regexp_extract(_col(c), r"[-+]?[0-9]*\.?[0-9]+", 0)
    return F.when(found != "", found.try_cast("double"))


def censored_amount(c: str | Column, value: float = presets.CENSORED_VALUE) -> Column:
    """True for a censored "at most 100" amount such as ``≤100``.

    The text has exactly four characters, contains ``100`` and its number is
    100, so ``100``, ``1000`` and ``1100`` are exact amounts.  Null gives false.
    """
    t = _col(c)
    return F.coalesce(
        (F.length(t) == 4) & t.contains(str(int(value))) & (parse_number(t) == value),
        F.lit(False),
    )


def batch_key(*cols: str | Column) -> Column:
    """A 256-bit key, as hex text, equal exactly when all inputs are equal.

    The inputs are serialised with their nulls kept, so a null, an empty text
    and the text ``NA`` give three different keys, and a value cannot move
    from one column to its neighbour without changing the key.
    """
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def keyed_whole_number(lo: int, hi: int, *cols: str | Column) -> Column:
    """A whole number in ``[lo, hi]`` fixed by the given key columns.

    Equal keys always give the same number, so repeated delivery of a row or a
    re-run cannot change results that depend on it.  The key columns are
    written as text with a marker for null, joined by a unit separator, and
    the first 32 bits of their MD5 digest pick the number; any SQL engine
    with ``md5`` can reproduce it.
    """
    parts = [F.coalesce(F.concat(F.lit("v:"), _col(c).cast("string")), F.lit("null")) for c in cols]
    digest = F.md5(F.concat_ws("\u001f", *parts))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.pmod(h, F.lit(hi - lo + 1)) + F.lit(lo)).cast("double")
