"""Ordered, first-match-wins attribution rules.

A rule table holds ``rule_order``, a case-sensitive regular expression
``pattern`` (unanchored: it may match anywhere in the text) and a ``party``
label.  The rules become one ``CASE WHEN`` expression, so attribution runs
inside generated code on every executor without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscope import presets


def collect_rules(rules: DataFrame, max_rules: int = presets.MAX_RULES) -> list[tuple[str, str]]:
    """The rules as ``(pattern, party)`` pairs in rule order.

    The rule table is a small dimension; at most ``max_rules + 1`` rows are
    brought to the driver, and more than ``max_rules`` is an error.
    """
    rows = rules.select("rule_order", "pattern", "party").limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"rule table has more than the limit of {max_rules} rows")
    rows = sorted(rows, key=lambda r: (r["rule_order"] is None, r["rule_order"]))
    return [(r["pattern"], r["party"]) for r in rows]


def rules_expression(rules: list[tuple[str, str]], text: str | Column) -> Column:
    """The label of the first rule whose pattern matches ``text``, else null."""
    t = F.col(text) if isinstance(text, str) else text
    expr = None
    for pattern, party in rules:
        cond = t.rlike(pattern)
        expr = F.when(cond, F.lit(party)) if expr is None else expr.when(cond, F.lit(party))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(None).cast("string"))


def attribute_party(df: DataFrame, rules: DataFrame | list[tuple[str, str]], text_col: str,
                    out_col: str = "party") -> DataFrame:
    """Add ``out_col`` with the party the ordered rules give for ``text_col``."""
    pairs = collect_rules(rules) if isinstance(rules, DataFrame) else rules
    return df.withColumn(out_col, rules_expression(pairs, text_col))
