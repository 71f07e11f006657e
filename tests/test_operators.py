"""Generic operators on small hand-built tables, checked against brute force."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from adscope.operators.aggregates import lenient_sum, share_of_group, strict_mean, strict_median, strict_sum
from adscope.operators.completion import complete_dates, complete_labels, complete_labels_within
from adscope.operators.dedupe import first_per_key, latest_per_key, merge_snapshot


def test_strict_aggregates_propagate_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 4.0), ("c", None)], "g string, v double")
    got = {r["g"]: tuple(r)[1:] for r in df.groupBy("g").agg(
        strict_sum("v"), strict_median("v"), strict_mean("v"), lenient_sum("v")).collect()}
    assert got == {"a": (None, None, None, 1.0), "b": (6.0, 3.0, 3.0, 6.0), "c": (None, None, None, 0.0)}


def test_share_of_group_adds_to_100_and_survives_zero_total(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 0)], "g string, l string, n bigint")
    rows = share_of_group(df, ["g"], "n", "p").collect()
    assert math.isclose(sum(r["p"] for r in rows if r["g"] == "a"), 100.0)
    assert [r["p"] for r in rows if r["g"] == "b"] == [None]


def test_complete_labels_includes_null_label_and_keeps_sums(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", None, 1), ("b", "y", 3)], "g string, l string, n bigint")
    out = complete_labels(df, ["g"], "l", {"n": 0})
    got = sorted((r["g"], r["l"] or "", r["n"]) for r in out.collect())
    assert got == [("a", "", 1), ("a", "x", 2), ("a", "y", 0), ("b", "", 0), ("b", "x", 0), ("b", "y", 3)]
    assert out.agg(F.sum("n")).first()[0] == df.agg(F.sum("n")).first()[0]


def test_complete_labels_within_uses_group_labels_only(spark):
    df = spark.createDataFrame([("p", 1, "m", 0.5), ("p", 2, "f", None), ("q", 3, "z", 1.0)],
                               "g string, id int, l string, v double")
    out = complete_labels_within(df, ["g"], ["id"], "l", {"v": 0.0})
    got = sorted((r["g"], r["id"], r["l"], r["v"]) for r in out.collect())
    # The existing null stays null; added cells get the fill value.
    assert got == [("p", 1, "f", 0.0), ("p", 1, "m", 0.5), ("p", 2, "f", None), ("p", 2, "m", 0.0),
                   ("q", 3, "z", 1.0)]


def test_complete_dates_fills_the_table_wide_span(spark):
    d = dt.date(2020, 9, 6)
    df = spark.createDataFrame([("a", d, 1.0), ("b", d + dt.timedelta(14), None)], "k string, d date, v double")
    out = complete_dates(df, ["k"], "d", {"v": 0.0}, step_days=7)
    got = sorted((r["k"], r["d"], r["v"]) for r in out.collect())
    days = [d + dt.timedelta(7 * i) for i in range(3)]
    assert got == [("a", days[0], 1.0), ("a", days[1], 0.0), ("a", days[2], 0.0),
                   ("b", days[0], 0.0), ("b", days[1], 0.0), ("b", days[2], None)]


def test_keep_one_row_per_key_by_order(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("k", 2, "mid"), ("j", 1, None)],
                               "k string, t int, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect()) == [("j", 1, None), ("k", 3, "new")]
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["t"]).collect()) == [("j", 1, None), ("k", 1, "old")]


def test_merge_snapshot_laws(spark):
    schema = "id string, t int, v string"
    archive = spark.createDataFrame([("1", 1, "a"), ("2", 1, "b")], schema)
    fresh = spark.createDataFrame([("2", 2, "B"), ("3", 2, "c")], schema)
    once = merge_snapshot(fresh, archive, ["id"], ["t"])
    twice = merge_snapshot(fresh, once, ["id"], ["t"])
    expected = [("1", 1, "a"), ("2", 2, "B"), ("3", 2, "c")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
    # An older pull arriving late does not replace a newer row.
    late = spark.createDataFrame([("2", 0, "stale")], schema)
    assert sorted(tuple(r) for r in merge_snapshot(late, once, ["id"], ["t"]).collect()) == expected


def _hinges(values):
    v = sorted(values)
    n = len(v)
    depth = math.floor((n + 3) / 2) / 2

    def at(pos):
        return (v[math.floor(pos) - 1] + v[math.ceil(pos) - 1]) / 2

    q1, q2, q3 = at(depth), at((n + 1) / 2), at(n + 1 - depth)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [x for x in v if lo <= x <= hi]
    return q1, q2, q3, min(inside), max(inside), n - len(inside), n


def test_normalize_columns_snake_cases_without_losing_columns(spark):
    from adscope.operators.reshape import normalize_columns

    df = spark.createDataFrame([(1, 2, 3)], "`Page ID` int, `Amount spent (EUR)` int, `page id` int")
    assert normalize_columns(df).columns == ["page_id", "amount_spent_eur", "page_id_2"]


def test_filters(spark):
    from adscope.operators.reshape import drop_incomplete, filter_matching, filter_members, filter_since

    df = spark.createDataFrame([("a", 1), ("b", None), (None, 3), ("PvDA", 4)], "p string, v int")
    assert sorted(r["v"] for r in filter_since(df, "v", 3).collect()) == [3, 4]
    assert sorted(r["p"] or "" for r in filter_members(df, "p", ["a"], negate=True).collect()) == ["", "PvDA", "b"]
    assert [r["p"] for r in filter_members(df, "p", ["a"]).collect()] == ["a"]
    assert [r["p"] for r in filter_matching(df, "p", ["PvD.", "^z"]).collect()] == ["PvDA"]
    assert drop_incomplete(df, ["p", "v"]).count() == 2


def test_attach_attribute_falls_back_by_key(spark):
    from adscope.operators.decorate import FALLBACK_COLORS, attach_attribute

    df = spark.createDataFrame([("A", 1), ("B", 2), ("B", 3), (None, 4)], "advertiser_name string, n int")
    dim = spark.createDataFrame([("A", "#000000")], "advertiser_name string, color string")
    got = {(r["advertiser_name"], r["n"]): r["color"] for r in attach_attribute(df, dim, "advertiser_name", "color").collect()}
    assert got[("A", 1)] == "#000000"
    assert got[("B", 2)] == got[("B", 3)] and got[("B", 2)] in FALLBACK_COLORS
    assert got[(None, 4)] in FALLBACK_COLORS


def test_ngrams(spark):
    from adscope.functions.text import ngrams

    df = spark.createDataFrame([(["a", "b", "c", "d"],), (["a", "b"],), ([],)], "t array<string>")
    assert [r[0] for r in df.select(ngrams("t", 3)).collect()] == [["a b c", "b c d"], [], []]
    assert [r[0] for r in df.select(ngrams("t", 2)).collect()] == [["a b", "b c", "c d"], ["a b"], []]


def test_more_rules_than_an_expression_holds_are_refused(spark, small_dir):
    import pytest

    from adscope.functions.rules import collect_rules
    from adscope.sources.tables import read_table

    with pytest.raises(ValueError):
        collect_rules(read_table(spark, small_dir, "party_rules"), max_rules=2)
    assert len(collect_rules(read_table(spark, small_dir, "party_rules"))) == 17


def test_completion_takes_any_number_of_labels(spark):
    df = spark.range(120_000).selectExpr("if(id % 2 = 0, 'a', 'b') as g", "string(id) as l", "1 as n")
    full = complete_labels(df, ["g"], "l", {"n": 0})
    assert full.selectExpr("count(*)", "sum(n)").first() == (240_000, 120_000)


def test_dates_off_the_grid_stay(spark):
    day = dt.date(2021, 1, 3)
    rows = [("a", day, 1.0), ("a", day + dt.timedelta(14), 2.0), ("a", day + dt.timedelta(3), 3.0), ("b", None, 4.0)]
    out = complete_dates(spark.createDataFrame(rows, "k string, d date, v double"), ["k"], "d", {"v": 0.0}, step_days=7).collect()
    assert sum(r.v for r in out) == 10 and len(out) == 8
    cut = complete_dates(spark.createDataFrame(rows[:2], "k string, d date, v double"), ["k"], "d", {"v": 0.0}, start=day, end=day).collect()
    assert sorted(r.v for r in cut) == [1.0, 2.0]


def test_a_missing_number_makes_an_exact_sum_null(spark):
    from adscope.operators.aggregates import strict_exact_sum

    assert spark.createDataFrame([(1.0,), (float("nan"),)], "v double").agg(strict_exact_sum("v")).first()[0] is None
