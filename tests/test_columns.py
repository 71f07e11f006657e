"""Scalar column expressions on small hand-built rows, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from adscope.functions.columns import (
    batch_key, censored_amount, day_from_text, floor_zero, keyed_whole_number, parse_number, to_exact_share,
    to_fraction, week_start_sunday,
)
from adscope.functions.rules import rules_expression
from adscope.functions.text import bigrams, tokens


def test_censored_amount(spark):
    df = spark.createDataFrame([("≤100",), ("100",), ("1000",), ("1100",), (None,), ("≤1000",), ("abc",)], "a string")
    got = [r[0] for r in df.select(censored_amount("a")).collect()]
    assert got == [True, False, False, False, False, False, False]


def test_parse_number_skips_prefix(spark):
    df = spark.createDataFrame([("≤100",), ("12.5 EUR",), ("none",), (None,)], "a string")
    assert [r[0] for r in df.select(parse_number("a")).collect()] == [100.0, 12.5, None, None]


def test_day_from_text_takes_date_as_written(spark):
    df = spark.createDataFrame([("2020-09-01T23:59:00+0000",), ("2020-09-02",), ("n/a",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(day_from_text("t")).collect()]
    assert got == [dt.date(2020, 9, 1), dt.date(2020, 9, 2), None, None, None]


def test_week_starts_on_sunday(spark):
    days = [dt.date(2020, 9, 6), dt.date(2020, 9, 7), dt.date(2020, 9, 12), dt.date(2020, 9, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start_sunday("d")).collect()]
    assert got == [dt.date(2020, 9, 6)] * 3 + [dt.date(2020, 9, 13)]


def test_floor_zero_keeps_nulls(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (None,)], "v double")
    assert [r[0] for r in df.select(floor_zero("v")).collect()] == [0.01, 5.0, None]


def test_shares_drop_nan(spark):
    df = spark.createDataFrame([("0.25",), ("NaN",), ("x",), (None,)], "p string")
    assert [r[0] for r in df.select(to_fraction("p")).collect()] == [0.25, None, None, None]
    got = [r[0] for r in df.select(to_exact_share("p")).collect()]
    assert got[0] == 0.25 and got[1:] == [None, None, None]


def test_batch_key_keeps_nulls_apart(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("NA", "a"), ("a", "a"), ("a", "a")]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(batch_key("x", "y")).collect()]
    assert len(set(keys[:5])) == 5
    assert keys[4] == keys[5]


def test_keyed_whole_number_is_fixed_by_its_key(spark):
    rows = [(f"file_{i % 37}.csv", str(i)) for i in range(2000)] + [(None, "1"), ("f", None)]
    df = spark.createDataFrame(rows, "f string, p string")
    v = df.select(keyed_whole_number(1, 100, "f", "p").alias("v"))
    stats = v.agg(F.min("v"), F.max("v"), F.count_distinct("v")).first()
    assert stats[0] >= 1 and stats[1] <= 100 and stats[2] > 90
    again = df.repartition(7).select(keyed_whole_number(1, 100, "f", "p").alias("v"))
    assert sorted(r[0] for r in v.collect()) == sorted(r[0] for r in again.collect())


def test_rules_first_match_wins_and_are_case_sensitive(spark):
    rules = [("SV", "SV"), ("Partij|PVW", "PVW"), ("Vonk", "Vonk")]
    df = spark.createDataFrame([("Betaald door PVW en SV",), ("partij",), ("SVx",), (None,), ("Vonk",)], "t string")
    got = [r[0] for r in df.select(rules_expression(rules, "t")).collect()]
    assert got == ["SV", None, "SV", None, "Vonk"]


def test_tokens_keep_hosts_and_numbers(spark):
    df = spark.createDataFrame([("Kijk op WWW.x.example of bit.ly, 2021!  Dag’s  ",), ("",), ("👉",)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [["kijk", "op", "www.x.example", "of", "bit.ly", "2021", "dag’s"], [], []]


def test_bigrams_never_fail_on_short_text(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(bigrams("t")).collect()]
    assert got == [["a b", "b c"], [], []]
