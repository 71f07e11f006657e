"""Property tests of column expressions on generated rows, checked against plain Python."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adscope.functions.columns import batch_key, censored_amount, week_start_sunday

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=1, max_size=40))
def test_week_start_is_the_sunday_on_or_before(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for d, w in zip(days, (r[0] for r in df.select(week_start_sunday("d")).collect())):
        assert w.weekday() == 6 and w <= d < w + dt.timedelta(days=7)


def _censored(text):
    if text is None or len(text) != 4 or "100" not in text:
        return False
    m = re.search(r"[-+]?[0-9]*\.?[0-9]+", text)
    return m is not None and float(m.group(0)) == 100.0


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="≤<10 .5a", max_size=6),
                          st.sampled_from(["≤100", "100", "1000", "<100", "≤1000", " 100"])), max_size=40))
def test_censoring_test_matches_its_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [r[0] for r in df.select(censored_amount("a")).collect()]
    assert got == [_censored(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["", "NA", "a", "b", "a b"])),
                          st.one_of(st.none(), st.sampled_from(["", "NA", "a", "x"]))), min_size=1, max_size=30))
def test_batch_keys_are_equal_exactly_when_inputs_are(spark, rows):
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(batch_key("x", "y")).collect()]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            assert (keys[i] == keys[j]) == (a == b)
