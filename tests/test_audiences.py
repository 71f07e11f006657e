"""Audience shares per unique ad: any number of labels, and one shuffle for all of an ad's labels."""

import datetime as dt

from adscope.plans import library_marts as lib

SCHEMA = """page_name string, page_id string, batch_id string, ad_creative_body string, ad_creative_link_title string, start_day date,
    impressions_lower double, impressions_upper double, demographic_distribution array<struct<percentage string, age string, gender string>>"""


def ad(page, batch, cells, measured=True):
    return page, "1", batch, f"text of {batch}", None, dt.date(2021, 1, 1), 1.0, 2.0 if measured else None, cells


def test_every_label_has_its_median_however_many_there_are(spark):
    bands = [f"band {i:02}" for i in range(21)]
    rows = [ad("a", "x", [(f"0.{i:02}", band, "male") for i, band in enumerate(bands)]), ad("a", "x", [("0.5", bands[20], "male")]),
            ad("a", "y", []), ad("a", "z", [("no number", bands[3], "male")]), ad("only unmeasured", "u", [("1", "seen nowhere else", "male")], False),
            ad("no labels", "n", None)]
    found = lib.build_audience_by_age(None, archive=spark.createDataFrame(rows, SCHEMA)).collect()
    shares = {(r.ad_creative_body, r.age): r.percentage for r in found}
    assert len(found) == len(shares) == 3 * 21 and {r.advertiser_name for r in found} == {"a"}
    assert [shares["text of x", band] for band in bands] == [i / 2 for i in range(20)] + [35.0]
    assert {shares["text of y", band] for band in bands} == {0.0}
    assert [band for band in bands if shares["text of z", band] is None] == [bands[3]]


def test_an_ad_is_shuffled_once_for_all_its_labels(spark):
    archive = spark.createDataFrame([ad("a", "x", [("0.5", "18-24", "male"), ("0.5", "25-34", "female")])], SCHEMA)
    for build in (lib.build_audience_by_gender, lib.build_audience_by_age):
        plan = build(None, archive=archive)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
