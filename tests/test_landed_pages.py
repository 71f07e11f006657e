import datetime as dt
import json

import pytest

from adscope.plans.landed_pages import merge_ad_pages, page_ads, parse_pages
from tests.conftest import data_dir


def _plain(value):
    """Rows as dictionaries, as the JSON module gives them."""
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items() if v is not None}
    return [_plain(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_latest_row_of_each_ad_wins_and_a_second_run_changes_nothing(spark, folder):
    root, expected = data_dir(folder), {}

    def offer(ad, pulled_at, *place):
        order = (pulled_at, *place)
        if ad.get("id") is not None and (ad["id"] not in expected or order > expected[ad["id"]][0]):
            expected[ad["id"]] = order, ad

    for row in spark.read.parquet(f"{root}/library_ads.parquet").collect():
        offer(_plain(row), row.pulled_at, 0, "", 0)
    for page in spark.read.parquet(f"{root}/ad_pages.parquet").collect():
        try:
            ads = json.loads(page.body).get("data") or []
        except json.JSONDecodeError:
            ads = []
        for place, ad in enumerate(ads):
            offer(ad, page.pulled_at, 1, page.file_name, place)
    for _ in range(2):
        found = {r.id: r for r in merge_ad_pages(spark, root).collect()}
        assert found.keys() == expected.keys()
        for key, (order, ad) in expected.items():
            row = found[key]
            assert row.pulled_at == order[0]
            for c in ("page_name", "ad_creative_body", "spend", "impressions", "demographic_distribution", "region_distribution"):
                assert _plain(row[c]) == ad.get(c), (key, c)


def test_pages_that_are_not_one_whole_object_give_a_reason(spark):
    # Page bodies made up for the test, most of them deliberately broken.
    bodies = ['{"data": [{"id": "1"}]}', '{"data": []}', '{"data": [{"id": "1"}', '{"data": []} {"data": []}',
              '{"data": []}, {"data": []}', '{"error": {"code": 1}}', "", "[]"]
    pages = spark.createDataFrame([(str(i), dt.datetime(2021, 3, 1), b) for i, b in enumerate(bodies)],
                                  "file_name string, pulled_at timestamp, body string")
    reasons = {int(r.file_name): r.reason for r in parse_pages(pages).collect()}
    assert [i for i, r in sorted(reasons.items()) if r is None] == [0, 1]
    assert reasons[5] == "no list of ads"


def test_entries_that_are_no_ads_cost_only_themselves(spark):
    # Made up for the test: a list with a number, a text, a null and a list among the ads.
    body = '{"data": [{"id": "1", "page_name": "a \\"b\\" \\u00e9"}, 5, "x", null, [], {"page_id": "9"}, {"id": "2", "spend": {"lower_bound": "3"}}]}'
    pages = spark.createDataFrame([("a", dt.datetime(2021, 3, 1), body)], "file_name string, pulled_at timestamp, body string")
    parsed = parse_pages(pages)
    assert parsed.first().reason is None
    assert [(r.id, r.place, r.page_name, r.spend and r.spend.lower_bound) for r in page_ads(parsed).collect()] == [("1", 0, 'a "b" é', None), ("2", 6, None, "3")]
