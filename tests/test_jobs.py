"""Result tables whose output is not fixed to the row, checked by their laws.

Inputs are small tables built here (invented ad texts and names), with odd
rows: null keys, empty text, the text 'NA', repeated rows, late pulls.
"""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adscope.plans import library_marts as lib
from adscope.plans import spend_marts as spend
from adscope.plans import views
from adscope.sources.tables import read_table


@pytest.fixture(scope="module")
def library_schema(spark, small_dir):
    return read_table(spark, small_dir, "library_ads").schema


def ad(id, body="b", title="t", page="P", page_id="1", start="2020-10-01", spend=("100", "199"),
       impressions=("1000", "1999"), reach=("5000", None), pulled="2021-01-01 00:00:00", demo=None, regions=None):
    return {
        "id": id, "pulled_at": dt.datetime.fromisoformat(pulled), "page_id": page_id, "page_name": page,
        "funding_entity": None, "currency": "EUR", "ad_creation_time": None, "ad_delivery_start_time": start,
        "ad_delivery_stop_time": None, "ad_creative_body": body, "ad_creative_link_title": title,
        "ad_creative_link_caption": None, "ad_creative_link_description": None, "ad_snapshot_url": "u",
        "spend": None if spend is None else {"lower_bound": spend[0], "upper_bound": spend[1]},
        "impressions": None if impressions is None else {"lower_bound": impressions[0], "upper_bound": impressions[1]},
        "potential_reach": None if reach is None else {"lower_bound": reach[0], "upper_bound": reach[1]},
        "publisher_platforms": None, "demographic_distribution": demo, "region_distribution": regions,
    }


def frame(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def test_batches_separate_null_empty_and_na(spark, library_schema):
    rows = [ad("1", body=None), ad("2", body=""), ad("3", body="NA"), ad("4", body="NA"),
            ad("5", body="NA", page_id=None), ad("6", body=None, title=None), ad("7", start="n/a"),
            ad("8", impressions=("1000", None)), ad("3", body="NA")]
    out = {r["id"]: (r["batch_id"], r["batch_size"]) for r in
           lib.build_unique_ad_batches(frame(spark, library_schema, rows)).collect()}
    assert set(out) == {"1", "2", "3", "4", "5", "6"}
    assert out["3"] == out["4"] and out["3"][1] == 2
    assert len({out[k][0] for k in ("1", "2", "3", "5", "6")}) == 5


def test_batches_match_brute_force_on_the_small_tables(spark, small_dir):
    got = lib.unique_ad_batches(spark, small_dir).toPandas()
    arch = read_table(spark, small_dir, "library_ads").toPandas().sort_values("pulled_at").groupby("id").tail(1)
    start = pd.to_datetime(arch["ad_delivery_start_time"].str[:10], errors="coerce", format="%Y-%m-%d")
    lo = pd.to_numeric(arch["impressions"].map(lambda s: None if s is None else s["lower_bound"]), errors="coerce")
    hi = pd.to_numeric(arch["impressions"].map(lambda s: None if s is None else s["upper_bound"]), errors="coerce")
    measured = arch[(start >= "2020-09-01") & lo.notna() & hi.notna()]
    assert set(got["id"]) == set(measured["id"])
    keys = measured.set_index("id")[["ad_creative_body", "ad_creative_link_title", "page_name", "page_id"]]
    keys = keys.apply(lambda r: tuple("\0null" if v is None else v for v in r), axis=1)
    merged = got.set_index("id").join(keys.rename("key"))
    assert merged.groupby("key")["batch_id"].nunique().max() == 1
    assert merged.groupby("batch_id")["key"].nunique().max() == 1
    sizes = merged.groupby("batch_id")["batch_size"].agg(["first", "size"])
    assert (sizes["first"] == sizes["size"]).all()


def test_approximate_totals_stay_within_rank_bounds(spark, library_schema):
    # One batch of 1500 ids (approximate median) and one small batch (exact).
    big = [ad(str(i), body="big", spend=(str(i % 97), str(i % 97 + 99)), pulled="2021-01-02 00:00:00")
           for i in range(1500)]
    small = [ad(f"s{i}", body="small", spend=(str(10 * i), str(10 * i + 5))) for i in range(5)]
    df = frame(spark, library_schema, big + small)
    exact = {r["advertiser_name"]: r for r in lib.build_unique_ad_totals(df).collect()}["P"]
    approx = {r["advertiser_name"]: r for r in lib.build_unique_ad_totals(df, approx=True).collect()}["P"]
    assert approx["n"] == exact["n"] == 2
    lows = sorted(0.01 if i % 97 == 0 else float(i % 97) for i in range(1500))
    true_rank = 750
    lo_v, hi_v = lows[true_rank - 15 - 1], lows[true_rank + 15 - 1]
    small_part = 20.0 * 5
    assert lo_v * 1500 + small_part - 1e-6 <= approx["spend_range_min"] <= hi_v * 1500 + small_part + 1e-6


def test_approximate_totals_equal_exact_ones_for_small_batches(spark, small_dir):
    exact = sorted(tuple(r) for r in lib.unique_ad_totals(spark, small_dir).collect())
    approx = sorted(tuple(r) for r in lib.unique_ad_totals_approx(spark, small_dir).collect())
    assert exact == approx


def test_totals_do_not_depend_on_partitioning(spark, small_dir):
    ads = read_table(spark, small_dir, "library_ads")
    a = sorted(tuple(r) for r in lib.build_unique_ad_totals(ads).collect())
    b = sorted(tuple(r) for r in lib.build_unique_ad_totals(ads.repartition(13, "page_id")).collect())
    assert a == b


def test_last_running_total_equals_total(spark, small_dir):
    cum = lib.cumulative_timeline(spark, small_dir)
    last = cum.groupBy("advertiser_name").agg(F.max_by(F.struct(*cum.columns[2:]), "date_range_start").alias("s"))
    totals = {r["advertiser_name"]: r for r in lib.unique_ad_totals(spark, small_dir).collect()}
    for r in last.collect():
        t = totals[r["advertiser_name"]]
        assert r["s"]["n"] == t["n"]
        for c in ("spend_range_min", "impressions_range_max"):
            if t[c] is not None:
                assert math.isclose(r["s"][c], t[c], rel_tol=1e-9)


def test_cumulative_spend_bounds_formula(spark):
    base = spark.createDataFrame([("A", dt.date(2020, 12, 1), 900.0, 0), ("B", dt.date(2020, 12, 1), 90.0, 0)],
                                 "party string, report_date date, spent_since_sepfirst double, n_below_100 bigint")
    days = [dt.date(2020, 12, 2), dt.date(2020, 12, 3), dt.date(2020, 12, 4)]
    daily = spark.createDataFrame(
        [("A", days[0], 100.0, 1), ("A", days[1], 50.0, 0), ("A", days[2], 150.0, 2), ("C", days[0], 10.0, 0)],
        "party string, report_date date, amount_spent_eur double, n_below_100 bigint")
    parties = spark.createDataFrame([("A", "#000"), ("B", "#111"), ("C", "#222")], "advertiser_name string, color string")
    out = spend.build_cumulative_spend(base, daily, parties).collect()
    after = sorted((r["report_date"], r["cum_spent"], r["spent_lower_bound"], r["spent_upper_bound"])
                   for r in out if r["party"] == "A" and r["type"] == "after")
    s1 = 1000.0
    assert after == [(dt.date(2020, 12, 1), 900.0, 900.0, 900.0),
                     (days[0], s1, s1 - 49.99, s1 + 100.0),
                     (days[1], s1 + 50, s1 - 49.99 + 50, s1 + 100.0 + 50),
                     (days[2], s1 + 200, s1 - 49.99 + 50 + 0.02, s1 + 100.0 + 50 + 200.0)]
    before = sorted(r["cum_spent"] for r in out if r["party"] == "A" and r["type"] == "before")
    assert len(before) == 92 and math.isclose(before[0], 10.0) and math.isclose(before[-1], 920.0)
    assert {r["daily_growth"] for r in out if r["party"] == "A"} == {10.0}
    # A party without a baseline is null throughout; one with no daily rows keeps its baseline rows.
    assert all(r["cum_spent"] is None for r in out if r["party"] == "C")
    assert any(r["type"] == "after" for r in out if r["party"] == "C")
    assert [r["cum_spent"] for r in out if r["party"] == "B" and r["type"] == "after"] == [90.0]
    assert {r["color"] for r in out if r["party"] == "A"} == {"#000"}


def test_consistent_bounds_option(spark):
    base = spark.createDataFrame([("A", dt.date(2020, 12, 1), 0.0, 0)],
                                 "party string, report_date date, spent_since_sepfirst double, n_below_100 bigint")
    daily = spark.createDataFrame([("A", dt.date(2020, 12, 2), 50.0, 1), ("A", dt.date(2020, 12, 3), 50.0, 1)],
                                  "party string, report_date date, amount_spent_eur double, n_below_100 bigint")
    parties = spark.createDataFrame([("A", "#000")], "advertiser_name string, color string")
    out = spend.build_cumulative_spend(base, daily, parties, bounds="consistent").where("type = 'after'")
    last = out.orderBy(F.col("report_date").desc()).first()
    assert (last["cum_spent"], last["spent_lower_bound"], last["spent_upper_bound"]) == (100.0, 100.0 - 99.98, 200.0)


def test_regional_imputation_is_stable_and_bounded(spark, small_dir):
    a = spend.regional_spend(spark, small_dir)
    rows = spend.ingest_region_reports(spark, small_dir).where("censored").select("file_name", "page_id")
    imputed = a.join(rows, ["file_name", "page_id"]).select("amount_spent_eur").collect()
    assert imputed and all(1 <= r[0] <= 100 and r[0] == int(r[0]) for r in imputed)
    b = spend.regional_spend(spark, small_dir)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_regional_shares_add_to_100(spark, small_dir):
    out = spend.regional_budget_share(spark, small_dir).groupBy("party").agg(F.sum("budget_share").alias("s"))
    for r in out.collect():
        assert r["s"] is None or math.isclose(r["s"], 100.0, rel_tol=1e-9)


def test_advertiser_directory_links_and_counts(spark, small_dir):
    rows = views.advertiser_directory(spark, small_dir).collect()
    assert {r["platform"] for r in rows} == {"library", "search"}
    assert all(r["advertiser_id"] in r["profile_url"] for r in rows)
    n_library = read_table(spark, small_dir, "library_ads").select("id").distinct().count()
    assert sum(r["n_ads"] for r in rows if r["platform"] == "library") == n_library


@pytest.mark.parametrize("platform, metric, view", [
    ("library", "ads", "ranked"), ("search", "spend", "ranked"), ("library", "impressions", "ranked"),
    ("library", "spend", "cumulative"), ("search", "ads", "cumulative"), ("library", "reported_spend", "latest"),
    ("library", "reported_spend", "cumulative"), ("library", "gender", "distribution"),
    ("library", "age", "distribution"), ("library", "geo", "distribution"), ("library", "reach", "distribution"),
    ("search", "gender", "distribution"), ("search", "age", "distribution"), ("search", "geo", "distribution"),
])
def test_metric_view_cases(spark, small_dir, platform, metric, view):
    df = views.build_metric_view(spark, small_dir, platform, metric, view, "max")
    assert df.count() > 0


def test_metric_view_filters_advertisers_and_rejects_unknown_views(spark, small_dir):
    df = views.build_metric_view(spark, small_dir, "library", "ads", "ranked", advertisers=["Vonk"])
    assert {r["advertiser_name"] for r in df.collect()} <= {"Vonk"}
    with pytest.raises(ValueError):
        views.build_metric_view(spark, small_dir, "search", "reach", "distribution")


def test_vanished_ads_are_not_in_the_latest_pull(spark, small_dir):
    gone = {r["id"] for r in lib.vanished_ads(spark, small_dir).collect()}
    ads = read_table(spark, small_dir, "library_ads")
    last = ads.select(F.max(F.to_date("pulled_at"))).first()[0]
    latest = {r["id"] for r in ads.where(F.to_date("pulled_at") == last).select("id").collect()}
    every = {r["id"] for r in ads.select("id").collect()}
    assert gone == every - latest


def test_advertiser_directory_matches_brute_force(spark, small_dir):
    from adscope.plans.search_marts import merge_creative_bundles

    got = {(r["platform"], r["advertiser_id"]): (r["advertiser_name"], r["n_ads"])
           for r in views.advertiser_directory(spark, small_dir).collect()}
    pulls = read_table(spark, small_dir, "library_ads").select("id", "pulled_at", "page_id", "page_name").toPandas()
    latest = pulls.sort_values(["id", "pulled_at"]).groupby("id").tail(1)
    expected = {}
    for page, rows in latest.groupby("page_id"):
        name = rows.sort_values("pulled_at").iloc[-1]["page_name"]
        expected[("library", page)] = (name, rows["id"].nunique())
    ads = merge_creative_bundles(spark, small_dir).toPandas()
    for adv, rows in ads.groupby("advertiser_id"):
        expected[("search", adv)] = (rows.sort_values("bundle_date").iloc[-1]["advertiser_name"], rows["ad_id"].nunique())
    assert got == expected


def test_metric_view_cumulative_spend_matches_brute_force(spark, small_dir):
    view = views.build_metric_view(spark, small_dir, "library", "spend", "cumulative", "max").toPandas()
    timeline = lib.unique_ad_timeline(spark, small_dir).toPandas().sort_values(["advertiser_name", "date_range_start"])
    expected = {}
    for name, rows in timeline.groupby("advertiser_name"):
        running, broken = 0.0, False
        for d, v in zip(rows["date_range_start"], rows["spend_range_max"]):
            broken = broken or v is None or (isinstance(v, float) and math.isnan(v))
            running = None if broken else running + v
            expected[(name, d)] = running
    got = {(r.advertiser_name, r.date_range_start): r.value for r in view.itertuples()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert (v is None and (g is None or math.isnan(g))) or math.isclose(g, v, rel_tol=1e-9), k


def test_prepared_archive_equals_built_archive(spark, small_dir):
    from adscope.operators.library import ad_archive, prepare_archive

    pulls = read_table(spark, small_dir, "library_ads")
    keep = ("ad_creative_body", "demographic_distribution")
    built = ad_archive(pulls, keep)
    prepared = prepare_archive(lib.build_ad_archive(pulls, columns=pulls.columns), keep).select(*built.columns)
    assert sorted(map(repr, built.collect())) == sorted(map(repr, prepared.collect()))


def test_demographic_cells_keep_ads_without_cells_only_when_asked(spark, library_schema):
    from adscope.operators.library import ad_archive, demographic_cells

    rows = [ad("1", demo=[{"percentage": "0.25", "age": "18-24", "gender": "male"},
                          {"percentage": "NaN", "age": "25-34", "gender": "female"}]),
            ad("2", demo=None), ad("3", demo=[]), ad("4", start="2020-01-01", demo=None)]
    archive = ad_archive(frame(spark, library_schema, rows), keep=("demographic_distribution",))
    inner = sorted((r["id"], r["gender"], None if r["pct"] is None else float(r["pct"]))
                   for r in demographic_cells(archive).collect())
    assert inner == [("1", "female", None), ("1", "male", 0.25)]
    outer = sorted(r["id"] for r in demographic_cells(archive, outer=True).collect())
    assert outer == ["1", "1", "2", "3"]


def test_a_party_has_one_series_also_with_a_seed_row(spark):
    from adscope.plans.spend_marts import build_cumulative_spend, build_latest_reported_spend

    day = dt.date(2020, 12, 1)
    baseline = spark.createDataFrame([("A", day, 100.0, 2), ("A", day, 0.0, 0), ("B", day, 30.0, 0)],
                                     "party string, report_date date, spent_since_sepfirst double, n_below_100 bigint")
    daily = spark.createDataFrame([("A", dt.date(2020, 12, 2), 7.0, 0)],
                                  "party string, report_date date, amount_spent_eur double, n_below_100 bigint")
    parties = spark.createDataFrame([("A", "red"), ("B", "blue")], "advertiser_name string, color string")
    series = build_cumulative_spend(baseline, daily, parties)
    assert series.count() == series.select("party", "report_date", "type").distinct().count()
    latest = build_latest_reported_spend(series).orderBy("rank").collect()
    assert [(r.party, r.cum_spent, r["rank"]) for r in latest] == [("A", 107.0, 1), ("B", 30.0, 2)]


def test_rankings_of_chosen_advertisers_start_at_one(spark, small_dir):
    from adscope.plans.views import build_metric_view, ranked_ad_counts

    chosen = [r.advertiser_name for r in ranked_ad_counts(spark, small_dir).where("platform = 'library' and rank in (3, 5)").collect()]
    for metric in ("ads", "spend"):
        rows = build_metric_view(spark, small_dir, "library", metric, "ranked", advertisers=chosen).collect()
        assert sorted(r["rank"] for r in rows) == [1, 2] and {r.advertiser_name for r in rows} == set(chosen)
