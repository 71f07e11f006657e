"""Plan properties: no Python in the hot path, no pair products, pushed filters, pruned scans."""

import pytest

from adscope.plans import library_marts, search_marts, snap_marts, spend_marts, text_marts, views
from adscope.sources.tables import read_table

JOBS = [library_marts.unique_ad_totals, library_marts.unique_ad_timeline, library_marts.audience_by_gender,
        library_marts.audience_by_age, library_marts.audience_by_region, library_marts.vanished_ads,
        search_marts.creative_timeline, search_marts.age_targeting_mix, snap_marts.snap_daily_activity,
        spend_marts.cumulative_spend, spend_marts.regional_cumulative_spend, text_marts.top_bigrams,
        views.gender_share_box_stats, views.ranked_spend]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pair_products(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [node for node in FORBIDDEN if node in plan]


def test_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(search_marts.build_search_ads(read_table(spark, small_dir, "creative_stats")))
    assert "StringContains(regions,NL)" in plan
    assert "GreaterThanOrEqual(date_range_start" in plan
    plan = _plan(snap_marts.build_snap_ads(read_table(spark, small_dir, "snap_ads")))
    assert "EqualTo(country_code,NL)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(library_marts.unique_ad_totals(spark, small_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for unused in ("demographic_distribution", "region_distribution", "ad_snapshot_url", "publisher_platforms",
                   "funding_entity"):
        assert all(unused not in s for s in schemas), unused


@pytest.mark.parametrize("job", [library_marts.audience_by_gender, library_marts.audience_by_region,
                                 library_marts.unique_ad_timeline], ids=lambda j: j.__name__)
def test_multi_branch_jobs_do_not_rescan_the_pulls(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    # The archive (or daily table) was checkpointed once; the executed plan,
    # subqueries included, reads that instead of the pulls.
    assert "library_ads.parquet" not in final


@pytest.mark.parametrize("job", [views.gender_share_box_stats, views.age_share_box_stats, views.reach_box_stats],
                         ids=lambda j: j.__name__)
def test_box_statistics_do_not_shuffle_ad_texts(spark, small_dir, job):
    query = job(spark, small_dir)._jdf.queryExecution()
    nodes = query.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n")
    shuffled = [n for n in nodes if ") Exchange" in n or ") Scan ExistingRDD" in n]
    assert shuffled and not [n for n in shuffled if "ad_creative_body" in n]


def test_stored_archive_gives_batches_without_reading_texts(spark, small_dir, scratch):
    from adscope.operators.library import derived_columns, prepare_archive
    from adscope.plans import library_marts as lib
    from adscope.sources.tables import LIBRARY_ADS, read_table

    pulls = read_table(spark, small_dir, LIBRARY_ADS)
    archive = lib.update_ad_archive(pulls, scratch, derived=derived_columns())
    batches = lib.build_unique_ad_batches(archive, archive=prepare_archive(archive))
    assert "ad_creative_body" not in batches._jdf.queryExecution().executedPlan().toString()
    assert sorted(batches.collect()) == sorted(lib.build_unique_ad_batches(pulls).collect())
    again = lib.update_ad_archive(pulls, scratch, derived=derived_columns())
    assert again.columns == archive.columns and again.count() == archive.count()
