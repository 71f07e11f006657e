"""Writing and re-reading tables: versions, quarantine, refresh bundles, stream restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adscope.plans import library_marts as lib
from adscope.plans import spend_marts as spend
from adscope.plans.refresh import latest_bundle, run_refresh
from adscope.sources import versioned
from adscope.sources.tables import read_table
from adscope.streaming.daily_spend import stream_daily_spend
from tests.compare import diff


def test_versions_are_new_folders_and_uncommitted_ones_are_ignored(spark, scratch):
    root = os.path.join(scratch, "t")
    assert versioned.read_latest(spark, root) is None
    assert versioned.read_latest(spark, root, schema="a int").count() == 0
    df = spark.createDataFrame([(1,), (2,)], "a int")
    first = versioned.write_version(df, root, dt.datetime(2021, 1, 1))
    versioned.write_version(df.where("a = 1"), root, dt.datetime(2021, 1, 2))
    os.makedirs(os.path.join(root, "v=20990101T000000000000Z"))  # a stopped write: no commit marker
    assert len(versioned.list_versions(spark, root)) == 2
    latest = versioned.read_latest(spark, root)
    assert [r["a"] for r in latest.collect()] == [1]
    assert latest.first()["refreshed_at"] == dt.datetime(2021, 1, 2)
    assert spark.read.parquet(first).count() == 2


def test_ingested_pulls_quarantine_and_rerun(spark, small_dir, scratch):
    out, bad = os.path.join(scratch, "pulls"), os.path.join(scratch, "quarantine")
    ingested = lib.build_ingested_pulls(read_table(spark, small_dir, "library_ads"))
    for day in (1, 2):
        lib.write_ingested_pulls(ingested, out, bad, dt.datetime(2021, 1, day))
    n_valid = ingested.where("is_valid").count()
    assert len(versioned.list_versions(spark, out)) == 2
    assert versioned.read_latest(spark, out).count() == n_valid
    quarantined = versioned.read_latest(spark, bad)
    assert quarantined.count() == ingested.count() - n_valid
    assert quarantined.where(F.col("invalid_reason").isNull()).count() == 0


def test_spend_report_rows_partitioned_by_date(spark, small_dir, scratch):
    out, bad = os.path.join(scratch, "reports"), os.path.join(scratch, "bad")
    rows = spend.ingest_spend_reports(spark, small_dir)
    spend.write_spend_report_rows(rows, out, bad, dt.datetime(2021, 1, 1))
    path, _ = spend.write_spend_report_rows(rows, out, bad, dt.datetime(2021, 1, 2))
    assert versioned.read_latest(spark, out).count() == rows.where("report_date IS NOT NULL").count()
    assert versioned.read_latest(spark, bad).count() == rows.where("report_date IS NULL").count()
    assert any(name.startswith("report_date=") for name in os.listdir(path))


def test_region_rows_and_snap_ads_are_versioned(spark, small_dir, scratch):
    from adscope.plans import snap_marts

    rows = spend.ingest_region_reports(spark, small_dir)
    spend.write_region_report_rows(rows, os.path.join(scratch, "r"), os.path.join(scratch, "rq"))
    assert versioned.read_latest(spark, os.path.join(scratch, "r")).count() == rows.count()
    ads = snap_marts.ingest_snap_ads(spark, small_dir)
    snap_marts.write_snap_ads(ads, os.path.join(scratch, "s"))
    assert versioned.read_latest(spark, os.path.join(scratch, "s")).count() == ads.count()


def test_refresh_writes_a_bundle_and_merges_archives(spark, small_dir, scratch):
    out = os.path.join(scratch, "refresh")
    run_refresh(spark, small_dir, out, dt.datetime(2021, 3, 1))
    run_refresh(spark, small_dir, out, dt.datetime(2021, 3, 2))
    marts = latest_bundle(spark, out)
    assert {"unique_ad_totals", "cumulative_spend", "top_words", "audience_by_region"} <= set(marts)
    assert marts["unique_ad_totals"].first()["refreshed_at"] == dt.datetime(2021, 3, 2)
    assert len(versioned.list_versions(spark, os.path.join(out, "library_archive"))) == 2
    archive = versioned.read_latest(spark, os.path.join(out, "library_archive"))
    assert archive.count() == read_table(spark, small_dir, "library_ads").select("id").distinct().count()
    expected = sorted(tuple(r) for r in lib.unique_ad_totals(spark, small_dir).collect())
    assert sorted(tuple(r) for r in marts["unique_ad_totals"].drop("refreshed_at").collect()) == expected


def test_stream_restart_neither_loses_nor_doubles(spark, small_dir):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    first = rows(stream_daily_spend(spark, small_dir))
    again = rows(stream_daily_spend(spark, small_dir))
    batch = rows(spend.daily_spend(spark, small_dir))
    assert first == again == batch


def test_report_file_ingest_reads_each_file_once(spark, scratch):
    import csv

    from adscope.streaming.report_files import run_report_file_ingest

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land(name, rows):
        with open(os.path.join(landing, name), "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(["Page ID", "Page name", "Disclaimer", "Amount spent (EUR)", "Number of ads in Library"])
            w.writerows(rows)

    # Invented report rows.
    land("AdLibraryReport_2020-12-02_NL_yesterday_advertisers.csv", [["1", "Vonk", "Vonk", "≤100", "2"]])
    args = (os.path.join(scratch, "rows"), os.path.join(scratch, "bad"), os.path.join(scratch, "ck"), [("Vonk", "Vonk")])
    run_report_file_ingest(spark, landing, *args)
    land("AdLibraryReport_2020-12-03_NL_yesterday_advertisers.csv", [["1", "Vonk", "Vonk", "300", "2"],
                                                                     ["2", "Stem1", None, "100", "1"]])
    land("AdLibraryReport_undated_NL_yesterday_advertisers.csv", [["3", "X", "", "5", "1"]])
    run_report_file_ingest(spark, landing, *args)
    run_report_file_ingest(spark, landing, *args)
    rows = spark.read.parquet(args[0])
    got = sorted((str(r["report_date"]), r["page_id"], r["amount_eur"], r["censored"], r["party"]) for r in rows.collect())
    assert got == [("2020-12-02", "1", None, True, "Vonk"), ("2020-12-03", "1", 300.0, False, "Vonk"),
                   ("2020-12-03", "2", 100.0, False, None)]
    bad = spark.read.parquet(args[1]).collect()
    assert [(r["page_id"], r["reason"]) for r in bad] == [("3", "no date in file name")]


def test_archive_log_keeps_the_latest_row_whatever_the_arrival(spark, scratch):
    from adscope.streaming.archive_upsert import STREAM_ARCHIVE_COLUMNS, log_sink, read_archive

    schema = ("id string, pulled_at timestamp, page_id string, page_name string, ad_creative_body string, "
              "spend struct<lower_bound:string,upper_bound:string>, impressions struct<lower_bound:string,upper_bound:string>")
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)

    def rows(*items):
        return spark.createDataFrame([(i, t, "p", "P", body, None, None) for i, t, body in items], schema)

    log = os.path.join(scratch, "log")
    sink = log_sink(log)
    sink(rows(("1", t2, "new"), ("2", t1, "b")), 0)
    sink(rows(("1", t1, "old late row"), ("3", t1, "c")), 1)
    sink(rows(("1", t1, "ignored replay")), 1)  # a replayed epoch is skipped
    got = sorted((r["id"], r["ad_creative_body"]) for r in read_archive(spark, log, schema).collect())
    assert got == [("1", "new"), ("2", "b"), ("3", "c")]
    # After a compaction, reads start from the snapshot and still see later epochs.
    from adscope.streaming.archive_upsert import compact_archive

    assert compact_archive(spark, log, schema) is not None
    sink(rows(("2", t2, "B"), ("4", t1, "d")), 2)
    got = sorted((r["id"], r["ad_creative_body"]) for r in read_archive(spark, log, schema).collect())
    assert got == [("1", "new"), ("2", "B"), ("3", "c"), ("4", "d")]
    assert read_archive(spark, os.path.join(scratch, "none"), schema).columns == STREAM_ARCHIVE_COLUMNS


def test_archive_stream_restart_neither_loses_nor_doubles(spark, small_dir):
    from adscope.streaming.archive_upsert import stream_archive_upsert

    first = stream_archive_upsert(spark, small_dir)
    again = stream_archive_upsert(spark, small_dir)
    n_ids = read_table(spark, small_dir, "library_ads").select("id").distinct().count()
    assert first.count() == again.count() == n_ids
    assert again.select("id").distinct().count() == n_ids


def test_search_archive_update_is_idempotent(spark, small_dir, scratch):
    from adscope.plans.search_marts import merge_creative_bundles, update_search_archive

    root = os.path.join(scratch, "search")
    bundles = read_table(spark, small_dir, "creative_stats")
    first = update_search_archive(bundles, root, dt.datetime(2021, 1, 1))
    older = bundles.where(F.col("bundle_date") == F.lit(dt.date(2020, 11, 2)))
    second = update_search_archive(older, root, dt.datetime(2021, 1, 2))
    expected = sorted(map(tuple, merge_creative_bundles(spark, small_dir).collect()), key=repr)
    assert sorted(map(tuple, first.collect()), key=repr) == expected
    assert sorted(map(tuple, second.collect()), key=repr) == expected
    assert len(versioned.list_versions(spark, root)) == 2


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, scratch):
    from adscope.streaming.common import table_stream

    folder = os.path.join(scratch, "data")
    read_table(spark, small_dir, "snap_ads").repartition(3).write.parquet(os.path.join(folder, "snap_ads.parquet"))
    got = []
    query = (table_stream(spark, folder, "snap_ads").writeStream
             .foreachBatch(lambda batch, _: got.append(batch.count()))
             .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(got) == read_table(spark, small_dir, "snap_ads").count()


def test_archive_merged_day_by_day_equals_merged_at_once(spark, small_dir, scratch):
    pulls = read_table(spark, small_dir, "library_ads")
    days = sorted(r[0] for r in pulls.select(F.to_date("pulled_at")).distinct().collect())
    root = os.path.join(scratch, "archive")
    archive = None
    for i, day in enumerate(days):
        archive = lib.update_ad_archive(pulls.where(F.to_date("pulled_at") == F.lit(day)), root,
                                        dt.datetime(2021, 1, 1) + dt.timedelta(days=i))
    # Applying the last day's pull again changes nothing.
    again = lib.update_ad_archive(pulls.where(F.to_date("pulled_at") == F.lit(days[-1])), root,
                                  dt.datetime(2022, 1, 1))
    at_once = lib.merge_ad_archive(spark, small_dir)
    expected = sorted(map(repr, at_once.collect()))
    assert sorted(map(repr, archive.select(*at_once.columns).collect())) == expected
    assert sorted(map(repr, again.select(*at_once.columns).collect())) == expected


def test_regional_share_stream_restart_matches_batch(spark, small_dir):
    from adscope.streaming.regional_share import stream_regional_budget_share

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    first = rows(stream_regional_budget_share(spark, small_dir))
    again = rows(stream_regional_budget_share(spark, small_dir))
    assert first == again == rows(spend.regional_budget_share(spark, small_dir))


def test_ingest_jobs_add_only_what_is_new(spark, small_dir, scratch, monkeypatch):
    from adscope.plans import library_marts, spend_marts

    monkeypatch.setattr(library_marts, "job_folder", lambda *_: f"{scratch}/pulls")
    monkeypatch.setattr(spend_marts, "job_folder", lambda *_: f"{scratch}/reports")
    write, written = versioned.write_version, []

    def stop_second(df, root, *args, **kwargs):
        written.append(df.count())
        if len(written) == 2:
            raise RuntimeError("stopped")
        return write(df, root, *args, **kwargs)

    monkeypatch.setattr(versioned, "write_version", stop_second)
    with pytest.raises(RuntimeError):
        library_marts.ingest_library_pulls(spark, small_dir)
    first = library_marts.ingest_library_pulls(spark, small_dir).count()
    # The second run adds no pulls, and the quarantine rows that the stop kept out.
    assert written[0] == first and written[2] == 0 and written[3] == written[1] > 0
    rows = spend_marts.ingest_spend_reports(spark, small_dir).count()
    assert rows == spend_marts.ingest_spend_reports(spark, small_dir).count() and written[-2:] == [0, 0]


def test_repeated_delivery_leaves_regional_shares_as_they_are(spark, small_dir, scratch):
    from adscope.plans.spend_marts import regional_budget_share
    from adscope.streaming.regional_share import stream_regional_budget_share

    for table in ("party_rules", "parties", "region_reports"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        rows.write.parquet(f"{scratch}/{table}.parquet")
        if table == "region_reports":
            rows.write.mode("append").parquet(f"{scratch}/{table}.parquet")
    key = ("party", "region")
    expected = {tuple(r[c] for c in key): r.amount_spent_eur for r in regional_budget_share(spark, small_dir).collect()}
    for _ in range(2):
        found = {tuple(r[c] for c in key): r.amount_spent_eur for r in stream_regional_budget_share(spark, scratch).collect()}
        assert found == pytest.approx(expected)
        spark.read.parquet(f"{small_dir}/region_reports.parquet").write.mode("append").parquet(f"{scratch}/region_reports.parquet")
