"""Readers of landed files: response pages and report CSVs, by exact round trip."""

import csv
import json
import os

from pyspark.sql import functions as F

from adscope.plans.spend_marts import build_region_report_rows, build_spend_report_rows
from adscope.sources.files import read_ad_pages, read_region_report_csvs, read_report_csvs


def test_ad_pages_read_back_every_field(spark, scratch):
    # Two invented ads in one response page, plus a page with a mistyped field.
    ads = [
        {"id": "11", "page_id": "7", "page_name": "Stem1", "funding_entity": "Betaald door Stem1",
         "ad_delivery_start_time": "2020-10-01T10:00:00+0000", "ad_creative_body": "Stem  op ons!\n",
         "spend": {"lower_bound": "0", "upper_bound": "99"}, "impressions": {"lower_bound": "1000"},
         "publisher_platforms": ["facebook"],
         "demographic_distribution": [{"percentage": "0.5", "age": "18-24", "gender": "male"}],
         "region_distribution": [{"percentage": "1", "region": "Hollen Waard"}]},
        {"id": "12", "page_id": "7", "page_name": "Stem1", "ad_creative_body": None},
    ]
    with open(os.path.join(scratch, "page1.json"), "w", encoding="utf-8") as f:
        json.dump({"data": ads, "paging": {"next": "x"}}, f)
    with open(os.path.join(scratch, "page2.json"), "w", encoding="utf-8") as f:
        json.dump({"data": [{"id": "13", "spend": "not a range"}]}, f)
    rows = {r["id"]: r for r in read_ad_pages(spark, scratch).collect()}
    assert set(rows) == {"11", "12", "13"}
    a = rows["11"]
    assert a["ad_creative_body"] == "Stem  op ons!\n" and a["impressions"]["upper_bound"] is None
    assert a["demographic_distribution"][0]["gender"] == "male" and a["region_distribution"][0]["percentage"] == "1"
    assert a["pulled_at"] is not None and rows["12"]["spend"] is None


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_report_csvs_carry_their_file_names(spark, scratch):
    header = ["Page ID", "Page name", "Disclaimer", "Amount spent (EUR)", "Number of ads in Library"]
    # Invented report rows; one censored amount, one quoted name with a comma.
    _write_csv(os.path.join(scratch, "AdLibraryReport_2020-12-03_NL_yesterday_advertisers.csv"), header,
               [["1", "Vonk, de partij", "Betaald door Vonk", "≤100", "3"], ["2", "Stem1", "", "250", "1"]])
    _write_csv(os.path.join(scratch, "AdLibraryReport_2020-12-01_NL_last_90_days_advertisers.csv"), header,
               [["1", "Vonk, de partij", "Betaald door Vonk", "1200", "9"]])
    _write_csv(os.path.join(scratch, "notes.csv"), ["x"], [["y"]])
    rows = read_report_csvs(spark, scratch)
    assert rows.columns == ["file_name", "page_id", "page_name", "disclaimer", "amount_spent_eur",
                            "number_of_ads_in_library"]
    typed = build_spend_report_rows(rows, [("Vonk", "Vonk")]).collect()
    got = sorted((r["kind"], str(r["report_date"]), r["page_name"], r["amount_eur"], r["censored"], r["party"])
                 for r in typed)
    assert got == [("90_days", "2020-12-01", "Vonk, de partij", 1200.0, False, "Vonk"),
                   ("daily", "2020-12-03", "Stem1", 250.0, False, None),
                   ("daily", "2020-12-03", "Vonk, de partij", None, True, "Vonk")]


def test_region_report_csvs_decode_the_region(spark, scratch):
    header = ["Page ID", "Page name", "Disclaimer", "Amount spent (EUR)"]
    _write_csv(os.path.join(scratch, "regions", "AdLibraryReport_2021-01-04_NL_yesterday_Hollen Waard.csv"), header,
               [["5", "RV", "Reformatorisch", "≤100"]])
    rows = build_region_report_rows(read_region_report_csvs(spark, scratch), [("RV|Reformatorisch", "RV")])
    r = rows.select("region", F.col("report_date").cast("string"), "censored", "party").first()
    assert tuple(r) == ("Hollen Waard", "2021-01-04", True, "RV")


def test_report_columns_are_found_by_name(spark, scratch):
    from adscope.sources.files import read_report_csvs

    # Made-up reports with their columns in different orders.
    files = {"a_advertisers.csv": 'Page ID,Page name,Amount spent (EUR)\n1,"Een, ""twee""",5\n',
             "b_advertisers.csv": "\ufeffAmount spent (EUR),Disclaimer,Page name,Page ID\r\n\u2264100,,Drie,2\r\n"}
    for name, body in files.items():
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as f:
            f.write(body)
    rows = read_report_csvs(spark, scratch).orderBy("page_id").collect()
    assert [tuple(r)[:5] for r in rows] == [("a_advertisers.csv", "1", 'Een, "twee"', None, "5"), ("b_advertisers.csv", "2", "Drie", None, "\u2264100")]


def test_report_columns_far_to_the_right_are_read(spark, scratch):
    with open(f"{scratch}/wide_advertisers.csv", "w") as f:
        f.write(",".join([*(f"Other {i}" for i in range(30)), "Page ID", "Amount spent (EUR)"]) + "\n" + "x," * 30 + "7,250\n")
    assert [(r.page_id, r.amount_spent_eur) for r in read_report_csvs(spark, scratch).collect()] == [("7", "250")]
