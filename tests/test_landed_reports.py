import csv
import io
import re

from adscope.plans.landed_reports import load_report_files


def test_equals_the_csv_module_and_takes_each_file_once(spark, small_dir):
    expected = []
    for f in spark.read.parquet(f"{small_dir}/report_files.parquet").collect():
        rows = list(csv.DictReader(io.StringIO(f.body.removeprefix("﻿"))))
        day = re.search(r"\d{4}-\d\d-\d\d", f.file_name)
        if day and rows and "Amount spent (EUR)" in rows[0]:
            expected += [(f.file_name, day[0], r["Page ID"] or None, r["Page name"] or None, r["Disclaimer"] or None) for r in rows]
    for _ in range(2):
        found = load_report_files(spark, small_dir).collect()
        assert sorted(((r.file_name, str(r.report_date), r.page_id, r.page_name, r.disclaimer) for r in found), key=str) == sorted(expected, key=str)
    assert {r.kind for r in found} <= {"90_days", "daily", "region"} and all((r.region is not None) == (r.kind == "region") for r in found)
    assert all(r.censored is not True or r.amount_eur is None for r in found)
