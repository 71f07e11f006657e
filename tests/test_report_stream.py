import csv
import io
import re
from collections import defaultdict
from urllib.parse import unquote

import pytest

from adscope.functions.rules import collect_rules
from adscope.sources.tables import read_table
from adscope.streaming.common import read_stream
from adscope.streaming.report_files import run_report_totals, stream_report_files
from tests.conftest import data_dir


def expected(files, rules):
    """The sums by Python's own CSV reader: {(date, party): [daily min, daily max, region min, region max]}."""
    sums = defaultdict(lambda: [None] * 4)
    for name, body in files:
        day, kind = re.search(r"\d{4}-\d\d-\d\d", name), re.search("_yesterday_(advertisers)?", unquote(name))
        rows = list(csv.DictReader(io.StringIO(body.removeprefix("﻿"))))
        if not day or not kind or any("Amount spent (EUR)" not in r for r in rows):
            continue
        for r in rows:
            text = r["Amount spent (EUR)"]
            low, high = (0.01, 100) if text == "≤100" else (float(text or 0),) * 2
            party = next((p for pattern, p in rules if re.search(pattern, r["Disclaimer"] or "")), None) if r["Disclaimer"] else None
            own, at = sums[day[0], party], 0 if kind[1] else 2
            own[at], own[at + 1] = (own[at] or 0) + low, (own[at + 1] or 0) + high
    return dict(sums)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_that_land_in_parts_count_once(spark, folder, scratch):
    root = data_dir(folder)
    files, rules = read_table(spark, root, "report_files"), collect_rules(read_table(spark, root, "party_rules"))
    sums = expected([(r.file_name, r.body) for r in files.collect()], rules)
    for part in ("xxhash64(file_name) % 2 = 0", "xxhash64(file_name) % 2 != 0"):
        files.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        for _ in range(2):
            found = run_report_totals(read_stream(spark, f"{scratch}/landed", files.schema), f"{scratch}/work", rules)
    for result in (found, stream_report_files(spark, root)):
        rows = {(str(r.report_date), r.party): list(r)[2:] for r in result.collect()}
        assert rows.keys() == sums.keys()
        assert all(rows[k] == pytest.approx(sums[k]) for k in sums)
    assert all(r.reason for r in spark.read.parquet(f"{scratch}/work/quarantine/*").collect())
