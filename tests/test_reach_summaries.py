import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adscope.operators.aggregates import strict_median
from adscope.operators.library import ad_archive, measured
from adscope.plans.reach_summaries import build_reach_over_months, reach_between, reach_over_any_period
from adscope.sources.tables import read_table
from tests.conftest import data_dir


def assert_quartiles(row, values):
    values = sorted(values)
    n = len(values)
    assert row.n == n and row.q1 <= row.q2 <= row.q3
    for p, found in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
        rank = 1 + p * (n - 1)
        low, high = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
        assert values[low - 1] <= found <= values[high - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_every_period_are_close_to_the_exact_ones(spark, folder):
    root = data_dir(folder)
    ads = (measured(ad_archive(read_table(spark, root, "library_ads"))).groupBy("page_name", "batch_id")
           .agg(strict_median("reach_lower").alias("reach"), F.min("start_day").alias("day")).where("reach is not null").collect())
    months = sorted({ad.day.replace(day=1) for ad in ads})
    expected = defaultdict(list)
    for ad in ads:
        for first in months:
            for last in months:
                if first <= ad.day.replace(day=1) <= last:
                    expected[ad.page_name, first, last].append(ad.reach)
    rows = reach_over_any_period(spark, root).collect()
    assert len(rows) == len(expected) and len(months) > 1
    for row in rows:
        assert_quartiles(row, expected[row.advertiser_name, row.first_month, row.last_month])


def test_large_days_stay_within_the_rank_error(spark):
    days = [dt.date(2021, 1, 30), dt.date(2021, 1, 31), dt.date(2021, 3, 1)]
    values = spark.range(300_000).select(
        F.lit("A").alias("advertiser_name"), F.array(*map(F.lit, days))[(F.col("id") % 3).cast("int")].alias("day"),
        F.pmod(F.col("id") * 7919, F.lit(300_007)).cast("double").alias("value"))
    summaries = values.groupBy("advertiser_name", "day").agg(F.kll_sketch_agg_double("value", F.lit(2048)).alias("reach"))
    numbers = [i * 7919 % 300_007 for i in range(300_000)]
    assert_quartiles(reach_between(summaries, days[1], days[2]).first(), [v for i, v in enumerate(numbers) if i % 3])
    assert_quartiles(reach_between(summaries, days[0], days[0]).first(), numbers[::3])
    assert build_reach_over_months(summaries).count() == 3
    assert build_reach_over_months(summaries.limit(0)).count() == 0
