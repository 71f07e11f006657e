import datetime as dt

import pytest
from pyspark.sql import functions as F
from adscope.plans.term_history import build_top_terms_after_each_pull, least_counts, top_terms_after_each_pull
from tests.compare import diff


def test_a_text_counts_from_its_first_ad_to_its_last(spark):
    def pull(day, ad, payer, text):
        return ad, dt.datetime(2021, 1, day, 12), payer, text

    ads = spark.createDataFrame([
        pull(1, "2", "Party B", "green roofs"), pull(2, "1", "Party A", "green roofs"), pull(2, "1", "Party A", "green roofs"),
        pull(3, "1", "Party A", None), pull(4, "2", "Party B", "")], "id string, pulled_at timestamp, funding_entity string, ad_creative_body string")
    stop = spark.createDataFrame([("word", "green")], "kind string, term string")
    rows = build_top_terms_after_each_pull(ads, [("A$", "A"), ("B$", "B")], stop).where(F.col("kind") == "word").collect()
    assert sorted((r.pull_day.day, r.party, r.term, r.n, r.rank, r.is_new) for r in rows) == [
        (1, "B", "roofs", 1, 1, True), (2, "A", "roofs", 1, 1, True), (3, "B", "roofs", 1, 1, True)]
    assert build_top_terms_after_each_pull(ads.limit(0), [], stop).count() == 0


def test_terms_that_cannot_be_among_the_best_are_left_out_by_their_count(spark):
    first, second, third = (dt.date(2021, 1, day) for day in (1, 2, 3))
    counts = spark.createDataFrame(
        [("A", "word", "often", first, None, 9), ("A", "word", "early", first, second, 5), ("A", "word", "later", second, None, 3),
         *[("A", "word", f"rare{i}", first, None, 1) for i in range(20)], (None, "word", "alone", third, None, 2)],
        "party string, kind string, term string, from date, until date, n long")
    every = spark.createDataFrame([(d,) for d in (first, second, third)], "day date").select(F.collect_set("day")).scalar()
    found = {r.party: (r.lowest, sorted(tuple(d) for d in r.days)) for r in least_counts(counts, every, 2).collect()}
    assert found == {"A": (3, [(first, 5), (second, 3), (third, 3)]), None: (2, [(third, 2)])}
