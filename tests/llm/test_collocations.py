import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adscope.llm import collocations as module
from adscope.llm.collocations import collocations, merge_filters
from tests.conftest import data_dir


def expected(rows, least=10, cover=50, top=2000):
    """Every phrase counted with Python strings: the rows in their order."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        some = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in some.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= cover * own[q]}
        found = []
        for p, a in some.items():
            if p not in covered:
                score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_counting_all_phrases(spark, folder, monkeypatch):
    monkeypatch.setattr(module, "HELD", 5000)
    documents = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").repartition(3)
    rows = expected([(r.text, r.lang) for r in documents.collect()])
    assert len(rows) > 50
    assert sorted(map(tuple, collocations(documents).collect())) == rows


def test_odd_rows_and_ties(spark):
    rows = [("A b c\td. a b  c d!", "en")] * 7 + [("a b", None), (None, "en"), ("", "en"), ("É é x É é", "fr"), ("É é " * 9, "fr"), ("x" * 300_000, "en"), ("und y " * 12, "und")]
    documents = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, id int, word string")
    for options in ({}, {"least": 1}, {"least": 2, "cover": 101, "top": 3}):
        assert sorted(map(tuple, collocations(documents, **options).collect())) == expected(rows, **options)
    assert collocations(documents.limit(0)).collect() == []


def test_filters_tell_phrases_apart_that_share_their_first_bits():
    lanes = [np.array(x, np.uint64) for x in ([5, 5, 1, 5, 5], [2, 1, 9, 2, 1])]
    merged, counts = merge_filters(lanes, np.array([1, 10, 100, 1000, 10000]))
    assert [m.tolist() for m in merged] == [[1, 5, 5], [9, 1, 2]] and counts.tolist() == [100, 10010, 1001]
