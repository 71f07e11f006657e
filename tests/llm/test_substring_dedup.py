import hashlib
import re

import numpy as np

from adscope.llm.substring_dedup import documents_without_repeats, remove_repeated_passages

SCHEMA = "doc_id long, text string, removed string"


def expected(rows, width):
    first, texts = {}, [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    for i, words in sorted(texts, key=lambda r: r[0]):
        for s in range(len(words) - width + 1):
            first.setdefault(tuple(words[s : s + width]), (i, s))
    out = []
    for i, words in texts:
        gone = {s + k for s in range(len(words) - width + 1) if first[tuple(words[s : s + width])] != (i, s) for k in range(width)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_equals_a_dictionary_of_all_windows(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = sorted(map(tuple, documents_without_repeats(spark, small_dir).collect()))
    assert found == [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected(rows, 20)]
    assert any(r[2] for r in found)


def test_overlapping_and_periodic_passages(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), " ".join(rng.choice(["a", "b"], int(n)))) for i, n in enumerate(rng.integers(0, 40, 60))]
    rows += [(100, "x " * 30), (101, None), (102, ""), (103, "é é " * 9), (104, "w " * 70_000)]
    found = remove_repeated_passages(spark.createDataFrame([(*r, "kept out") for r in rows], SCHEMA).repartition(4), width=6).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == expected(rows, 6)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in found)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(8)))
    found = remove_repeated_passages(spark.createDataFrame([(1, text, None), (1, text, None), (None, text, None), (2, text, None)], SCHEMA), width=5)
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (2, 8)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
