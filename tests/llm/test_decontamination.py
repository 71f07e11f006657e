import hashlib
import re

import numpy as np

from adscope.llm.decontamination import contamination, decontaminate, document_contamination

DOCS, ITEMS = "doc_id long, text string, words string, item_id int", "item_id long, text string, doc_id int"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, width=10):
    windows = {}
    for item, text in items:
        own = split(text)
        for s in range(max(len(own) - width + 1, min(len(own), 1))):
            windows.setdefault(tuple(own[s : s + width]), set()).add(str(item))
    out = []
    for doc, text in docs:
        own, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(own) - n + 1):
                if some := windows.get(tuple(own[s : s + n])):
                    hit.update(range(s, s + n))
                    found |= some
        out.append((doc, len(own), len(hit), sorted(found)))
    return sorted(out)


def test_equals_all_windows_on_the_documents_table(spark, small_dir):
    docs, items = ([tuple(r)[:2] for r in spark.read.parquet(f"{small_dir}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = sorted(map(tuple, document_contamination(spark, small_dir).collect()))
    assert found == [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0) for d, n, h, i in expected(docs, items)]
    assert any(r[5] for r in found)


def test_items_of_all_lengths_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    items = [(i, " ".join(rng.choice(["a", "b", "É"], n))) for i, n in enumerate([3, 4, 5, 6, 7, 8, 9, 10, 11, 14])] + [(20, None), (21, "..."), (22, "rare")]
    docs = [(i, " ".join(rng.choice(["A", "b", "É", "é"], int(n), p=[0.45, 0.3, 0.2, 0.05]))) for i, n in enumerate(rng.integers(0, 60, 50))]
    docs += [(60, None), (61, "x-Rare_x"), (61, "x-Rare_x"), (62, "long " * 50_000 + "rare")]
    d, b = spark.createDataFrame([(*r, "w", 1) for r in docs], DOCS), spark.createDataFrame([(*r, 5) for r in items], ITEMS)
    found = contamination(d, b).collect()
    # Repeated rows are joined once per row.
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == expected(docs, items)
    clean = decontaminate(d, b)
    assert clean.columns == d.columns
    assert sorted(r.doc_id for r in clean.collect()) == [r[0] for r in expected(docs, items) if not r[2]]
    none = spark.createDataFrame([], ITEMS)
    assert contamination(d, none).where("contaminated").count() == 0 and decontaminate(d, none).count() == len(docs)
    assert decontaminate(spark.createDataFrame([(None, "rare", None, None), (None, "b", None, None)], DOCS), b).count() == 1


def test_columns_with_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "one two three", 5, 6), (2, "four", 7, 8)], "doc_id long, text string, _key int, _hit int")
    benchmark = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert [tuple(r) for r in decontaminate(docs, benchmark).collect()] == [(2, "four", 7, 8)]
