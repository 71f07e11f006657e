import re

import numpy as np
import pyarrow as pa

from adscope.llm import jaccard_join
from adscope.llm.jaccard_join import _set_rows, _shared_by_range, document_components, jaccard_components, linked_sets
from adscope.llm.staging import after_input
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, set_key string, n_shingles int"


def expected(rows):
    """All pairs compared with Python sets: {(doc_id, n_shingles): component}."""
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    group = list(range(len(rows)))
    holders = {}
    for i, own in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    for i, own in enumerate(sets):
        for j in {j for s in own for j in holders[s] if j < i}:
            common = len(own & sets[j])
            if 100 * common >= 75 * (len(own) + len(sets[j]) - common) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        smallest[g] = min(smallest.get(g, doc_id), doc_id)
    return sorted((doc_id, len(own), smallest[g]) for (doc_id, _), own, g in zip(rows, sets, group))


def near_copies(words, n, seed, changes):
    """`n` texts of one source, each with some words replaced (made up for the test)."""
    rng = np.random.default_rng(seed)
    source = [f"w{x}" for x in rng.integers(0, 10_000, words)]
    for _ in range(n):
        text = list(source)
        for at in rng.integers(0, words, rng.integers(0, changes + 1)):
            text[at] = f"x{rng.integers(0, 10**9)}"
        yield " ".join(text)


def test_equals_all_pairs_on_the_documents_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, document_components(spark, small_dir).collect())) == expected(rows)


def test_equals_all_pairs_on_chains_of_edits_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 3000)
    texts = [t for seed, (words, n, changes) in enumerate([(80, 60, 6), (200, 40, 12), (12, 30, 2), (6, 30, 1)]) for t in near_copies(words, n, seed, changes)]
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    found = jaccard_components(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (5, "one"), (6, "one two"), (8, "é É"), (9, "É É"), (10, "a " * 60_000), (11, "A " * 70_000)]
    found = jaccard_components(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4), (6, 1, 6), (8, 1, 8), (9, 1, 9), (10, 1, 10), (11, 1, 10)]
    nameless = jaccard_components(spark.createDataFrame([(None, "a b", None, None), (3, "a b", None, None)], SCHEMA))
    assert {tuple(r) for r in nameless.collect()} == {(None, 1, None), (3, 1, 3)}
    assert jaccard_components(spark.createDataFrame([], SCHEMA)).collect() == []
    assert jaccard_components(spark.read.parquet(data_dir("odd") + "/documents.parquet")).count() > 0


def test_links_need_exactly_the_threshold():
    base = np.arange(100, dtype=np.uint64)
    at, below = base[:75], np.concatenate([base[:74], np.array([999], np.uint64)])
    assert [len(x) for x in linked_sets([base, at], 75)] == [1, 1]
    assert [len(x) for x in linked_sets([base, below], 75)] == [0, 0]


def test_large_results_wait_until_the_input_has_been_read():
    read = []

    def batches():
        for i in range(3):
            read.append(i)
            yield pa.RecordBatch.from_pydict({"doc_id": [i], "text": [f"made up text number {i} of three"]})

    found = after_input(_set_rows(batches(), 5))
    first = next(found)
    assert read == [0, 1, 2]
    assert [b["doc_id"].to_pylist() for b in (first, *found)] == [[0], [1], [2]]
    assert list(after_input(iter([]))) == []


def test_hash_ranges_are_whole_however_their_rows_are_batched():
    def rows(part, hashes, key):
        return {"part": part, "hashes": np.array(hashes, np.uint64).tobytes(), "counts": np.array([len(hashes)], np.uint32).tobytes(),
                "keys": np.array([key], np.int64).tobytes(), "sizes": np.array([9], np.int32).tobytes()}

    table = pa.Table.from_pylist([rows(0, [1, 2], 10), rows(0, [2, 3], 11), rows(0, [2], 12), rows(1, [7, 8], 10), rows(1, [8], 11), rows(2, [9], 12)],
                                 pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("hashes", "counts", "keys", "sizes"))]))
    for size in (1, 2, 6):
        found = [tuple(r.values()) for b in _shared_by_range(table.to_batches(size)) for r in b.to_pylist()]
        assert found == [(10, 9, 2, 3), (11, 9, 2, 3), (12, 9, 2, 3), (10, 9, 8, 2), (11, 9, 8, 2)]
