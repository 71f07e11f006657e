import numpy as np

from adscope.llm.toxicity import document_toxicity, maximal_segments, score, train, without_toxic

DOCS, LABELS = "doc_id long, text string, score double, toxic int", "doc_id long, toxic int, text string"


def brute_segments(x, start=0):
    """The best run, then the same on both sides of it."""
    if not len(x):
        return []
    sums = [(round(float(x[a:b].sum()), 9), -(b - a), -a, b) for a in range(len(x)) for b in range(a + 1, len(x) + 1)]
    total, _, a, b = max(sums)
    if total <= 0:
        return []
    return brute_segments(x[:-a], start) + [(start - a, start + b, total)] + brute_segments(x[b:], start + b)


def test_segments_equal_the_recursive_definition():
    rng = np.random.default_rng(0)
    for n in range(1, 40):
        x = rng.normal(-0.3, 1, n)
        assert [(a, b, round(s, 6)) for a, b, s in maximal_segments(x)] == [(a, b, round(s, 6)) for a, b, s in brute_segments(x)]
    assert len(maximal_segments(np.tile([1.0, -1.5], 200_000))) == 200_000


def test_held_out_documents_of_the_table(spark, small_dir):
    root = small_dir.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    assert len(rows) > 500 and (rows.predicted == rows.toxic).mean() > 0.95
    ranks = rows.score.rank()
    toxic = rows.toxic == 1
    assert (ranks[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum() > 0.93


def test_passages_and_odd_rows(spark):
    # Made-up texts; "grr" and "bah" stand for abuse.
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["aa", "bb", "cc", "dd"], 60)) for _ in range(400)]
    docs = [(i, t + (" Grr, BAH! grr" if i % 4 == 0 else ""), None, 9) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), None) for i in range(400)] + [(None, 1, "x"), (3, None, "x")], LABELS)
    model = train(spark.createDataFrame(docs, DOCS), labels)
    odd = spark.createDataFrame([(1, None, None, 1), (2, "", None, 1), (None, "aa grr bah grr bb", None, 1), (4, "aa " * 200_000 + "grr bah grr", None, 1), (5, "aa", None, 1), (5, "aa", None, 1)], DOCS)
    found = {r.doc_id: r for r in score(odd, model).collect()}
    assert all(found[i].score < 0.5 and found[i].passages == [] for i in (1, 2, 5)) and found[None].score > 0.5
    assert [(p.start, p.end) for p in found[None].passages] == [(1, 4)]
    kept = without_toxic(odd, model)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect() if r.doc_id != 4) == [1, 2, 5, 5]
    none = train(odd, spark.createDataFrame([], LABELS))
    assert all(r.score < 0.01 for r in score(odd, none).collect())
