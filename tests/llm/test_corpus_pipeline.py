import pyarrow as pa

import corpus_pipeline
from adscope.llm.decontamination import contamination
from adscope.llm.jaccard_join import jaccard_components
from tests.conftest import data_dir


def test_each_stage_takes_effect(spark):
    small_dir = data_dir("sf0.01")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, small_dir)
    assert kept.columns == [*docs.columns, "piece_ids"]
    assert 0 < kept.count() < docs.count()
    assert contamination(kept, spark.read.parquet(f"{small_dir}/benchmark.parquet")).where("contaminated").count() == 0
    # Masked credentials apart, what is left has no near-duplicates.
    plain = kept.where("not contains(text, '[SECRET]')")
    assert jaccard_components(plain).where("doc_id != component_id").count() == 0
    assert kept.where("contains(text, 'token = \"[SECRET]\"')").count() > 0 == kept.where(r"rlike(text, 'token = \"[0-9a-f]{40}')").count()


def test_one_row_of_each_group_stays(spark):
    text, near, other, third = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "a", "b", "c"))
    near += " more"
    rows = [(1, text), (1, text), (5, near), (5, other), (None, text), (None, third), (None, third), (7, None), (7, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (5, other), (None, third), (7, None), (7, None), (None, "")], key=str)


def test_columns_with_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "one two", 5, 6), (2, "one two", 7, 8), (3, "three", 9, 9)], "doc_id long, text string, _key int, _first int")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())) == [(1, "one two", 5, 6), (3, "three", 9, 9)]


def test_python_workers_get_long_texts_in_small_batches(spark):
    before = spark.conf.get(corpus_pipeline.BATCH_BYTES, None)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    try:
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
        corpus_pipeline.encode_pieces(spark, docs, "")
        found = [r.size for r in docs.mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 15_000_000 and max(found) < 5_000_000
        spark.conf.set(corpus_pipeline.BATCH_BYTES, "1m")
        corpus_pipeline.encode_pieces(spark, docs, "")
        assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == "1m"
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)
        if before is not None:
            spark.conf.set(corpus_pipeline.BATCH_BYTES, before)
