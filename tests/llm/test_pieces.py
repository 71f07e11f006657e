import gc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from adscope.llm import pieces
from adscope.llm.pieces import UNIT, PieceModel, decode, document_pieces, encode, model_path

SCHEMA = "doc_id long, text string, piece_ids string"


@pytest.fixture(scope="module")
def model():
    with open(model_path(), "rb") as f:
        return PieceModel(f.read())


def ids(model, text, key=0, dropout=0.0):
    return np.frombuffer(b"".join(model.encode_units(UNIT.findall(f" {text}") if text else [], key, dropout)), np.int32)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n▁aethn"), st.characters(exclude_categories=["Cs"])), max_size=90))
def test_any_text_decodes_to_itself_however_it_is_cut(model, text):
    assert model.decode(ids(model, text)) == text
    assert model.decode(ids(model, text, 7, 0.3)) == text


def test_without_dropout_equals_the_library(spark, small_dir, model):
    library = SentencePieceProcessor(model_file=model_path())
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").limit(60).collect()]
    for text in [*texts, "  two  spaces ", "a\n b", "===" * 40, "x" * 500]:
        assert ids(model, text).tolist() == library.encode(text)


def test_queue_and_batch_agree(model, monkeypatch):
    words = [" internationalization", "antidisestablishmentarianism", "  über", "thethethethe", "é▁x"]
    batch = model.encode_units(words, 5, 0.25)
    monkeypatch.setattr(pieces, "SHORT", 0)
    assert model.encode_units(words, 5, 0.25) == batch
    assert len({tuple(model.encode_units(words, seed, 0.25)) for seed in range(20)}) > 10


def test_remembered_units_change_nothing(model):
    words = [" the", " internationalization", "\n", "  über", "x" * 60, "é▁x"] * 50
    keys, known = np.arange(len(words), dtype=np.uint64), {}
    for dropout in (0.0, 0.1, 0.1, 1.0):
        assert model.encode_occurrences(words, keys, dropout, known) == model.encode_units(words, keys, dropout)
    assert model.encode_occurrences([], keys[:0], 0.1, known) == []


def test_frequent_cuts_are_remembered_and_their_number_stays_bounded(model, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 100)
    known, sizes = {}, []
    for call in range(12):
        words = [" internationalization", "  über"] * 40 + [f"{stem}{call // 2}" for stem in ("ththe", "tionand", "é▁x") for _ in range(9)]
        keys = np.arange(call * 1000, call * 1000 + len(words), dtype=np.uint64)
        assert model.encode_occurrences(words, keys, 0.2, known) == model.encode_units(words, keys, 0.2)
        sizes.append(len(known["cuts"].ids))
    assert sizes[0] == 0 < sizes[1] and any(b < a for a, b in zip(sizes, sizes[1:]))
    assert any(known["cuts"].skips)


def test_a_worker_keeps_no_cuts_after_a_task():
    with open(model_path(), "rb") as f:
        data = f.read()
    batch = pa.RecordBatch.from_pydict({"text": ["some words", "some words"], "key": pa.array([1, 2], pa.int64())})
    assert sum(len(b) for b in pieces._encode(iter([batch, batch]), data, 1, 0.1)) == 4
    gc.collect()
    assert not any(isinstance(x, pieces.Cuts) for x in gc.get_objects())


def test_merges_are_found_by_hash(model):
    pairs = np.flatnonzero(model.pairs != pieces.FREE)[::50]
    left, right = (model.pairs[pairs] >> 32).astype(np.int32), (model.pairs[pairs] & 0xFFFFFFFF).astype(np.int32)
    assert model._merge(left, right).tolist() == model.merged[pairs].tolist()
    assert (model._merge(np.full(3, -1, np.int32), np.array([-1, 0, 300], np.int32)) == -1).all()
    assert (model._merge(np.array([0, 300], np.int32), np.full(2, -1, np.int32)) == -1).all()


def test_every_occurrence_is_cut_on_its_own(spark, model):
    rows = [(i, " ".join(["internationalization"] * 300), "x") for i in range(2)]
    first, second = (r.piece_ids for r in encode(spark.createDataFrame(rows, SCHEMA), model_path()).orderBy("doc_id").collect())
    assert first != second
    starts = [i for i, piece in enumerate(first) if model.text[model.text_start[piece]] == ord(" ")]
    assert len(starts) == 300
    assert len({tuple(first[a:b]) for a, b in zip(starts, [*starts[1:], None])}) > 10


def test_tables(spark, small_dir):
    rows = [(1, None, "x"), (2, "", "x"), (3, "same text", "x"), (3, "same text", "x"), (None, "y" * 200_000, "x")]
    encoded = encode(spark.createDataFrame(rows, SCHEMA), model_path())
    back = decode(encoded, model_path()).select("doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in back) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert encode(spark.createDataFrame([], SCHEMA), model_path()).collect() == []
    assert document_pieces(spark, small_dir).where("n_pieces > 0").count() > 0


def test_columns_with_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "one two", 5)], "doc_id long, text string, _key int")
    row = encode(docs, model_path()).first()
    assert (row.doc_id, row.text, row._key) == (1, "one two", 5) and len(row.piece_ids)
