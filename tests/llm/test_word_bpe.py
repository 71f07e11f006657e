import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adscope.llm.word_bpe import WordModel, decode, document_tokens, encode
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, token_ids string, names int"


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(MODEL)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as f:
        return WordModel(f.read())


def test_documents_equal_the_library(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_tokens(spark, small_dir).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_any_string_equals_the_library(model, library):
    draw = random.Random(7)
    alphabets = ["ab", "aeinrst", "the 'sllvemd", "É́ȩΣσςİIİß", "0123456789x", " \t\n　\x1c.,!-_", "日本語한글ab", "🙂👩‍🚀͸\U0001faff"]
    texts = ["".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(draw.choice(alphabet) for _ in range(draw.randint(1, 60))) for alphabet in alphabets for _ in range(300)]
    # Made up: the names of special tokens as part of a text.
    texts += ["a<|endoftext|>b", "<|startoftext|><|endoftext|>", "<|endoftext|", "A<|ENDOFTEXT|>"]
    for text, ids in zip(texts, model.encode(texts, {})):
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_kind_of_character_equals_the_library(model, library):
    # All of the first blocks, then every seventh of the large uniform ones.
    points = [c for c in [*range(0x3400), *range(0x3400, 0x110000, 7)] if not 0xD800 <= c < 0xE000]
    for known in (True, False):
        texts = [f"a{chr(c)}b" for c in points if model.unassigned[c] != known]
        for start in range(0, len(texts), 500):
            text = " ".join(texts[start : start + 500])
            assert np.frombuffer(model.encode([text], {})[0], np.int32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_odd_rows(spark, library):
    long = "ab" * 100_000  # one word
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (4, "One two"), (None, "one"), (5, long)]
    coded = encode(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), MODEL)
    assert coded.columns == ["doc_id", "text", "names", "token_ids"]
    found = [r.token_ids for r in coded.collect()]
    assert found == [library.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    texts = [r.text for r in decode(coded, MODEL).collect()]
    assert texts == [library.decode(i, skip_special_tokens=False) for i in found]
    assert encode(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
    assert document_tokens(spark, data_dir("odd")).count() > 0
