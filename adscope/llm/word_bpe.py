"""Encoding and decoding with a BPE model that marks the ends of words.

A word's ids are found in one pass over its bytes. Each prefix of a word has an
encoding of its own, which ends in exactly one token: of the tokens that end there,
the one that goes with the last token of what is before it. So one token is stored
for every prefix, and the ids are read off backwards. The time grows with the
length of the word, however long it is.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adscope.llm.word_hashes import text_slices
from adscope.sources.tables import read_table

#: The end of a word in the model file, and the character used for it here, which no byte has.
MARK, END = "</w>", "Ā"
#: Runs between spaces and pairs of tokens that a task remembers.
REMEMBERED = 300_000


def byte_letters() -> dict[str, str]:
    """The letters that model files write for bytes: printable ones stand for themselves, the rest for U+0100 and up."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(other)}


def unassigned() -> np.ndarray:
    """Whether Python's normalisation doesn't know a code point yet; the model's own library may."""
    return np.array(list(map(unicodedata.category, map(chr, range(0x110000))))) == "Cn"


class WordModel:
    """A BPE model with word ends, read from the bytes of a model file."""

    def __init__(self, model: bytes):
        parsed = json.loads(model)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.library, self.unassigned = Tokenizer.from_buffer(model), unassigned()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in (vocabulary | self.special).items()}
        size = max(self.names) + 1
        self.formed = [-1] * size  #: when a token comes to be: the place of its merge
        self.halves: list[tuple[int, int] | None] = [None] * size  #: what it is merged from
        self.pairs: dict[tuple[int, int], int] = {}  #: the place of each merge in the list
        self.fitting: dict[tuple[int, int], bool] = {}
        self.letters = letters = byte_letters()
        made = {i for t, i in vocabulary.items() if len(t.removesuffix(MARK) or t) == 1}
        for place, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole = vocabulary[left + right]
            left, right = vocabulary[left], vocabulary[right]
            self.pairs[left, right] = place
            # Only one merge really forms a token: that whose halves last until then.
            if left in made and right in made and whole not in made and self._meet(left, right, place):
                made.add(whole)
                self.formed[whole], self.halves[whole] = place, (left, right)
        self.tokens = ahocorasick.Automaton()
        for i in made:
            text = self.names[i]
            end = len(text) > len(MARK) and text.endswith(MARK)
            text = "".join(letters[c] for c in (text[: -len(MARK)] if end else text)) + (END if end else "")
            self.tokens.add_word(text, (i, len(text), 0 if end else i + 1 << 32))
        self.tokens.make_automaton()
        self.final = np.array([self.names.get(i, "").endswith(MARK) for i in range(size)])

    def _meet(self, left: int, right: int, until: int) -> bool:
        """Whether two neighbours stay apart up to a place in the list of merges.

        Undoes the merges at their border, latest first. If what then stands there
        could merge before it was merged with its other neighbour, it would have.
        """
        left_gone = right_gone = until
        while True:
            place = self.pairs.get((left, right), until)
            # Of equal merges the one further left comes first.
            if place < left_gone and (place < right_gone or place == right_gone < until):
                return False
            if self.halves[left] is None and self.halves[right] is None:
                return True
            if self.formed[left] > self.formed[right]:
                left_gone, left = self.formed[left], self.halves[left][1]
            else:
                right_gone, right = self.formed[right], self.halves[right][0]

    def _learn(self, pair: int) -> bool:
        """Whether two tokens, packed into one number, can stand side by side in an encoding."""
        if len(self.fitting) >= REMEMBERED:
            self.fitting.clear()
        fits = self.fitting[pair] = self._meet((pair >> 32) - 1, pair & 0xFFFFFFFF, len(self.pairs))
        return fits

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as bytes of 32-bit integers."""
        text = "".join([w.encode().decode("latin-1") + END for w in words])
        # By place: the token that ends there and its size, and behind it what the next one has to go with, 0 at the start of a word.
        ids, sizes, left, fitting = [0] * len(text), [0] * len(text), [0] * (len(text) + 1), self.fitting
        for at, (token, size, after) in self.tokens.iter(text):
            if sizes[at]:
                continue
            before = left[at + 1 - size]
            if before:
                fits = fitting.get(before | token)
                if not (self._learn(before | token) if fits is None else fits):
                    continue
            ids[at], sizes[at], left[at + 1] = token, size, after
        out, at = [], len(text) - 1
        while at >= 0:
            out.append(ids[at])
            at -= sizes[at]
        found = np.array(out[::-1], np.int32)
        data, ends = found.tobytes(), (4 * np.flatnonzero(self.final[found]) + 4).tolist()
        return list(map(data.__getitem__, map(slice, [0, *ends], ends)))

    def split(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, in lower case."""
        joined = "".join(texts)
        if not joined.isascii() and self.unassigned[np.frombuffer(joined.encode("utf-32-le"), np.uint32)].any():
            found = [self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(t)) for t in texts]
            return [["".join(map(self.letters.__getitem__, w)).encode("latin-1").decode() for w, _ in own] for own in found]
        # Letter by letter: the lower case of a capital sigma doesn't depend on its place here.
        lower = [t.lower() if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
        return [[t] if t.isalpha() else self.words.findall(t) for t in lower]

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
        """The ids of each text, as bytes of 32-bit integers; `known` remembers what stands between spaces."""
        # No word crosses a space, so what stands between two is looked up whole.
        runs = [[part.replace("\n", " ").split(" ") for part in (self.cut.split(t) if self.cut else [t])] for t in texts]
        new = list({r for own in runs for part in own for r in part}.difference(known, self.special))
        words = self.split(new)
        unique = list({w for own in words for w in own})
        ids = dict(zip(unique, self.encode_words(unique)))
        known.update((r, b"".join(map(ids.__getitem__, own))) for r, own in zip(new, words))
        special = {t: np.int32(i).tobytes() for t, i in self.special.items()}
        return [b"".join([special[part[0]] if i % 2 else b"".join(map(known.__getitem__, part)) for i, part in enumerate(own)]) for own in runs]


@lru_cache(maxsize=1)
def _load(model: bytes) -> WordModel:
    return WordModel(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    words, known = _load(model), {}
    for batch in batches:
        for rows in text_slices(batch, "text"):
            if len(known) > REMEMBERED:
                known = dict(islice(known.items(), REMEMBERED // 3))  # frequent ones came first
            ids = words.encode([t or "" for t in rows["text"].to_pylist()], known)
            ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(pa.array(ends), flat)], [*rows.schema.names, "token_ids"])


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Add `token_ids`, the ids of each whole `text`, to the columns of `documents`.

    Null and empty texts, and those of white space only, have no ids. Names of
    special tokens inside a text count as these tokens. Repeated rows get the same
    ids. A column that is called `token_ids` already is replaced. `model_file` is
    read where this is called.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    documents = documents.drop("token_ids")
    schema = documents.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    return documents.mapInArrow(lambda it: _encode(it, model), schema)


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    names = _load(model).names
    for batch in batches:
        # A few long texts at a time: names are longer than ids.
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            texts = [None if i is None else " ".join(map(names.__getitem__, i.tolist())) for i in rows["token_ids"].to_numpy(zero_copy_only=False)]
            kept = [c for c in rows.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Write `text` from `token_ids`: the tokens' names, joined by spaces; null ids give a null text.

    The model doesn't keep capitals and white space, so this is not the first text.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    schema = encoded.drop("text").withColumn("text", F.lit(None).cast("string")).schema
    return encoded.mapInArrow(lambda it: _decode(it, model), schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the `documents` table, with digests of the ids and of what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text"), model).drop("text")
    return decode(encoded, model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
