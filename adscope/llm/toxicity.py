"""Toxic passages and documents, found as runs of words that are typical of labelled toxic texts.

Every word has a score: its log-odds of occurring in toxic rather than other
documents, under a Dirichlet prior from both. Runs with the highest sums are the
passages. How high a sum chance gives in a text of that length follows an
extreme-value distribution, which makes passages of all lengths comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.staging import split_by_keys, stage
from adscope.llm.word_hashes import SIGNS, text_slices, word_windows
from adscope.sources.tables import read_table

#: Labelled documents that a model is fitted on, about; more labels are sampled by a hash of the id.
MOST_LABELLED = 20_000
#: Weights of the prior: of both classes together, in words, and of each word alone.
PRIOR, EACH = 1000.0, 0.5
#: Standard errors from zero that make a word count.
SIGNIFICANT = 4.0
OUTPUT = "doc_id long, score double, passages array<struct<start:long,end:long,evidence:double>>"


class Model(NamedTuple):
    words: np.ndarray  #: hashes of the words that count, ascending
    scores: np.ndarray
    other: float  #: score of all other words, below zero
    decay: float  #: how fast high sums get rare by chance, per unit
    rate: float  #: chance runs per word at a sum of zero
    bias: float  #: log-odds of a document without evidence
    weight: float  #: log-odds per unit of evidence


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs of a sequence, in linear time: (start, end, sum).

    Each run sums to more than any part of it, and none can be extended or joined
    with others to gain.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    runs: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, last run that began lower
    for at in np.flatnonzero(scores > 0).tolist():
        start, before, after = at, float(sums[at]), float(sums[at + 1])
        k = len(runs) - 1
        while True:
            while k >= 0 and runs[k][2] >= before:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= after:
                runs.append((start, at + 1, before, after, k))
                break
            start, _, before, _, below = runs[k]
            del runs[k:]
            k = below
    return [(start, end, after - before) for start, end, before, after, _ in runs]


def _word_scores(rows: pa.RecordBatch, model: Model) -> Iterator[np.ndarray]:
    found = word_windows(rows["text"], 1, lower=True, breaks=SIGNS)
    scores = np.full(len(found.hashes), model.other)
    if len(model.words):
        at = np.minimum(np.searchsorted(model.words, found.hashes), len(model.words) - 1)
        scores = np.where(model.words[at] == found.hashes, model.scores[at], scores)
    return (scores[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:]))


def _evidence(scores: np.ndarray, model: Model) -> list[tuple[int, int, float]]:
    """Passages whose sum is higher than chance gives once in a text of that length."""
    expected = np.log(max(model.rate * len(scores), 1e-9))
    return [(a, b, x) for a, b, s in maximal_segments(scores) if (x := model.decay * s - expected) > 0]


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
    for batch in batches:
        for rows in text_slices(batch, "text"):
            passages = [_evidence(s, model) for s in _word_scores(rows, model)]
            total = np.array([sum(p[2] for p in own) for own in passages])
            score = 1 / (1 + np.exp(-np.clip(model.bias + model.weight * total, -30, 30)))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(score), pa.array([[dict(zip(("start", "end", "evidence"), p)) for p in own] for own in passages], kind)], ["doc_id", "score", "passages"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word: one that repeats a name or a formula shouts no louder."""
    for batch in batches:
        for rows in text_slices(batch, "text"):
            found = word_windows(rows["text"], 1, lower=True, breaks=SIGNS)
            own = [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            words, at = np.unique(np.concatenate(own), return_inverse=True)
            toxic = np.repeat(rows["toxic"].to_numpy(), [len(w) for w in own]) == 1
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *(pa.array(np.bincount(at[m], minlength=len(words))) for m in (toxic, ~toxic))], ["word", "toxic", "other"])


def _highest(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Of each labelled document: its number of words and the sum of its highest run."""
    for batch in batches:
        for rows in text_slices(batch, "text"):
            out = [(len(s), max((r[2] for r in maximal_segments(s)), default=0.0)) for s in _word_scores(rows, model)]
            yield pa.RecordBatch.from_arrays([rows["toxic"], *(pa.array(c) for c in zip(*out))], ["toxic", "words", "highest"])


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of sum(share * exp(decay * scores)) = 1."""
    low, high = 0.0, 1.0
    while (share * np.exp(high * scores)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return high


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and weight of the most likely logistic curve, slightly held back."""
    rows, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        beta = beta + np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), rows.T @ (y - p) - 1e-2 * beta)
    return float(beta[0]), float(beta[1])


def train(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Fit a model on documents labelled `toxic` 1 or 0 (`labels`: `doc_id`, `toxic`).

    Labels that are null or have no document are left out. Without labels of both
    kinds every document scores the share of toxic labels, or 0 without any.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, labels.count()))
    labels = stage(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    texts = split_by_keys(documents.select("doc_id", "text"), labels, "doc_id")[0]
    # Of equal texts with both labels the toxic one counts.
    texts = stage(texts.join(labels, "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")))
    counts = texts.mapInArrow(_count, "word long, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = stage(counts)
    n1, n0 = (float(n or 0) for n in counts.agg(F.sum("toxic"), F.sum("other")).first())
    if not n1 or not n0:
        toxic = texts.agg(F.avg("toxic")).first()[0] or 0.0
        return Model(np.zeros(0, np.uint64), np.zeros(0), -1.0, 1.0, 1.0, float(np.log((toxic + 1e-9) / (1 - toxic + 1e-9))), 0.0)
    prior = F.lit(PRIOR / (n1 + n0)) * (F.col("toxic") + F.col("other")) + EACH
    a, b = F.col("toxic") + prior, F.col("other") + prior
    odds = counts.select("word", "other", (F.log(a / (n1 + PRIOR - a)) - F.log(b / (n0 + PRIOR - b))).alias("score"), F.sqrt(1 / a + 1 / b).alias("error"))
    # No more rows than the bounded sample has frequent words.
    known = odds.where(F.abs("score") > SIGNIFICANT * F.col("error")).toPandas().sort_values("word", key=lambda w: w.to_numpy().view(np.uint64))
    scores, often = known["score"].to_numpy(), known["other"].to_numpy() / n0
    # Ordinary text must lose on average, or the whole of any text would be a passage.
    other = -max(0.01, 2 * float((scores * often).clip(min=0).sum()))
    share = np.append(often, max(0.0, 1 - often.sum()))
    decay = _decay(np.append(scores, other), share / share.sum()) if (scores > 0).any() else 1.0
    model = Model(known["word"].to_numpy().view(np.uint64), scores, other, decay, 1.0, 0.0, 1.0)
    sample = texts.mapInArrow(lambda it: _highest(it, model), "toxic int, words long, highest double").toPandas()
    plain = sample[(sample.toxic == 0) & (sample.words > 0)]
    model = model._replace(rate=max(1e-6, len(plain) / max(1e-9, float((plain.words * np.exp(-decay * plain.highest)).sum()))))
    evidence = texts.mapInArrow(lambda it: _labelled_evidence(it, model), "toxic int, evidence double").toPandas()
    bias, weight = _logistic(evidence.evidence.to_numpy(), evidence.toxic.to_numpy())
    return model._replace(bias=bias, weight=weight)


def _labelled_evidence(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            total = [float(sum(p[2] for p in _evidence(s, model))) for s in _word_scores(rows, model)]
            yield pa.RecordBatch.from_arrays([rows["toxic"], pa.array(total, pa.float64())], ["toxic", "evidence"])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Score every row of `documents` (`doc_id`, `text`): `doc_id`, `score`, `passages`.

    `score` is the probability of a toxic label, from 0 to 1; `passages` are the
    toxic runs, as word positions (end exclusive) with their evidence. Null and
    empty texts have no evidence and so the lowest score. Repeated rows and rows
    without an id are scored like others.
    """
    return documents.select("doc_id", "text").mapInArrow(lambda it: _score(it, model), OUTPUT)


def without_toxic(documents: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """Drop documents that score `limit` or more; the others keep all their columns.

    Null and empty texts have the lowest score; repeated rows share their fate.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                scores = np.concatenate([s["score"].to_numpy() for s in _score(iter([rows]), model)])
                yield rows.filter(pa.array(scores < limit))

    return documents.mapInArrow(keep, documents.schema)


def in_training_folds(doc_id: str):
    """Four of five folds, by a checksum of the id; the fifth is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the `documents` table; a fifth of the labels is held out from training."""
    documents = read_table(spark, root, "documents")
    model = train(documents, read_table(spark, root, "labels").where(in_training_folds("doc_id")))
    return score(documents, model).select("doc_id", F.coalesce(~in_training_folds("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
