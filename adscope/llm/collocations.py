"""Mining phrases whose words stand together more often than their frequencies explain.

Phrases are counted in counting quotient filters. A phrase is packed from the ids of
its words and permuted invertibly; the leading bits (the quotient) say which filter
holds it, and all other bits (the remainder) are kept in full, so counts are exact and
no phrase takes another's place. Every task fills filters for its share of the texts,
sorted by remainder, and the filters of one quotient are merged into one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.llm.staging import stage
from adscope.llm.word_hashes import SPACE, hashed_words, mix, text_slices
from adscope.sources.tables import read_table

#: Bytes between words: those that also end a piece of text, and plain spaces.
STOPS = np.zeros(256, bool)
STOPS[[ord(c) for c in ".,;:!?"] + [10, 11, 12, 13]] = True
BREAKS = STOPS | SPACE
#: Words of 64 bits in a table of frequent phrases: 16 MB, whatever their number. Phrases that it wrongly lets pass are counted for nothing.
SIEVE_WORDS = 1 << 21
#: Phrases that a task counts before it hands its filters on.
HELD = 1 << 20


def _permuted(lanes: list[np.ndarray]) -> list[np.ndarray]:
    """Stir the ids of all other words into the first; the same step takes them out again."""
    rest = np.zeros(len(lanes[0]), np.uint64)
    for k, lane in enumerate(lanes[1:]):
        rest = mix(rest + lane + np.uint64(k + 1))
    return [lanes[0] ^ rest, *lanes[1:]]


def merge_filters(lanes: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort phrases by their permuted ids and add up the counts of equal ones."""
    order = np.argsort(lanes[0], kind="stable")
    same = [lane[order][1:] == lane[order][:-1] for lane in lanes]
    if (same[0] & ~np.logical_and.reduce(same)).any():  # different phrases with the same first 64 bits
        order = np.lexsort(lanes[::-1])
        same = [lane[order][1:] == lane[order][:-1] for lane in lanes]
    start = np.flatnonzero(np.concatenate([[True], ~np.logical_and.reduce(same)]))[: len(order)]
    return [lane[order[start]] for lane in lanes], np.add.reduceat(counts[order], start) if len(start) else counts


def _ids(rows: pa.RecordBatch, seed: int) -> tuple:
    """Words of some texts, their ids, which differ by language, and the number of the piece that holds each."""
    found = hashed_words(rows["text"], lower=True, breaks=BREAKS)
    langs = rows["lang"].dictionary_encode()
    own = np.array([mix(np.frombuffer(x.encode().ljust(8 * (len(x.encode()) // 8 + 1), b"\0"), np.uint64)).sum() for x in langs.dictionary.to_pylist()], np.uint64)
    row = np.repeat(np.arange(len(rows)), np.diff(found.rows))
    ids = mix(found.hashes ^ mix(own + np.uint64(seed))[langs.indices.to_numpy()][row])
    return found, ids, np.cumsum(STOPS[found.data])[found.starts] + row if len(row) else row, langs, row


def _words(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            found, ids, _, langs, row = _ids(rows, seed)
            unique, first, count = np.unique(ids, return_index=True, return_counts=True)
            data = found.data.tobytes()
            # Bytes, as only A-Z are lowered.
            texts = [data[a:b].lower() for a, b in zip(found.starts[first].tolist(), found.ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(unique.view(np.int64)), langs.dictionary.take(langs.indices.take(pa.array(row[first]))), pa.array(texts, pa.binary()), pa.array(count)],
                ["id", "lang", "word", "n"])


def _sieve_places(lanes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    first = _permuted(lanes)[0]
    return (first >> np.uint64(6)) & np.uint64(SIEVE_WORDS - 1), first & np.uint64(63)


def _sieve(phrases: DataFrame, width: int) -> np.ndarray:
    """A table of bits, set for every phrase given; its size doesn't depend on their number."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, bit = _sieve_places([batch[f"w{k}"].to_numpy().view(np.uint64) for k in range(width)])
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array((np.uint64(1) << bit).view(np.int64))], ["place", "bit"])

    rows = phrases.select(*[f"w{k}" for k in range(width)]).mapInArrow(places, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(SIEVE_WORDS, np.uint64)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _filters(batches: Iterator[pa.RecordBatch], width: int, seed: int, sieve, quotients: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of `width` words whose parts of one word less pass the sieve, and deal them by quotient."""
    bits, shift = sieve.value, np.uint64(64 - int(math.log2(quotients)))
    held: list[tuple[list[np.ndarray], np.ndarray]] = []

    def merged() -> tuple[list[np.ndarray], np.ndarray]:
        return merge_filters([np.concatenate(x) for x in zip(*(lanes for lanes, _ in held))], np.concatenate([c for _, c in held]))

    def dealt() -> pa.RecordBatch:
        lanes, counts = merged()
        cuts = np.searchsorted(lanes[0] >> shift, np.arange(quotients + 1, dtype=np.uint64))
        some = np.flatnonzero(np.diff(cuts))
        columns = [[lane[cuts[q] : cuts[q + 1]].tobytes() for q in some] for lane in [*lanes, counts]]
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["quotient", *(f"w{k}" for k in range(width)), "counts"])

    for batch in batches:
        for rows in text_slices(batch, "text"):
            _, ids, piece, _, _ = _ids(rows, seed)
            if len(ids) < width:
                continue
            parts = [ids[k : len(ids) - width + 2 + k] for k in range(width - 1)]
            place, bit = _sieve_places(parts)
            known = (bits[place] >> bit & np.uint64(1)).astype(bool)
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[: len(ids) - width + 1] == piece[width - 1 :]))
            held.append(merge_filters(_permuted([ids[at + k] for k in range(width)]), np.ones(len(at), np.int64)))
            if sum(len(c) for _, c in held) > 2 * HELD:
                held = [merged()]
                if len(held[0][1]) > HELD:
                    yield dealt()
                    held = []
    if held:
        yield dealt()


def _frequent(table: pa.Table, width: int, least: int) -> pa.Table:
    """Merge the filters of one quotient; what occurs often enough goes back to the ids of its words."""
    def column(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    lanes, counts = merge_filters([column(f"w{k}", np.uint64) for k in range(width)], column("counts", np.int64))
    often = counts >= least
    # The permutation is its own inverse.
    lanes = _permuted([lane[often] for lane in lanes])
    return pa.table({**{f"w{k}": lane.view(np.int64) for k, lane in enumerate(lanes)}, "n": counts[often]})


def count_phrases(texts: DataFrame, parts: DataFrame, width: int, least: int, seed: int, total: int) -> DataFrame:
    """Phrases of `width` words that occur `least` times or more, given those of one word less: `w0`, `w1`, ... and `n`."""
    spark = texts.sparkSession
    sieve = spark.sparkContext.broadcast(_sieve(parts, width - 1))
    quotients = 1 << min(16, max(5, math.ceil(math.log2(total / 1e6 + 1))))
    lanes = ", ".join(f"w{k}" for k in range(width))
    return stage(texts.mapInArrow(lambda it: _filters(it, width, seed, sieve, quotients), f"quotient int, {lanes.replace(',', ' binary,')} binary, counts binary")
                 .groupBy("quotient").applyInArrow(lambda t: _frequent(t, width, least), f"{lanes.replace(',', ' long,')} long, n long"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a² / (left right)), in decimals of up to 38 digits."""
    def wide(c: Column) -> Column:
        return c.cast("decimal(15,0)")

    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def collocations(documents: DataFrame, least: int = 10, cover: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words that hold together most, for each language.

    Texts (`text`, `lang`) are cut into pieces at punctuation and line ends, and
    those into words at spaces; A-Z count as a-z. Candidates occur `least` times or
    more. A candidate's score is the lowest over its cuts into two parts: a million times
    the square of its count `a`, divided by the counts `l` and `r` of the parts. One
    that lies within a longer candidate with at least `cover` percent of its count
    is left out. Returns the `top` candidates of each language, best first: `lang`,
    `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`.

    A null `lang` counts as `und`, a null text as empty; repeated rows count each
    time. Other columns are ignored, and an empty table gives no rows.

    Texts are read once for words, once for pairs and once for triples. Only
    phrases whose parts are frequent are counted, and only their counts are shuffled.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    for seed in range(100):
        words = stage(texts.mapInArrow(lambda it, seed=seed: _words(it, seed), "id long, lang string, word binary, n long")
                      .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))
        ids, total = words.agg(F.count_distinct("id") == F.count("*"), F.sum("n")).first()
        if ids:
            break  # no two words have the same id
    sums = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.where(F.col("n") >= least)
    pairs = count_phrases(texts, known.select(F.col("id").alias("w0")), 2, least, seed, total or 0)
    triples = count_phrases(texts, pairs, 3, least, seed, total or 0)

    def word(k: int) -> DataFrame:
        return known.select(F.col("id").alias(f"w{k}"), F.col("n").alias(f"n{k}"), F.col("word").alias(f"t{k}"), *(["lang"] if k == 0 else []))

    # Of the triples that a pair lies in, the most frequent decides.
    within = (triples.select(F.explode(F.array(F.struct("w0", "w1"), F.struct(F.col("w1").alias("w0"), F.col("w2").alias("w1")))).alias("pair"), "n")
              .groupBy("pair.w0", "pair.w1").agg(F.max("n").alias("longer")))
    pairs = stage(pairs.join(word(0), "w0").join(word(1), "w1"))
    one_cut = pairs.join(within, ["w0", "w1"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("n"), F.lit(True))).select(
        "lang", F.concat_ws(" ", *[F.col(f"t{k}").cast("string") for k in range(2)]).alias("phrase"), F.col("n").alias("a"),
        F.struct(_score(F.col("n"), F.col("n0"), F.col("n1")).alias("score"), F.lit(1).alias("k"), F.col("n0").alias("l"), F.col("n1").alias("r")).alias("cut"))
    start = pairs.select("w0", "w1", "lang", "t0", "t1", F.col("n0").alias("l1"), F.col("n").alias("l2"))
    end = pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("t1").alias("t2"), F.col("n").alias("r1"), F.col("n1").alias("r2"))
    cuts = [F.struct(_score(F.col("n"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    two_cuts = triples.join(start, ["w0", "w1"]).join(end, ["w1", "w2"]).select(
        "lang", F.concat_ws(" ", *[F.col(f"t{k}").cast("string") for k in range(3)]).alias("phrase"), F.col("n").alias("a"), F.least(*cuts).alias("cut"))
    found = one_cut.union(two_cuts).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language can hold most phrases: each of many parts hands on its best before they meet.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return found.join(F.broadcast(sums), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of the `documents` table that hold together most."""
    return collocations(read_table(spark, root, "documents"))
