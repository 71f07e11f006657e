"""Finding and removing benchmark passages in training documents, with DataFrame functions only."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.staging import split_by_keys, stage, unused_name
from adscope.sources.tables import read_table

#: Letters a-z, digits and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Most benchmark n-grams that every task gets in full (about 100 MB); more are joined by shuffling.
MOST_BROADCAST = 4_000_000


def words(text: str) -> Column:
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _gram(length: int) -> tuple[int, int]:
    """Words of a gram, and the step between grams, such that any `length` words in a row hold a whole gram."""
    step = (length + 1) // 2
    return length - step + 1, step


def _runs(length: int, size: int, step: int, value) -> Column:
    """`value` of every run of `size` words that starts at a multiple of `step`."""
    last = F.size("words") - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: value(length, at, [F.col("words")[at + k] for k in range(size)]))


def _hash(length, at, run):
    return F.xxhash64(F.lit(length), *run)


def _span(length, at, run):
    return F.struct(at.alias("start"), F.lit(length).alias("length"), F.concat_ws(" ", *run).alias("run"))


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Find every benchmark window in every document.

    A window is `width` consecutive words of an item, or all words of a shorter
    one. Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z.

    Returns one row per row of `documents` (`doc_id`, `text`): `doc_id`,
    `row_key` (a hash of both), `n_words`, `n_hit` (words inside any occurrence),
    `items` (sorted `item_id`s, as strings, with a window that occurs), `spans`
    (word starts and lengths) and `contaminated`. Null texts and items have no
    words; an item without an id counts for hits but isn't listed; other columns
    are ignored, and repeated rows give repeated results.

    A first scan looks up hashes of every few words in the set of the benchmark's
    n-grams. Only documents with a hit are read again, and there all windows are
    compared word by word.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    items = benchmark.select("item_id", words("text").alias("words")).where("size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(width)))
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most `width` numbers
    none = F.array().cast("array<bigint>")
    own = F.concat(none, *[F.when(F.col("length") == n, _runs(n, _gram(n)[0], 1, _hash)).otherwise(none) for n in lengths])
    grams = stage(items.select(F.explode(own).alias("gram")).distinct())
    grams = F.broadcast(grams) if grams.count() <= MOST_BROADCAST else grams

    read = documents.withColumn("words", words("text"))
    looked_up = F.concat(none, *[_runs(n, *_gram(n), _hash) for n in lengths])
    seen = stage(read.select("doc_id", "row_key", F.size("words").alias("n_words"), F.explode_outer(looked_up).alias("gram"))
                 .join(grams.withColumn("known", F.lit(True)), "gram", "left")
                 .groupBy("doc_id", "row_key").agg(F.max("n_words").alias("n_words"), F.count("known").alias("known")))

    no_span = F.array().cast("array<struct<start:int,length:int,run:string>>")
    windows = items.select("item_id", F.explode(F.concat(no_span, *[F.when(F.col("length") == n, _runs(n, n, 1, _span)).otherwise(no_span) for n in lengths])).alias("w"))
    windows = windows.select("item_id", F.col("w.run").alias("run")).distinct()
    near = split_by_keys(documents, seen.where("known > 0"), "row_key")[0].withColumn("words", words("text"))
    hits = (near.select("doc_id", "row_key", F.explode(F.concat(no_span, *[_runs(n, n, 1, _span) for n in lengths])).alias("w"))
            .select("doc_id", "row_key", "w.*").join(windows, "run")
            .groupBy("doc_id", "row_key").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda done, s: F.struct(
        F.greatest(done["end"], s["start"] + s["length"]).alias("end"),
        (done["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(done["end"], s["start"]))).alias("n")))["n"]
    hits = hits.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), "spans", "items", covered.cast("long").alias("n_hit"))
    found = documents.select("doc_id", "row_key").join(seen.select(F.col("row_key").alias("_row"), F.col("doc_id").alias("_doc"), "n_words"), (F.col("row_key") == F.col("_row")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    return (found.join(hits, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "row_key", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans", F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def decontaminate(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Drop the documents that hold a benchmark window; the others keep all their columns.

    Null and empty texts and documents without an id stay or go like all others;
    repeated rows share their fate. An item of fewer words than `width` counts whole.
    """
    key = unused_name(documents)
    hit = stage(contamination(documents, benchmark, width).where("contaminated").select(F.col("row_key").alias(key)).distinct())
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    some, none = split_by_keys(keyed, hit, key)
    return some.join(hit, key, "left_anti").select(documents.columns).union(none.select(documents.columns))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each text of `documents` occurs in `benchmark`."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
