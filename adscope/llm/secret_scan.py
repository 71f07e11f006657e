"""Finding credentials in texts, with a random forest to tell them from look-alikes.

Long unbroken strings are candidates, and so is any value given to the name of a
credential, however short and with any punctuation. Where the text itself settles what one is,
it becomes a labelled finding: a value given to the name of a credential is a
secret; a word and a plain number aren't. The forest learns from such findings
and decides about all candidates. DataFrame functions and Spark ML only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.staging import split_by_keys, stage, unused_name
from adscope.sources.tables import read_table

MARK = "[SECRET]"
#: What may stand around a sign of assignment; files with aligned columns use many spaces.
GAP = r"(?:[ \t]{0,40}|\s{0,3})"
#: A credential's name, a sign of assignment, and a quote if there is one.
NAMED = rf"(?i:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or(?!i[sz])))\w{{0,12}}[\"']?{GAP}[:=]{{1,2}}>?{GAP}[\"']?"
#: The same at the end of what stands before a value.
ASSIGNED = NAMED + "$"
#: All up to the closing quote, or else up to a space or the next field of a URL, without closing punctuation.
GIVEN = (r"(?:(?<=\")(?:[^\"\\\r\n]++|\\.)++(?=\")|(?<=')(?:[^'\\\r\n]++|\\.)++(?=')"
         r"|[^\s\"':=>][^\s&]*(?:&(?![\w.-]{1,40}=)[^\s&]*)*(?<![.,;:)\]}\"']))")
#: The first look behind is a cheap one that fails almost everywhere. Long strings end at a sign of assignment.
VALUE = (rf"(?<=[:=>\s\"'])(?<=[:=>]{GAP}[\"']?)(?<={NAMED})(?!\[SECRET\]){GIVEN}"
         r"|(?<![\p{L}\p{N}+/_-])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?+(?!\p{L})")
#: Labelled findings of each kind that the forest is fitted on, about.
MOST_LABELLED = 10_000
#: Words in a value that begins a new one with each capital.
WORDS = r"[A-Z]?[a-z]{2,}|[A-Z]{3,}"


#: Words as a sentence has them, and plain numbers.
PROSE = r"^(?:\p{L}+(?:['’,\s-]+\p{L}+)*[.!?]?|[0-9-]+)$"


def candidates(documents: DataFrame) -> DataFrame:
    """Every long unbroken string and every value of a named credential: `doc_id`, `row_key`, `start` (in characters), `value`, `before`, `after`."""
    parts, values = F.split("text", VALUE, -1), F.regexp_extract_all("text", F.lit(VALUE), F.lit(0))
    cut = (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), parts.alias("parts"), values.alias("found")).where("size(found) > 0")
           .withColumn("starts", F.aggregate(F.arrays_zip("parts", "found"), F.array(F.lit(0)), lambda at, p: F.array_append(
               at, F.element_at(at, -1) + F.length(p["parts"]) + F.coalesce(F.length(p["found"]), F.lit(0))))))
    near = F.transform("found", lambda v, i: F.struct(
        v.alias("value"), (F.get("starts", i) + F.length(F.get("parts", i))).alias("start"),
        # A long name can be a candidate itself, and is still what stands before its value.
        F.right(F.concat(F.coalesce(F.get("found", i - 1), F.lit("")), F.get("parts", i)), F.lit(40)).alias("before"), F.left(F.get("parts", i + 1), F.lit(20)).alias("after")))
    return cut.select("doc_id", "row_key", F.explode(near).alias("c")).select("doc_id", "row_key", "c.*")


def label_findings(found: DataFrame) -> DataFrame:
    """Add `label` where the text settles it: 1 for an assigned credential, 0 for words and numbers, else null."""
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    plain = ~F.col("value").rlike("[0-9]") | F.col("value").rlike("^[0-9-]+$")
    assigned = F.col("before").rlike(ASSIGNED)
    return found.withColumn("label", F.when(assigned & mixed, 1.0).when(~assigned & plain, 0.0))


def dictionary(documents: DataFrame) -> DataFrame:
    """All lower-case words that make up a millionth of the texts or more, and occur three times at least: `word`."""
    words = F.regexp_extract_all("text", F.lit(r"(?<![\p{L}\p{N}])[a-z]{3,20}+(?![\p{L}\p{N}])"), F.lit(0))
    counts = stage(documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("n >= 3"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") * 1_000_000 >= total).select("word")


def _covered(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add `known`, the number of a value's characters that belong to words of the dictionary."""
    values = found.select("value").distinct()
    runs = values.select("value", F.explode(F.regexp_extract_all("value", F.lit(WORDS), F.lit(0))).alias("run"))
    known = (runs.select("value", F.lower("run").alias("word")).join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known")))
    return found.join(known, "value", "left").fillna(0, ["known"])


def _features(found: DataFrame) -> DataFrame:
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    return found.select(
        "*", size.cast("double").alias("size"), share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        share(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]").alias("transitions"), share("(?i)[aeiou]").alias("vowels"),
        (F.col("known") / size).alias("coverage"), (value.contains("/") | F.col("before").rlike(r"[/.@\\]$")).cast("double").alias("path"),
        F.col("before").rlike("[\"'=:]$").cast("double").alias("marked"),
        F.filter(F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}=:]+"), lambda w: w != "").alias("neighbours"))


def scan_secrets(documents: DataFrame, findings: DataFrame | None = None, seed: int = 1) -> DataFrame:
    """Judge every candidate of every text.

    Returns one row per candidate: `doc_id`, `row_key` (a hash of id and text),
    `start`, `value`, `probability` and `is_secret`. `findings` are candidates with
    a `label` of 1.0 or 0.0, from a review for instance; without them those that the
    texts settle are used. About `MOST_LABELLED` of each kind are sampled by hash.
    Without findings of both kinds, a value given to a credential's name counts as a
    secret unless it is prose behind a colon, and no other candidate does. Null and empty texts have no candidates; other columns
    are ignored; repeated rows give repeated results.
    """
    found = stage(candidates(documents))
    known = (label_findings(found) if findings is None else findings).where("label is not null").select("value", "before", "after", "label").distinct()
    known = stage(known)
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        named = F.col("before").rlike(ASSIGNED) & (F.col("before").rlike("=\\s*[\"']?$") | ~F.col("value").rlike(PROSE))
        return found.select("doc_id", "row_key", "start", "value", named.cast("double").alias("probability"), named.alias("is_secret"))
    drawn = F.pmod(F.xxhash64("value", "before", F.lit(seed)), F.lit(1 << 20)) < F.when(F.col("label") == 1, F.lit(int(min(1, MOST_LABELLED / counts[1.0]) * (1 << 20)))).otherwise(int(min(1, MOST_LABELLED / counts[0.0]) * (1 << 20)))
    words = dictionary(documents)
    columns = ["size", "digits", "capitals", "transitions", "vowels", "coverage", "path", "marked", "near"]
    model = Pipeline(stages=[
        HashingTF(inputCol="neighbours", outputCol="near", numFeatures=64, binary=True), VectorAssembler(inputCols=columns, outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=seed)]).fit(_features(_covered(known.where(drawn), words)))
    judged = model.transform(_features(_covered(found, words))).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "row_key", "start", "value", "probability", (F.col("probability") >= 0.5).alias("is_secret"))


def _whole(value: Column) -> Column:
    """A pattern for a short value as a whole word."""
    start = F.when(value.rlike(r"^(\p{L}+|[0-9]+)$"), F.lit(f"(?<={NAMED})")).otherwise(F.lit(r"(?<![\p{L}\p{N}])"))
    return F.concat(start, F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))


def redact_secrets(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Write a mark in place of every secret; all rows and columns stay.

    A secret is masked wherever its text holds it: a short one only as a whole word,
    and a plain word or number only where it is given to a credential's name. Null
    and empty texts stay as they are, and repeated rows are masked alike.
    """
    key, own = unused_name(documents), unused_name(documents, "_secrets")
    secrets = stage(scan_secrets(documents, findings).where("is_secret").groupBy(F.col("row_key").alias(key)).agg(F.collect_set("value").alias(own)))
    some, none = split_by_keys(documents.withColumn(key, F.xxhash64("doc_id", "text")), secrets, key)
    # Longer ones first, since they may hold shorter ones.
    ordered = F.reverse(F.array_sort(F.transform(F.coalesce(own, F.array().cast("array<string>")), lambda v: F.struct(F.length(v).alias("size"), v.alias("value")))))
    clean = F.aggregate(ordered, F.col("text"), lambda text, secret: F.when(secret["size"] >= 16, F.replace(text, secret["value"], F.lit(MARK))).otherwise(
        F.regexp_replace(text, _whole(secret["value"]), F.lit(MARK))))
    return some.join(secrets, key, "left").withColumn("text", clean).select(documents.columns).union(none.select(documents.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """All candidates of the `documents` table; values only as digests."""
    return scan_secrets(read_table(spark, root, "documents")).select("doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")
