"""From raw documents to training data: filter, deduplicate, clean and encode.

Each stage takes all documents that the one before it kept, and its result is
written before the next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm import pieces, toxicity
from adscope.llm.decontamination import decontaminate
from adscope.llm.jaccard_join import jaccard_components
from adscope.llm.secret_scan import redact_secrets
from adscope.llm.staging import split_by_keys, stage, unused_name
from adscope.sources.tables import read_table

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers about 4 MB at a time, unless the session has a limit of its own.

    Otherwise a batch holds up to 10,000 rows, however long their texts are, and
    both the executor and the worker keep whole batches in memory.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic."""
    bound_batches(spark)
    labels = read_table(spark, sf_dir, "labels").where(toxicity.in_training_folds("doc_id"))
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id.

    Rows are told apart by id and text, so rows that share an id or lack one are
    compared like all others, and of repeated rows one stays. Texts without words
    are no duplicates.
    """
    bound_batches(spark)
    names = docs.columns
    key, first = unused_name(docs), unused_name(docs, "_first")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = stage(jaccard_components(keyed.select(F.col(key).alias("doc_id"), "text")).where("n_shingles > 0")
                   .select(F.col("doc_id").alias(key), "component_id").distinct())
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")))["key"]
    several = (groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id")
               .agg(F.count("*").alias("n"), smallest.alias("smallest")).where("n > 1"))
    copies = stage(groups.join(several, "component_id").select(key, (F.col(key) == F.col("smallest")).alias(first)))
    some, none = split_by_keys(keyed, copies, key)
    some = some.join(copies, key, "left")
    one = some.where(F.col(first)).dropDuplicates([key])
    return one.union(some.where(F.col(first).isNull())).select(names).union(none.select(names))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a mark in place of credentials."""
    return redact_secrets(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    bound_batches(spark)
    return pieces.encode(docs, pieces.model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
