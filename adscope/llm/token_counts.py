"""Document lengths in flat token files that have separators but no index."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _scan(batches: Iterator[pa.RecordBatch], separator: int, dtype: str) -> Iterator[pa.RecordBatch]:
    """The places of all separators in each block of a file."""
    width = np.dtype(dtype).itemsize
    for batch in batches:
        for path, start, size in zip(*(batch[c].to_pylist() for c in ("path", "start", "size"))):
            where, name = fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))
            with where.open_input_file(name) as f:
                tokens = np.frombuffer(f.read_at(size, start), dtype)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([start // width]), pa.array([start // width + len(tokens)]), pa.array([start // width + np.flatnonzero(tokens == separator)], pa.list_(pa.int64()))],
                ["path", "first", "end", "separators"])


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block: int = 8 << 20) -> DataFrame:
    """Count the tokens of every document in the files of a folder.

    Files hold token ids of type `dtype` and nothing else; each document ends with
    the id `separator`, which the last of a file may lack. Blocks of about `block`
    bytes are read and searched on their own, and a running scan over the blocks of
    each file joins documents that begin in one and end in another.

    Returns `file`, `position` (from 0), `start` (in tokens) and `n_tokens`, without
    the separator. An empty document has 0 tokens; an empty file has no documents.
    """
    width = np.dtype(dtype).itemsize
    block = max(1, block // width) * width
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where(f"length >= {width}")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - width, F.lit(block).cast("long"))).alias("start"))
    blocks = blocks.select("path", "start", F.least(F.lit(block), F.col("length") - F.col("start")).alias("size"))
    blocks = blocks.repartition(min(10_000, max(1, blocks.count())), "path", "start")
    found = blocks.mapInArrow(lambda it: _scan(it, separator, dtype), "path string, first long, end long, separators array<long>")
    earlier = "over (partition by path order by first rows between unbounded preceding and 1 preceding)"
    joined = (found.withColumn("last", F.expr("lead(first) over (partition by path order by first) is null"))
              .withColumn("open", F.coalesce(F.expr(f"max(array_max(separators)) {earlier}") + 1, F.lit(0)))
              .withColumn("before", F.coalesce(F.expr(f"sum(size(separators)) {earlier}"), F.lit(0))))
    # The end of a file closes a document unless a separator just did.
    closed = F.coalesce(F.array_max("separators") + 1, F.col("open")) == F.col("end")
    ends = F.when(F.col("last") & ~closed, F.array_append("separators", F.col("end"))).otherwise(F.col("separators"))
    starts = F.concat(F.array("open"), F.transform("separators", lambda s: s + 1))
    return (joined.select("path", "before", F.posexplode(F.filter(F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end"))), lambda d: d["end"].isNotNull())).alias("at", "document"))
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("before") + F.col("at")).alias("position"), F.col("document.start").alias("start"), (F.col("document.end") - F.col("document.start")).alias("n_tokens")))
