"""Intermediate tables in the shared folder, and a cheap pre-filter for joins with few keys."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.session import checkpoint_root

#: Words of 64 bits in a key sketch: 2 MB of bits, whatever the number of keys.
SKETCH_WORDS = 1 << 18


def stage(df: DataFrame) -> DataFrame:
    """`df` written as Parquet to the shared folder, now, and read back.

    Later steps read columns of that table instead of repeating the work, also
    when executors are lost. The files stay in the folder of the session's
    `spark.checkpoint.dir`, like checkpoints.
    """
    path = f"{checkpoint_root(df.sparkSession)}/staged-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def after_input(results: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The results of one task, given out once its input has been read to the end.

    For functions that return about as much as they take. Spark sends a worker
    its input and takes its results over one connection. Where both ends have
    more to send than the connection holds, they can wait for each other
    forever. Until the input ends, results lie in a temporary file of the worker.
    """
    with tempfile.TemporaryFile() as file:
        writer = None
        for batch in results:
            writer = writer or pa.ipc.new_stream(file, batch.schema)
            writer.write_batch(batch)
        if writer:
            writer.close()
            file.seek(0)
            yield from pa.ipc.open_stream(file)


def unused_name(table: DataFrame, name: str = "_key") -> str:
    """A column name that the table doesn't have."""
    while name in map(str.lower, table.columns):
        name += "_"
    return name


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may occur in `keys`, and those whose key surely doesn't.

    The keys are folded into a bit sketch of fixed size, which every task gets.
    A few rows without a match are in the first part too, so a join must follow
    it; that join then moves a fraction of the rows. Null keys are in the second.
    """
    place, bits = unused_name(rows, "_word"), unused_name(rows, "_bits")
    word = F.pmod(F.xxhash64(column), F.lit(SKETCH_WORDS)).cast("int")
    bit = F.pmod(F.hash(column), F.lit(64)).cast("int")
    sketch = (keys.where(F.col(column).isNotNull()).select(word.alias(place), bit.alias("bit")).distinct()
              .groupBy(place).agg(F.expr("bit_or(shiftleft(1L, bit))").alias(bits)))
    marked = rows.join(F.broadcast(sketch), word == F.col(place), "left")
    maybe = F.col(column).isNotNull() & F.coalesce(
        F.expr(f"shiftright({bits}, pmod(hash(`{column}`), 64)) & 1") == 1, F.lit(False))
    return (marked.where(maybe).drop(place, bits), marked.where(~maybe).drop(place, bits))
