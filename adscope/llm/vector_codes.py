"""Compressing vectors to a byte per part, with codebooks learned in whole numbers.

Components become integers, each vector is cut into parts, and a part's code is
the nearest of 256 codebook entries. Parts and entries are compared by their
Walsh-Hadamard transforms, whose first coefficients tell most pairs apart: squared
differences add up coefficient by coefficient, slowest changing first, and an
entry is out once its sum exceeds the whole distance of another. All sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.staging import stage
from adscope.sources.tables import read_table

#: Units that a component of 1.0 has, and entries of a codebook (what two hex digits can name).
UNITS, ENTRIES = 1024, 256
#: Vectors compared at a time.
ROWS = 2048


def sequency_order(size: int) -> np.ndarray:
    """The places of the transform's coefficients, those of slowly changing signs first."""
    places = np.arange(size)
    odd = np.array([[(i & j).bit_count() & 1 for j in range(size)] for i in range(size)]).reshape(size, size)
    return places[np.argsort((odd[:, 1:] != odd[:, :-1]).sum(axis=1), kind="stable")]


def walsh(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Transform each row, padded with zeros to the length of `order`; squared distances grow by that length."""
    out = np.zeros((len(values), len(order)), np.int64)
    out[:, : values.shape[1]] = values
    size = 1
    while size < len(order):
        pairs = out.reshape(len(values), -1, 2, size)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        size *= 2
    return out.reshape(len(values), len(order))[:, order]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each transformed row, the first among equals, and its distance in the transform."""
    size = rows.shape[1]
    first = max(1, size // 4)
    sums = np.zeros((len(rows), len(entries)), np.int64)
    for k in range(first):
        sums += (rows[:, k, None] - entries[None, :, k]) ** 2
    guess = sums.argmin(axis=1)
    bound = ((rows - entries[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for k in range(first, size):
        sums += (rows[row, k] - entries[entry, k]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # The guess is always left, so every row has a pair; pairs are in the order of rows and entries.
    start = np.searchsorted(row, np.arange(len(rows)))
    best = np.minimum.reduceat(sums, start)
    hit = np.flatnonzero(sums == best[row])
    return entry[hit[np.searchsorted(row[hit], np.arange(len(rows)))]], best


class Codebooks:
    """The entries of each part: an array of parts, entries and positions."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = sequency_order(1 << (entries.shape[2] - 1).bit_length())
        self.transformed = [walsh(e, self.order) for e in entries]

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For vectors cut into parts: the entry of each part, and each vector's squared distance."""
        found = [nearest(walsh(parts[:, p], self.order), entries) for p, entries in enumerate(self.transformed)]
        return np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found) // len(self.order)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _parts(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.slice(start, ROWS)
            units = rows["units"]
            size = units.value_lengths().to_numpy()
            full = np.zeros((len(rows), parts * width), np.int64)
            full[np.arange(parts * width) < size[:, None]] = units.flatten().to_numpy()
            yield rows, full.reshape(len(rows), parts, width)


def _totals(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Of a task's vectors: for each entry the sum of its parts by position, and behind it their number."""
    parts, entries, width = books.entries.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for _, own in _parts(batches, parts, width):
        codes, _ = books.assign(own)
        for p in range(parts):
            order = np.argsort(codes[:, p], kind="stable")
            used, start = np.unique(codes[order, p], return_index=True)
            totals[p, used, :width] += np.add.reduceat(own[order, p], start)
            totals[p, used, width] += np.diff(np.append(start, len(own)))
    slots = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "total"])


def _codes(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.entries.shape
    for rows, own in _parts(batches, parts, width):
        codes, error = books.assign(own)
        text = codes.astype(np.uint8).tobytes().hex()
        yield pa.RecordBatch.from_arrays(
            [rows["vec_id"], rows["label"], pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]), pa.array(error)],
            ["vec_id", "label", "code", "error"])


def whole_units(vector: str) -> Column:
    """Components in whole units, rounded down; null for vectors that hold nulls or what isn't a finite number."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * UNITS)))


def compress(vectors: DataFrame, parts: int = 4, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors (`vec_id`, `embedding`, `label`) and code each one.

    The codebooks start as the parts of the 256 vectors with the smallest ids (fewer
    if there are fewer) and move `rounds` times to the mean of their parts, rounded
    down; unused entries stay. Returns one row per usable vector, `vec_id`,
    `label`, `code` (two hex digits a part) and `error` (squared distance in units),
    and the codebooks. Vectors that are null or hold nulls or non-finite components
    are left out. Repeated rows count each time; rows without an id come after all
    others. Shorter vectors count as padded with zeros to a multiple of `parts`.
    Components too large for exact 64-bit sums raise an error. An empty table gives no rows.

    Only codebooks and their sums pass the driver: 256 vectors, whatever the input.
    """
    units = stage(vectors.select("vec_id", "label", whole_units("embedding").alias("units")).where("units is not null"))
    longest, largest = units.agg(F.max(F.size("units")), F.max(F.array_max(F.transform("units", F.abs)))).first()
    width = max(1, -(-(longest or 0) // parts))
    padded = 1 << (width - 1).bit_length()
    if parts * padded**3 * (2 * (largest or 0)) ** 2 >= 1 << 63:
        raise ValueError(f"components of {largest} units are too large for exact sums")
    first = units.orderBy(F.col("vec_id").asc_nulls_last(), "units").limit(ENTRIES).select("units").collect()
    start = np.array([r.units + [0] * (parts * width - len(r.units)) for r in first], np.int64).reshape(len(first), parts, width)
    books = Codebooks(start.transpose(1, 0, 2).copy())
    for _ in range(rounds if first else 0):
        totals = np.zeros((*books.entries.shape[:2], width + 1), np.int64)
        sums = units.mapInArrow(lambda it, books=books: _totals(it, books), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
        totals.ravel()[sums.slot.to_numpy(np.int64)] = sums.total.to_numpy(np.int64)
        count = totals[:, :, width:]
        books = Codebooks(np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), books.entries))
    schema = units.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return units.mapInArrow(lambda it: _codes(it, books), schema), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of the `embeddings` table, with the error of all vectors of the same label."""
    coded, books = compress(read_table(spark, root, "embeddings"))
    coded = stage(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
