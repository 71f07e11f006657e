"""Near-duplicate vectors by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.components import connected_components
from adscope.llm.lattice import cells
from adscope.llm.staging import stage
from adscope.llm.word_hashes import mix
from adscope.sources.tables import read_table

#: Tables, cells probed beside a vector's own, and the scale of the projections in
#: lattice units: they find 93 % of pairs with a cosine of just 0.9, and all but a
#: few in a thousand from 0.95 on.
TABLES, NEIGHBOURS, SCALE = 12, 4, 1.0
#: Signs of 64 further projections differ in 9 places on average at a cosine of
#: 0.9 and in 32 between unrelated vectors. Pairs with more than this aren't verified.
MOST_SIGNS = 22


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lattice cells of each vector in all tables, and the signs of its projections."""
    for batch in batches:
        for start in range(0, len(batch), 2000):
            rows = batch.slice(start, 2000)
            lengths = rows["length"].to_numpy()
            for length in np.unique(lengths):
                own = rows.filter(pa.array(lengths == length))
                vectors = own["vector"].flatten().to_numpy().reshape(-1, length)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                rng = np.random.default_rng(int(length))
                signs = np.packbits(vectors @ rng.normal(size=(length, 64)) > 0, axis=1).view(np.int64)[:, 0]
                for table in range(TABLES):
                    points = cells(vectors @ rng.normal(scale=SCALE, size=(length, 8)), NEIGHBOURS)
                    keys = np.full(points.shape[:2], table + TABLES * int(length), np.uint64)
                    for k in range(8):
                        keys = mix(keys * np.uint64(3) + (2 * points[:, :, k]).astype(np.int64).view(np.uint64))
                    n = keys.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64).ravel()), own["node"].take(pa.array(np.repeat(np.arange(len(own)), n))),
                         pa.array(np.repeat(signs, n)), pa.array(np.tile(np.arange(n) == 0, len(own)))], ["cell", "node", "signs", "own"])


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cosine = np.zeros(len(batch))
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            x, y = (batch[c].take(pa.array(at)).flatten().to_numpy().reshape(-1, length) for c in ("x", "y"))
            cosine[at] = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(cosine)], ["a", "b", "cosine"])


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`, and group them by their links.

    Returns one row per row of `embeddings` (`vec_id`, `embedding`; other columns
    are ignored): `vec_id`, `n_links` (other rows linked directly),
    `component_id` (smallest `vec_id` reachable) and `kept`, true for one vector of
    each group. Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, and so do vectors of different lengths. Rows
    without a `vec_id` link with nothing and have no component. Repeated rows are
    linked rows of their own.

    Equal vectors are searched as one. Every vector is hashed to its E8 cell in
    each table and looks into neighbouring cells; what it meets there is verified
    in double precision, so no link is wrong and a few near the limit can be missed.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.col("vec_id").isNotNull() & F.coalesce(
        F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    nodes = stage(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                  .select("*", F.xxhash64("vector", "first").alias("node"), F.size("vector").alias("length")))
    hashed = nodes.select("node", "vector", "length").mapInArrow(_cells, "cell long, node long, signs long, own boolean")
    met = (hashed.alias("p").join(hashed.where("own").alias("q"), "cell")
           .where(f"p.node != q.node and bit_count(p.signs ^ q.signs) <= {MOST_SIGNS}")
           .select(F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")).distinct())
    ends = [nodes.select(F.col("node").alias(end), F.col("vector").alias(vector), *extra) for end, vector, extra in (("a", "x", ["length"]), ("b", "y", []))]
    links = stage(met.join(ends[0], "a").join(ends[1], "b").mapInArrow(_cosines, "a long, b long, cosine double")
                  .where(F.col("cosine") >= cosine).select("a", "b"))

    both = links.union(links.select("b", "a"))
    partners = both.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    groups = nodes.select("node", "first").join(connected_components(links), "node")
    groups = groups.join(groups.groupBy("component").agg(F.min("first").alias("smallest")), "component").select("node", "smallest")
    known = (nodes.join(partners, F.col("node") == F.col("a"), "left").join(groups, "node", "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("smallest", "first").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the `embeddings` table of a data folder."""
    return near_vectors(read_table(spark, root, "embeddings"))
