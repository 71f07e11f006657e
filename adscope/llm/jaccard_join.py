"""Similarity join of documents on their word shingles, exact at any threshold.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold. The join runs as a T-occurrence search: a document can only have a
partner if enough of its shingles occur elsewhere, and only groups of documents
that share their rarest common shingles are compared set by set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.components import connected_components, local_roots
from adscope.llm.staging import after_input, split_by_keys, stage
from adscope.llm.word_hashes import mix, text_slices, word_windows
from adscope.sources.tables import read_table

#: Shingles compared in one task; larger groups are dealt out as pairs of blocks.
BLOCK_SHINGLES = 2_000_000
#: Hashes that a task gathers before it deals them out.
HELD = 500_000
#: Share of a document's smallest shingle hashes that must meet a partner's, beyond the least possible one.
MARGIN = 0.2


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The overlap that a set needs with any partner, whatever the partner's size."""
    return -(-percent * sizes // 100)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    """Documents and their sorted distinct shingle hashes, about a megabyte of text at a time."""
    for batch in batches:
        for rows in text_slices(batch, "text"):
            found = word_windows(rows["text"], width, lower=True, short=True)
            sets = []
            for i in range(len(rows)):
                own = np.sort(found.hashes[found.bounds[i] : found.bounds[i + 1]])
                sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
            keys = np.array([mix(s).sum() ^ np.uint64(len(s)) for s in sets], np.uint64).view(np.int64)
            yield rows, found, sets, keys


def _set_keys(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, _, sets, keys in _sets(batches, width):
        yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys)], ["doc_id", "n_shingles", "set_key"])


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """The smallest hashes of each set, dealt by hash range.

    If two sets reach the threshold, then so many of the smallest hashes they
    share lie in both prefixes as the margin adds to them.
    """
    shift = np.uint64(64 - int(math.log2(ranges)))
    held: list[tuple[np.ndarray, ...]] = []

    def dealt() -> pa.RecordBatch:
        hashes, length, keys, size = (np.concatenate(x) for x in zip(*held))
        owner, part = np.repeat(np.arange(len(keys)), length), (hashes >> shift).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(ranges + 1))
        out = []
        for r in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[r] : cuts[r + 1]]
            docs, at = np.unique(owner[own], return_inverse=True)
            out.append((int(r), hashes[own].tobytes(), np.bincount(at).astype(np.uint32).tobytes(), keys[docs].tobytes(), size[docs].astype(np.int32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4))], ["part", "hashes", "counts", "keys", "sizes"])

    for _, _, sets, keys in _sets(batches, width):
        keys, first = np.unique(keys, return_index=True)
        sets = [sets[i] for i in first]
        size = np.array([len(s) for s in sets])
        length = np.minimum(size, np.where(size > 0, size - _needed(size, percent) + np.clip((MARGIN * size).astype(int), 1, None), 0))
        held.append((np.concatenate([s[:k] for s, k in zip(sets, length)]), length, keys, size))
        if sum(len(h[0]) for h in held) > HELD:
            yield dealt()
            held = []
    if sum(len(h[0]) for h in held):
        yield dealt()


def _shared(table: pa.Table) -> pa.Table:
    """Of one hash range: the hashes that several different sets hold, with their number of sets."""
    def column(name, kind):
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    counts = column("counts", np.uint32)
    hashes, owner = column("hashes", np.uint64), np.repeat(np.arange(len(counts)), counts)
    keys, sizes = column("keys", np.int64), column("sizes", np.int32)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    order = order[np.lexsort((keys[owner[order]], hashes[order]))]
    hashes, keys, sizes = hashes[order], keys[owner[order]], sizes[owner[order]]
    once = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])])[: len(hashes)]
    hashes, keys, sizes = hashes[once], keys[once], sizes[once]
    _, at, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    holders = holders[at] if len(hashes) else np.zeros(0, np.int64)
    several = holders > 1
    return pa.table({"set_key": keys[several], "size": sizes[several].astype(np.int64), "hash": hashes[several].view(np.int64), "holders": holders[several].astype(np.int64)})


def _shared_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`_shared` of each hash range; the rows of a range follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch["part"].to_numpy()
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if held and start < end and held[0]["part"][0] != batch["part"][start]:
                yield from _shared(pa.Table.from_batches(held)).to_batches()
                held = []
            if start < end:
                held.append(batch.slice(start, end - start))
    if held:
        yield from _shared(pa.Table.from_batches(held)).to_batches()


def _set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for rows, _, sets, keys in _sets(batches, width):
        yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(keys), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "set_key", "shingles"])


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets of a list which reach the threshold directly or in steps.

    Searches the inverted lists of the group by DivideSkip: for a query needing T
    common shingles, candidates come from merging all but its longest lists, and
    only they are looked up in the long ones by binary search. A set already
    connected with the group's most typical member needs no query of its own,
    since the other end of each of its remaining links asks.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    terms, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    lists, bounds = owner[order], np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(terms)))])
    length = np.diff(bounds)
    start = np.concatenate([[0], np.cumsum(size)])
    pivot = int(np.argmax(np.add.reduceat(length[term], start[:-1])))
    root, found = np.arange(len(sets)), []
    for q in [pivot, *(i for i in range(len(sets)) if i != pivot)]:
        if q != pivot and root[q] == root[pivot]:
            continue
        own = term[start[q] : start[q + 1]]
        own = own[np.argsort(length[own], kind="stable")]
        need = int(_needed(size[q : q + 1], percent)[0])
        n_long = min(need - 1, int(need / (0.01 * math.log(max(length[own[-1]], 2)) + 1)))
        short, long = own[: len(own) - n_long], own[len(own) - n_long :]
        hits = np.bincount(np.concatenate([lists[bounds[t] : bounds[t + 1]] for t in short]), minlength=len(sets))
        some = np.flatnonzero(hits >= max(1, need - n_long))
        some = some[(some != q) & (100 * size[some] >= percent * size[q]) & (100 * size[q] >= percent * size[some]) & (root[some] != root[q])]
        overlap = hits[some]
        for t in long if len(some) else ():
            entries = lists[bounds[t] : bounds[t + 1]]
            at = np.searchsorted(entries, some)
            overlap = overlap + (entries[np.minimum(at, len(entries) - 1)] == some)
        partners = some[100 * overlap >= percent * (size[some] + size[q] - overlap)]
        if len(partners):
            found.append((np.full(len(partners), q), partners))
            joined = np.isin(root, root[partners]) | (root == root[q])
            root[joined] = root[joined].min()
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _group_links(table: pa.Table, percent: int) -> pa.Table:
    keys = table["set_key"].to_numpy()
    keys, first = np.unique(keys, return_index=True)
    shingles = table["shingles"].take(pa.array(first)).to_pylist()
    a, b = linked_sets([np.frombuffer(s, np.uint64) for s in shingles], percent)
    root = local_roots(len(keys), a, b)
    child = np.flatnonzero(root != np.arange(len(keys)))
    return pa.table({"a": keys[child], "b": keys[root[child]]})


def jaccard_components(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets link, directly or through others.

    Words are what ASCII white space separates, A-Z counting as a-z; a document's
    set holds its distinct runs of `width` words, or the whole sequence if it has
    fewer. Documents link when 100 * intersection >= `percent` * union.

    Returns one row per row of `documents` (`doc_id`, `text`; other columns are
    ignored): `doc_id`, `n_shingles`, `component_id`, the smallest `doc_id`
    reachable by links, itself included. Null texts and texts without words have
    empty sets and link with nothing. A row without a `doc_id` links with nothing
    either and has no `component_id`. Repeated rows are copies of each other.

    Texts are read three times and never shuffled whole. Of each set, less than
    half of the hashes are shuffled, and only shingles held by different sets
    come back. Groups of any size are compared in blocks of bounded size.
    """
    documents = documents.select("doc_id", "text")
    keyed = stage(documents.mapInArrow(lambda it: _set_keys(it, width), "doc_id long, n_shingles long, set_key long"))
    total = keyed.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = 1 << min(16, max(4, math.ceil(math.log2(total / 1e6 + 1))))

    named = documents.where("doc_id is not null")
    shared = (named.mapInArrow(lambda it: after_input(_prefixes(it, width, percent, ranges)), "part int, hashes binary, counts binary, keys binary, sizes binary")
              .repartition("part").sortWithinPartitions("part")
              .mapInArrow(lambda it: after_input(_shared_by_range(it)), "set_key long, size long, hash long, holders long"))
    # Of the shared hashes at least `least` are common with any partner, so one of the rarest others is too.
    least = F.greatest(F.lit(1), F.floor(F.lit(MARGIN) * F.ceil(F.col("size") * percent / 100)))
    rare = stage(shared.withColumn("rank", F.expr("row_number() over (partition by set_key order by holders, hash)"))
                 .withColumn("n", F.expr("count(*) over (partition by set_key)"))
                 .where((F.col("n") >= least) & (F.col("rank") <= F.col("n") - least + 1))
                 .select("set_key", "hash", F.floor(F.log("size") / (-1.0001 * math.log(percent / 100))).alias("scale")))
    # Partners' sizes are on the same or the next scale.
    centre = rare.groupBy("hash", "scale").agg(F.min("set_key").alias("centre"))
    near = rare.join(centre, ["hash", "scale"]).select(F.col("set_key").alias("a"), F.col("centre").alias("b"))
    next_scale = centre.select("hash", (F.col("scale") + 1).alias("scale"), F.col("centre").alias("b"))
    groups = connected_components(near.union(centre.join(next_scale, ["hash", "scale"]).select(F.col("centre").alias("a"), "b")))

    first = keyed.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    members = first.join(groups.withColumnRenamed("node", "set_key"), "set_key")
    blocks = members.groupBy("component").agg(F.ceil(2 * F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = stage(members.join(blocks, "component"))
    sets = split_by_keys(named, members, "doc_id")[0].mapInArrow(lambda it: after_input(_set_rows(it, width)), "doc_id long, set_key long, shingles binary")
    # Sets are dealt into blocks, and each pair of blocks is compared in a task of its own.
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, block).alias("i"), F.greatest(other, block).alias("j")))
    links = (sets.join(members, ["set_key", "doc_id"]).select("component", "set_key", "shingles", F.explode(pairs).alias("pair"))
             .groupBy("component", "pair").applyInArrow(lambda t: _group_links(t, percent), "a long, b long"))

    linked = connected_components(links)
    names = linked.join(first, linked.node == first.set_key).select("set_key", "component", "doc_id")
    names = names.join(names.groupBy("component").agg(F.min("doc_id").alias("smallest")), "component").select("set_key", "smallest")
    named_sets = first.join(names, "set_key", "left").select("set_key", F.coalesce("smallest", "doc_id").alias("component_id"))
    alone = F.when((F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("doc_id"))
    return keyed.join(named_sets, "set_key", "left").select("doc_id", "n_shingles", F.when(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(alone).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table of a data folder."""
    return jaccard_components(read_table(spark, root, "documents"))
