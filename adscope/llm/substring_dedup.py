"""Removal of passages that already occurred in an earlier document or earlier in the same one."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.staging import split_by_keys, stage
from adscope.llm.word_hashes import mix, text_slices, word_windows
from adscope.sources.tables import read_table

#: Bytes of text whose windows are compared in one task.
RANGE_BYTES = 8 << 20


def _deal(batches: Iterator[pa.RecordBatch], width: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """All window hashes with their documents and starts, packed by hash range."""
    shift = np.uint64(64 - int(math.log2(ranges)))
    for batch in batches:
        for rows in text_slices(batch, "text"):
            found = word_windows(rows["text"], width)
            ids = rows["doc_id"].to_numpy()
            owner = np.repeat(np.arange(len(rows)), np.diff(found.bounds))
            start = np.arange(len(owner)) - found.bounds[owner]
            part = (found.hashes >> shift).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(ranges + 1))
            out = []
            for r in np.flatnonzero(np.diff(cuts)):
                own = order[cuts[r] : cuts[r + 1]]
                docs, at = np.unique(owner[own], return_inverse=True)
                starts = start[own].astype(np.uint16 if start[own].max() < 1 << 16 else np.uint32)
                out.append((int(r), found.hashes[own].tobytes(), starts.tobytes(), ids[docs].tobytes(), np.bincount(at).astype(np.uint32).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4))], ["part", "hashes", "starts", "ids", "counts"])


def _later(table: pa.Table, groups: int) -> pa.Table:
    """Of one hash range: the windows whose words also start earlier, packed by groups of documents."""
    hashes, starts, ids = [], [], []
    for h, s, i, c in zip(*(table[name].to_pylist() for name in ("hashes", "starts", "ids", "counts"))):
        hashes.append(np.frombuffer(h, np.uint64))
        starts.append(np.frombuffer(s, np.uint16 if len(s) * 4 == len(h) else np.uint32).astype(np.uint32))
        ids.append(np.repeat(np.frombuffer(i, np.int64), np.frombuffer(c, np.uint32)))
    hashes, starts, ids = np.concatenate(hashes), np.concatenate(starts), np.concatenate(ids)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    order = order[np.lexsort((starts[order], ids[order], hashes[order]))]
    hashes, starts, ids = hashes[order], starts[order], ids[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    first = np.repeat(new, np.diff(np.append(new, len(hashes))))
    again = (ids != ids[first]) | (starts != starts[first])
    starts, ids = starts[again], ids[again]
    group = (mix(ids.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    found, at = np.unique(group[order], return_index=True)
    packed = [pa.array([x.tobytes() for x in np.split(values[order], at[1:])][: len(found)], pa.binary()) for values in (ids, starts)]
    return pa.table({"docs": pa.array(found, pa.int32()), "ids": packed[0], "starts": packed[1]})


def _by_document(table: pa.Table) -> pa.Table:
    """Of one group of documents: all starts found for each, in order."""
    ids, starts = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("ids", np.int64), ("starts", np.uint32)))
    order = np.lexsort((starts, ids))
    docs, at = np.unique(ids[order], return_index=True)
    return pa.table({"doc_id": docs, "repeats": pa.array([x.tobytes() for x in np.split(starts[order], at[1:])], pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Drop the words under the listed windows."""
    for batch in batches:
        for rows in text_slices(batch, "text"):
            ids, total, removed, kept, spans = rows["doc_id"], [], [], [], []
            for text, repeats in zip(rows["text"].to_pylist(), rows["repeats"].to_pylist()):
                words = (text or "").encode().split()
                cover = np.zeros(len(words) + 1, np.int32)
                if repeats:
                    starts = np.frombuffer(repeats, np.uint32)
                    starts = np.unique(starts[starts + width <= len(words)])
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + width, -1)
                    cover = np.cumsum(cover, dtype=np.int32)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], cover > 0]).astype(np.int8)))
                total.append(len(words))
                removed.append(int((cover[:-1] > 0).sum()))
                kept.append(b" ".join(compress(words, cover[:-1] == 0) if removed[-1] else words).decode())
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_words", "n_removed", "text", "removed"])


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """Keep the first occurrence of every passage of `width` or more words.

    Words are what ASCII white space separates, unchanged. A word goes if it lies
    in a run of `width` words that also starts earlier: in a document with a
    smaller `doc_id`, or earlier in its own. Runs are judged on the texts as
    given, not on what other removals leave.

    Returns one row per row of `documents` (`doc_id`, `text`; other columns are
    ignored): `doc_id`, `n_words`, `n_removed`, `text` (the kept words, joined by
    one space) and `removed` (word positions, end exclusive). A null text has no
    words. Rows with one `doc_id` count as the same occurrence, so an exact repeat
    of a row doesn't remove it; a row without `doc_id` is kept whole and removes
    nothing elsewhere.

    Only hashes of the windows are shuffled, and then the texts that lose words.
    """
    documents = documents.select("doc_id", "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 << min(16, max(4, math.ceil(math.log2(size / RANGE_BYTES + 1))))
    later = stage(documents.where("doc_id is not null and text is not null")
                  .mapInArrow(lambda it: _deal(it, width, ranges), "part int, hashes binary, starts binary, ids binary, counts binary")
                  .groupBy("part").applyInArrow(lambda t: _later(t, ranges), "docs int, ids binary, starts binary")
              .groupBy("docs").applyInArrow(_by_document, "doc_id long, repeats binary"))
    some, none = split_by_keys(documents, later, "doc_id")
    rows = some.join(later, "doc_id", "left").union(none.withColumn("repeats", F.lit(None).cast("binary")))
    return rows.mapInArrow(lambda it: _cut(it, width), "doc_id long, n_words long, n_removed long, text string, removed array<struct<start:long,end:long>>")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each text of the `documents` table, as counts and a digest."""
    left = remove_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
