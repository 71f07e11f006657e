"""Encoding and decoding with a SentencePiece BPE model, with seeded merge dropout.

A text is built up from characters by merging neighbours into ever longer pieces,
best piece first. With dropout, a hash of the seed, the document, the place of the
word and the place in the word decides for each candidate merge whether it is
skipped, so every occurrence of a word is cut on its own. The same seed gives the
same ids anywhere; other seeds give other segmentations, and all decode to the same text.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adscope.llm.staging import unused_name
from adscope.llm.word_hashes import mix, text_slices
from adscope.sources.tables import read_table

SPACE = "▁"
#: What never merges with its left neighbour: spaces with the word behind them, and line breaks.
UNIT = re.compile(r" *[^ \n]+| +|\n")
#: Longest unit merged together with others, in characters; longer ones take the agenda one by one.
SHORT = 48
#: Marks a free slot in the table of merges; no pair of pieces has this number.
FREE = np.iinfo(np.int64).min
#: Cuts of units that a task remembers.
REMEMBERED = 150_000
#: Occurrences in one call from which on a cut with one more skipped merge is remembered.
OFTEN = 3


def _skipped(keys: np.ndarray, start: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the merges that form these spans of characters are skipped (`keys` are mixed once already)."""
    return mix(keys + (start.astype(np.uint64) << np.uint64(32) | end.astype(np.uint64))) < np.uint64(min(int(dropout * 2**64), 2**64 - 1))


class Cuts:
    """Remembered ways to cut short units, each by the merges that it skips.

    A cut is found by its unit if it skips none, and otherwise by the number of the cut
    that skips one merge less together with the span of that merge.
    """

    def __init__(self):
        self.numbers: dict[str | int, int] = {}
        self.units: list[str] = []
        self.skips: list[bytes] = []  #: spans of the skipped merges
        self.ids: list[bytes] = []
        self.ends, self.spans = array("q", [0]), array("H")  #: spans of all other candidates on the way
        self.met = np.zeros(1 << 20, bool)  #: by hash, the units met since some were forgotten

    def add(self, names: list, units: list[str], skips: list[bytes], ids: list[bytes], counts: np.ndarray, spans: np.ndarray) -> None:
        self.numbers.update(zip(names, range(len(self.ids), len(self.ids) + len(names))))
        self.units += units
        self.skips += skips
        self.ids += ids
        self.ends.frombytes((self.ends[-1] + np.cumsum(counts)).tobytes())
        self.spans.frombytes(spans.tobytes())

    def met_before(self, units: list[tuple[int, str]]) -> list[int]:
        """The numbers of the units that were met in an earlier call (or share their hash with one)."""
        places = np.array([hash(u) & 0xFFFFF for _, u in units], np.int64)
        again = self.met[places]
        self.met[places] = True
        return [units[i][0] for i in np.flatnonzero(again).tolist()]

    def forget(self, kept: int) -> None:
        """Keep the first ones: frequent units came early, and a cut comes after the one it's found by."""
        self.numbers = {name: i for name, i in self.numbers.items() if i < kept}
        self.met[:] = False
        del self.units[kept:], self.skips[kept:], self.ids[kept:], self.spans[self.ends[kept] :], self.ends[kept + 1 :]

    def first_skipped(self, at: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The places in `at` whose occurrence skips a candidate of its cut, and the span of the first one."""
        ends, spans = np.frombuffer(self.ends, np.int64), np.frombuffer(self.spans, np.uint16) if self.spans else np.zeros(0, np.uint16)
        count = ends[at + 1] - ends[at]
        until = np.cumsum(count)
        own = spans[np.repeat(ends[at + 1] - until, count) + np.arange(count.sum())]
        skipped = np.flatnonzero(_skipped(np.repeat(keys, count), own >> 8, own & 0xFF, dropout))
        which, first = np.unique(np.searchsorted(until, skipped, "right"), return_index=True)
        return which, own[skipped[first]].astype(np.int64)


class PieceModel:
    """A BPE model with byte fallback, read from the bytes of a model file."""

    def __init__(self, model: bytes):
        reader = SentencePieceProcessor(model_proto=model)
        size = reader.get_piece_size()
        names = [reader.id_to_piece(i) for i in range(size)]
        plain = {n: i for i, n in enumerate(names) if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))}
        self.byte = np.array([reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if (self.byte == reader.unk_id()).any():
            raise ValueError("the model has no byte fallback, so some texts couldn't be decoded")
        if any("\n" in n or re.search(f"[^{SPACE}]{SPACE}", n) for n in plain):
            raise ValueError("the model has pieces across words")
        self.chars = np.full(0x110000, -1, np.int32)
        for name, i in plain.items():
            if len(name) == 1:
                self.chars[ord(name)] = i
        self.chars[ord(" ")], self.chars[ord(SPACE)] = self.chars[ord(SPACE)], -1  # a real U+2581 is written as bytes
        merges = sorted({(plain[n[:k]] << 32 | plain[n[k:]], i) for n, i in plain.items() for k in range(1, len(n)) if n[:k] in plain and n[k:] in plain})
        self._fill_slots(np.array([m[0] for m in merges], np.int64), np.array([m[1] for m in merges], np.int32))
        order = np.argsort([-reader.get_score(i) for i in range(size)], kind="stable")
        self.rank = np.append(np.argsort(order), size).astype(np.int32)  # by id; the last is for -1
        text = [bytes([int(n[3:5], 16)]) if reader.is_byte(i) else n.replace(SPACE, " ").encode() if n in plain else b"" for i, n in enumerate(names)]
        self.text, self.text_size = np.frombuffer(b"".join(text), np.uint8), np.array([len(t) for t in text])
        self.text_start = np.cumsum(self.text_size) - self.text_size

    def _fill_slots(self, pairs: np.ndarray, merged: np.ndarray) -> None:
        """Give each pair the slot of its hash or, if that is taken, the next free one."""
        bits = (4 * len(pairs) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.pairs, self.merged = np.full(1 << bits, FREE, np.int64), np.full(1 << bits, -1, np.int32)
        slots = self._slots(pairs)
        while len(pairs):
            free = self.pairs[slots] == FREE
            self.pairs[slots[free]] = pairs[free]
            placed = self.pairs[slots] == pairs
            self.merged[slots[placed]] = merged[placed]
            pairs, merged, slots = pairs[~placed], merged[~placed], (slots[~placed] + 1) % len(self.pairs)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        pairs = left.astype(np.int64) << 32 | right  # negative where either has no piece
        slots = self._slots(pairs)
        found = self.pairs[slots]
        out = self.merged[slots]
        other = np.flatnonzero(found != pairs)
        out[other] = -1
        other = other[found[other] != FREE]
        slots = slots[other]
        while len(other):
            slots = (slots + 1) % len(self.pairs)
            found = self.pairs[slots]
            same = found == pairs[other]
            out[other[same]] = self.merged[slots[same]]
            rest = ~same & (found != FREE)
            other, slots = other[rest], slots[rest]
        return out

    def encode_occurrences(self, units: list[str], keys: np.ndarray, dropout: float, known: dict[str, Cuts]) -> list[bytes]:
        """The same as `encode_units`, with `known` to remember by, from call to call, how units are cut.

        An occurrence starts from the cut of its unit without a skipped merge. If it skips one
        of the candidates on the way there, it goes on to the cut that skips this one, until
        it skips no other. Where such a cut is neither known nor often needed, the occurrence
        is merged on its own.
        """
        cuts = known.setdefault("cuts", Cuts())
        if len(cuts.ids) > REMEMBERED:
            cuts.forget(REMEMBERED // 3)
        find, mixed = cuts.numbers.get, mix(keys)
        at = np.array([find(u, -1) for u in units], np.int64)
        new = cuts.met_before([(i, units[i]) for i in np.flatnonzero(at < 0).tolist() if len(units[i]) <= SHORT])
        names = list(dict.fromkeys([units[i] for i in new]))
        cuts.add(names, names, [b""] * len(names), *self._merge_all(names))
        at[new] = [find(units[i]) for i in new]
        own = np.flatnonzero(at >= 0)
        while len(own):
            often = np.bincount(at[own]) >= OFTEN
            which, spans = cuts.first_skipped(at[own], mixed[own], dropout)
            own = own[which]
            ways = at[own] << 16 | spans
            numbers = np.array([find(w, -1) for w in ways.tolist()], np.int64)
            missing = np.flatnonzero((numbers < 0) & often[at[own]])
            names = np.unique(ways[missing]).tolist()
            before = [w >> 16 for w in names]
            texts, skips = [cuts.units[i] for i in before], [cuts.skips[i] + (w & 0xFFFF).to_bytes(2, "little") for i, w in zip(before, names)]
            cuts.add(names, texts, skips, *self._merge_all(texts, skips))
            numbers[missing] = [find(w) for w in ways[missing].tolist()]
            at[own] = numbers
            own = own[numbers >= 0]
        ids = cuts.ids
        out = [ids[i] if i >= 0 else b"" for i in at.tolist()]
        alone = np.flatnonzero(at < 0)
        for i, ids in zip(alone.tolist(), self.encode_units([units[i] for i in alone.tolist()], keys[alone], dropout)):
            out[i] = ids
        return out

    def encode_units(self, units: list[str], key: int | np.ndarray, dropout: float) -> list[bytes]:
        """The ids of each unit, as bytes of 32-bit integers. `key` is one for all units or one for each."""
        keys = np.broadcast_to(mix(np.atleast_1d(np.asarray(key, np.uint64))), len(units))
        out = self._merge_short([u if len(u) <= SHORT else "" for u in units], lambda own, start, end: _skipped(keys[own], start, end, dropout))
        for i, unit in enumerate(units):
            if len(unit) > SHORT:
                out[i] = self._spell(*self._agenda(unit, keys[i], dropout)).tobytes()
        return out

    def _merge_all(self, units: list[str], skips: list[bytes] | None = None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The ids of short units if just the merges in `skips` are skipped, and the other candidates.

        These are the number of each unit's candidates and their spans of characters.
        """
        tried = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        sizes = [len(s) // 2 for s in skips or ()]
        table = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 16 | np.frombuffer(b"".join(skips or ()), np.uint16)) if skips else np.array([-1])

        def skipped(own: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            span = start << 8 | end
            place = own << 16 | span
            found = table[np.minimum(np.searchsorted(table, place), len(table) - 1)] == place
            tried.append((own[~found], span[~found]))
            return found

        ids = self._merge_short(units, skipped)
        own, spans = (np.concatenate(x) for x in zip(*tried))
        return ids, np.bincount(own, minlength=len(units)), spans[np.argsort(own, kind="stable")].astype(np.uint16)

    def _merge_short(self, units: list[str], skipped: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> list[bytes]:
        """Merge many units at once; `skipped` gets numbers of units, and the first and last places of candidate merges."""
        out = [b""] * len(units)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        unit, first = np.repeat(np.arange(len(units)), sizes), np.cumsum(sizes) - sizes
        place = np.arange(len(points)) - first[unit]
        ids, end = self.chars[points], place + 1

        def candidates(i: np.ndarray) -> np.ndarray:
            """Pieces that the symbols at i form with their right neighbours, unless skipped."""
            j = np.minimum(i + 1, len(ids) - 1)
            piece = np.where((unit[i] == unit[j]) & (i != j), self._merge(ids[i], ids[j]), -1)
            some = np.flatnonzero(piece >= 0)
            piece[some[skipped(unit[i[some]], place[i[some]], end[j[some]])]] = -1
            return piece

        def finish(which: np.ndarray) -> None:
            own = np.flatnonzero(which)
            if not len(own):
                return
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(unit[own])) + 1])
            names, data = unit[own[cuts]].tolist(), ids[own].tobytes()
            cuts = np.append(cuts, len(own))
            for name, start, stop in zip(names, (4 * cuts[:-1]).tolist(), (4 * cuts[1:]).tolist()):
                out[name] = data[start:stop]
            for k in np.unique(np.searchsorted(cuts, np.flatnonzero(ids[own] < 0), "right") - 1).tolist():
                part = own[cuts[k] : cuts[k + 1]]
                out[names[k]] = self._spell(ids[part], points[first[names[k]] + place[part]]).tobytes()

        piece = candidates(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            order = self.rank[piece].astype(np.int64) << 32 | np.arange(len(ids))
            best = np.minimum.reduceat(order, starts)
            at = (best & 0xFFFFFFFF)[piece[best & 0xFFFFFFFF] >= 0]
            busy = np.zeros(len(units), bool)
            busy[unit[at]] = True
            finish(~busy[unit])
            ids[at], end[at] = piece[at], end[at + 1]
            keep = busy[unit]
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            ids, end, unit, place, piece = ids[keep], end[keep], unit[keep], place[keep], piece[keep]
            if len(at):
                at = moved[at]
                changed = np.concatenate([at, at[at > 0] - 1])
                piece[changed] = candidates(changed)
        return out

    def _agenda(self, unit: str, key: np.uint64, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """The same for one unit of any length, with a queue of candidate merges."""
        points = np.frombuffer(unit.encode("utf-32-le"), np.uint32)
        n = len(points)
        queue = []
        ids, after, before = self.chars[points].tolist(), list(range(1, n + 1)), list(range(-1, n - 1))

        def propose(lefts: list[int]) -> None:
            i = np.array([x for x in lefts if x >= 0 and after[x] < n], np.int64)
            j = np.array([after[x] for x in i.tolist()], np.int64)
            stop = np.array([after[x] for x in j.tolist()], np.int64)
            piece = self._merge(np.array([ids[x] for x in i.tolist()], np.int32), np.array([ids[x] for x in j.tolist()], np.int32))
            skipped = _skipped(np.full(len(i), key), i, stop, dropout)
            for k in np.flatnonzero((piece >= 0) & ~skipped).tolist():
                heapq.heappush(queue, (int(self.rank[piece[k]]), int(i[k]), int(j[k]), int(stop[k]), int(piece[k])))

        propose(list(range(n)))
        while queue:
            _, i, j, stop, piece = heapq.heappop(queue)
            if ids[i] is None or ids[j] is None or after[i] != j or after[j] != stop:
                continue
            ids[i], ids[j], after[i] = piece, None, stop
            if stop < n:
                before[stop] = i
            propose([before[i], i])
        left = [i for i in range(n) if ids[i] is not None]
        return np.array([ids[i] for i in left], np.int32), points[left]

    def _spell(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Write characters without a piece as the ids of their UTF-8 bytes."""
        parts = [self.byte[list(chr(p).encode())] if i < 0 else np.array([i], np.int32) for i, p in zip(ids.tolist(), points.tolist())]
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        size = self.text_size[ids]
        end = np.cumsum(size)
        return self.text[np.repeat(self.text_start[ids] - end + size, size) + np.arange(size.sum())].tobytes().decode()[1:]


@lru_cache(maxsize=1)
def _load(model: bytes) -> PieceModel:
    return PieceModel(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, seed: int, dropout: float) -> Iterator[pa.RecordBatch]:
    """Encode the texts of rows whose last column is a hash that tells them apart."""
    pieces, known = _load(model), {}
    for batch in batches:
        for rows in text_slices(batch, "text"):
            texts = rows["text"].to_pylist()
            units = [UNIT.findall(f" {t}") if t else [] for t in texts]
            count = np.array([len(own) for own in units])
            cuts = np.concatenate([[0], np.cumsum(count)])
            row = mix(rows[-1].to_numpy().view(np.uint64) ^ mix(np.array([seed], np.int64).view(np.uint64)))
            keys = np.repeat(row, count) + (np.arange(cuts[-1]) - np.repeat(cuts[:-1], count)).astype(np.uint64)
            cut = pieces.encode_occurrences([u for own in units for u in own], keys, dropout, known)
            ids = [b"".join(cut[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            same = [pieces.decode(np.frombuffer(i, np.int32)) == (t or "") for i, t in zip(ids, texts)]
            if not all(same):
                raise ValueError("a text doesn't decode to itself")
            names = rows.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), flat)], [*names, "piece_ids"])


def encode(documents: DataFrame, model_file: str, seed: int = 1, dropout: float = 0.1) -> DataFrame:
    """Add `piece_ids`, the ids of each `text`, to the columns of `documents`.

    `model_file` is read where this is called. Each candidate merge is skipped with
    the probability `dropout`; with 0 the ids are those of the model's own library.
    Each occurrence of a word is cut on its own, depending on its place and on the
    text and `doc_id` (if there is one) of its row.
    Null and empty texts have no ids. Every text is decoded again and compared. A
    column that is called `piece_ids` already is replaced.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    documents = documents.drop("piece_ids")
    schema = documents.withColumn("piece_ids", F.lit(None).cast("array<int>")).schema
    keyed = documents.select("*", F.xxhash64(*[c for c in documents.columns if c in ("doc_id", "text")]).alias(unused_name(documents)))
    return keyed.mapInArrow(lambda it: _encode(it, model, seed, dropout), schema)


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = _load(model)
    for batch in batches:
        texts = [None if i is None else pieces.decode(np.array(i, np.int32)) for i in batch["piece_ids"].to_pylist()]
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(texts, pa.string())], [*names, "text"])


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Write `text` from `piece_ids`; null ids give a null text, none an empty one."""
    with open(model_file, "rb") as f:
        model = f.read()
    schema = encoded.drop("text").withColumn("text", F.lit(None).cast("string")).schema
    return encoded.mapInArrow(lambda it: _decode(it, model), schema)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The `documents` table in pieces."""
    return encode(read_table(spark, root, "documents").select("doc_id", "text"), model_path()).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids")
