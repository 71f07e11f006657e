"""64-bit hashes of word windows, for a whole Arrow column of texts at once.

Words are runs of characters other than ASCII white space. A window's hash
depends on its words alone, never on the spacing between them, the row or the
batch, so equal windows meet under equal hashes anywhere in a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
SPACE = np.zeros(256, bool)  #: bytes between words: ASCII white space
SPACE[[9, 10, 11, 12, 13, 32]] = True
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])  #: white space and ASCII punctuation
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_STEP))
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[65:91] = _BYTE_VALUES[97:123]


def _power(step: int, count: int) -> np.ndarray:
    if len(_powers.get(step, ())) < count:
        table = np.full(max(count, 1 << 16), step, np.uint64)
        table[0] = 1
        _powers[step] = np.cumprod(table, dtype=np.uint64)
    return _powers[step][:count]


def _span_sums(values: np.ndarray, step: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span, independent of where the span lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(step, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _power(pow(step, -1, 1 << 64), len(values) + 1)[starts]


class Words(NamedTuple):
    """Words of all rows, in row order and then by position."""

    data: np.ndarray  #: the bytes of all texts
    starts: np.ndarray  #: where each word starts in them
    ends: np.ndarray
    rows: np.ndarray  #: row i owns the words rows[i] to rows[i + 1]
    hashes: np.ndarray


def hashed_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """Hash every word of every text; see `word_windows`."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    at = at - at[0] if len(at) else np.zeros(1, np.int64)
    letter = ~breaks[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    edges = at[:-1][np.diff(at) > 0]
    first[edges] = letter[edges]
    edges = at[1:][np.diff(at) > 0] - 1
    last[edges] = letter[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mix(_span_sums((_LOWERED if lower else _BYTE_VALUES)[data], _BYTE_STEP, starts, ends))
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


class Windows(NamedTuple):
    """Windows of all rows, in row order and then by position."""

    words: np.ndarray  #: number of words of each row
    bounds: np.ndarray  #: row i owns the windows bounds[i] to bounds[i + 1]
    hashes: np.ndarray


def word_windows(texts: pa.Array, width: int, lower: bool = False, short: bool = False, breaks: np.ndarray = SPACE) -> Windows:
    """Hash every window of `width` consecutive words of every text.

    A null text has no words. With `lower`, A-Z count as a-z. With `short`, a
    text of fewer words than `width`, but not none, is one window. `breaks` tells
    for each byte whether it separates words.
    """
    found = hashed_words(texts, lower, breaks)
    words = np.diff(found.rows)
    count = np.where(words >= width, words - width + 1, (words > 0) & short)
    bounds = np.concatenate([[0], np.cumsum(count)])
    begin = np.repeat(found.rows[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
    end = begin + np.repeat(np.minimum(words, width), count)
    return Windows(words, bounds, mix(_span_sums(found.hashes, _WORD_STEP, begin, end)))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about `limit` bytes of text each (one row may hold more)."""
    total = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end
