"""Tokenising ad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adscope import presets


def tokens(text: str | Column, pattern: str = presets.TOKEN_PATTERN) -> Column:
    """Lower-cased word tokens of a text, as an array in text order.

    Dotted host names (``www.x.example``), words with apostrophes and numbers
    stay single tokens.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(pattern), F.lit(0))


def bigrams(toks: str | Column) -> Column:
    """Adjacent token pairs joined by one space, never across texts."""
    def pairs(words: Column) -> Column:
        n = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda x, y: F.concat_ws(" ", x, y))

    # As the only element of an array the tokens are computed once, though the pairs read them several times.
    return F.transform(F.array(F.col(toks) if isinstance(toks, str) else toks), pairs)[0]


def ngrams(toks: str | Column, n: int = 2) -> Column:
    """Runs of ``n`` adjacent tokens joined by one space, never across texts."""
    if n < 1:
        raise ValueError("n must be at least 1")
    a = F.col(toks) if isinstance(toks, str) else toks
    if n == 1:
        return a
    k = F.greatest(F.size(a) - (n - 1), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(k, F.lit(1)))
    joined = F.transform(starts, lambda i: F.array_join(F.slice(a, i, n), " "))
    return F.when(k > 0, joined).otherwise(F.array().cast("array<string>"))
