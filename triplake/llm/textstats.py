"""Counts that describe a text, computed for many texts at once with numpy.

Words are runs of bytes other than space and the control characters 9 to 13. All counts
cover the whole text; a null or empty text has zeros.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.batches import with_computed

COUNTS = [
    "n_words",  # words
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word, equal to an earlier line
    "n_repeat_words",  # words in windows of eight words that the text has twice or more
    "n_lines",  # lines with a word
    "n_distinct_words",
    "n_doubled_words",  # words equal to the word before
    "n_capitals",  # letters A to Z
    "n_digits",
    "n_marks",  # other ASCII punctuation
]
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

#: Shares that rules and classifiers use, as (numerator, denominator) of the counts.
SHARES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "doubled_share": ("n_doubled_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "word_count": ("n_words", None),
}

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_CLASSES = {
    "word_chars": ~_SPACE & ((_BYTE & 0xC0) != 0x80),
    "n_symbols": np.isin(_BYTE, list(SYMBOLS)),
    "n_capitals": (_BYTE >= 65) & (_BYTE <= 90),
    "n_digits": (_BYTE >= 48) & (_BYTE <= 57),
    "n_marks": np.isin(_BYTE, list(b"!\"'()+,-./:;=?@[\\]^_`{}~")),
}


def count(texts: list[str | None]) -> dict[str, np.ndarray]:
    """``COUNTS`` of each text."""
    docs = len(texts)
    encoded = [(t or "").encode() for t in texts]
    out = {name: np.zeros(docs, dtype=np.int64) for name in COUNTS}
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    if not data.size:
        return out
    sizes = np.array([len(t) for t in encoded])
    filled = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[filled]
    for name, members in _CLASSES.items():
        out[name][filled] = np.add.reduceat(members.astype(np.uint8)[data], starts, dtype=np.int64)

    split = [t.split() for t in encoded]
    out["n_words"] = np.array([len(w) for w in split], dtype=np.int64)
    doc = np.repeat(np.arange(docs), out["n_words"])
    if doc.size:
        word = pd.factorize(np.array([w for words in split for w in words], dtype=object))[0]
        out["n_distinct_words"] = np.bincount(np.unique(doc * (word.max() + 1) + word) // (word.max() + 1), minlength=docs)
        doubled = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
        out["n_doubled_words"] = np.bincount(doc[1:][doubled], minlength=docs)
        out["n_repeat_words"] = np.bincount(doc[_in_repeated_window(doc, word)], minlength=docs)

    for i, text in enumerate(encoded):
        lines = [line for line in text.split(b"\n") if line.strip()]
        out["n_lines"][i] = len(lines)
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
    return out


def _in_repeated_window(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``WINDOW`` words that their text has more than once.

    Windows get integer names by doubling: two equal neighbours of n words make equal
    windows of 2n words, so no window is ever hashed into a collision.
    """
    name, span = doc * (word.max() + 1) + word, 1
    while span < WINDOW:
        if len(name) <= span:
            return np.zeros(len(doc), dtype=bool)
        name = pd.factorize(name)[0].astype(np.int64)
        name = name[:-span] * (name.max() + 1) + name[span:]
        span *= 2
    name = pd.factorize(name)[0]
    # Names hold the text of every word in the window, so only whole windows of one text repeat.
    repeated = (np.bincount(name)[name] > 1) & (doc[: len(name)] == doc[WINDOW - 1 :])
    edges = np.zeros(len(doc) + 1, dtype=np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return np.cumsum(edges[:-1]) > 0


def with_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with a long column for each of ``COUNTS``; columns of those names are replaced."""

    def compute(slices):
        for piece in slices:
            found = count(piece.column(text).to_pylist())
            yield [pa.array(found[name], pa.int64()) for name in COUNTS]

    return with_computed(df, text, {name: "long" for name in COUNTS}, compute)


def share(name: str) -> Column:
    """One of ``SHARES`` as a column over the counts; 0 where the denominator is 0."""
    top, bottom = SHARES[name]
    if bottom is None:
        return F.col(top).cast("double")
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(F.lit(0.0))
