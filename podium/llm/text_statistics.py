"""Counts that describe a text: its words, symbols, and repeated lines and word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.llm.bytetext import CODE_POINT, NOT_SPACE, Sums, Texts, mixed, slices, texts_of

SYMBOLS = b"#*$%&|<>"
#: Words in a sequence that counts as repeated.
SEQUENCE_WORDS = 3
NAMES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def counts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts by name, one number per text."""
    solid = NOT_SPACE[texts.data]
    start, end, first = texts.spans(solid)
    sums = texts.sums()
    symbol = np.isin(np.arange(256), list(SYMBOLS))

    of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    runs = Sums(sums.hashes(start, end)).runs(SEQUENCE_WORDS)
    inside = of_word[: len(runs)] == of_word[SEQUENCE_WORDS - 1 :]
    place = np.flatnonzero(inside)
    place = place[_repeats(runs[place] ^ mixed(of_word[place].astype(np.uint64) + np.uint64(1)))]
    repeated = np.zeros(len(start), bool)
    for i in range(SEQUENCE_WORDS):
        repeated[place + i] = True

    low, high, first_line = texts.lines()
    words = np.append(0, np.cumsum(solid))
    of_line = np.repeat(np.arange(len(texts)), np.diff(first_line))
    filled = words[high] > words[low]
    lines = sums.hashes(low[filled], high[filled]) ^ mixed(of_line[filled].astype(np.uint64) + np.uint64(1))
    _, kept = np.unique(lines, return_index=True)
    size = lambda x: np.bincount(x, minlength=len(texts))
    return {
        "n_words": np.diff(first),
        "word_chars": texts.count(solid & CODE_POINT[texts.data]),
        "n_symbols": texts.count(symbol[texts.data]),
        "n_lines": size(of_line[filled]),
        "n_dup_lines": size(of_line[filled]) - size(of_line[filled][kept]),
        "n_repeat_words": size(of_word[repeated]),
    }


def _column(column: pa.Array) -> pa.Array:
    parts = [counts(part) for _, part in slices(texts_of(column))]
    whole = [pa.array(np.concatenate([p[n] for p in parts]) if parts else [], pa.int64()) for n in NAMES]
    return pa.StructArray.from_arrays(whole, NAMES)


def text_counts(text: Column) -> Column:
    """A struct of the counts of each text; a null text has none of anything."""
    return F.arrow_udf(_column, ", ".join(f"{n} bigint" for n in NAMES)).asNondeterministic()(text)
