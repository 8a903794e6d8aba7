"""Finding passages of test items in documents, by winnowed fingerprints.

A *window* is 13 consecutive words of an item (words are runs of letters, digits and characters
outside ASCII, with A-Z read as a-z); an item of fewer words is one window as a whole. Each
window is known by its *fingerprint*, the smallest hash of the 6-word grams inside it. Equal
windows have equal fingerprints, so looking up the fingerprints of a document among those of the
items finds every shared window. Neighbouring windows mostly share their fingerprint, so few
lookups are needed; each hit is then extended to the windows around it, which are compared whole.

Documents are never shuffled: the items go to the executors in blocks of bounded size. A set of
items larger than one block takes one pass over the documents per block.

Defined results: a null or empty text has no words; an item without words has no windows; items
with equal texts all count; rows are handled one by one, so repeated ids and extra columns don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from podium.llm.bytetext import ALPHANUMERIC, Sums, Texts, slices, texts_of
from podium.workspace import saved

WINDOW_WORDS = 13
GRAM_WORDS = 6
#: Text of the items sent to the executors at a time.
BLOCK_BYTES = 16 << 20

#: Word ranges found (from word ``first`` up to ``last``, from 0) and the items they come from.
PASSAGES = StructType(
    [
        StructField("n_words", LongType()),
        StructField("first", ArrayType(LongType())),
        StructField("last", ArrayType(LongType())),
        StructField("items", ArrayType(StringType())),
    ]
)


@dataclass
class Windows:
    """Windows of ``length`` words of many texts: their hashes and fingerprints, sorted by hash, with the items of each."""

    length: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    first_item: np.ndarray
    items: np.ndarray


def _gram(length: int) -> int:
    return min(GRAM_WORDS, length)


def _fingerprints(words: Sums, length: int) -> np.ndarray:
    """The smallest gram hash in each window of ``length`` words, by the window's first word."""
    smallest, covered, grams = words.runs(_gram(length)), 1, length - _gram(length) + 1
    while covered < grams:
        step = min(covered, grams - covered)
        smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        covered += step
    return smallest


def _words(texts: Texts) -> tuple[Sums, np.ndarray]:
    """Running sums over the word hashes of the texts, and the index of each text's first word."""
    starts, ends, first = texts.spans(ALPHANUMERIC[texts.data])
    return Sums(texts.sums(lower=True).hashes(starts, ends)), first


def item_windows(texts: pa.Array) -> list[Windows]:
    """The windows of the given item texts, by length."""
    words, first = _words(texts_of(texts))
    counts = np.diff(first)
    lengths = np.minimum(counts, WINDOW_WORDS)
    out = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        windows = counts[own] - length + 1
        item = np.repeat(own, windows)
        at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows) + first[item]
        hashes = words.runs(length)[at]
        pairs = np.unique(np.rec.fromarrays([hashes, item]))
        distinct, start = np.unique(pairs.f0, return_index=True)
        out.append(Windows(length, np.unique(_fingerprints(words, length)[at]), distinct, np.append(start, len(pairs)), pairs.f1))
    return out


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where in the sorted ``known`` each value is, or -1."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _shared(words: Sums, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The words at which texts share one of the windows, and which window it is."""
    found = _fingerprints(words, windows.length)
    if not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    hit = np.flatnonzero(_among(found[runs], windows.fingerprints) >= 0)
    ends = np.append(runs, len(found))
    size = ends[hit + 1] - ends[hit]
    at = np.repeat(runs[hit] - np.cumsum(size) + size, size) + np.arange(size.sum())
    text_end = first[np.searchsorted(first, at, "right")] if len(at) else at
    at = at[at + windows.length <= text_end]
    which = _among(words.runs(windows.length)[at], windows.hashes)
    return at[which >= 0], which[which >= 0]


def find_passages(texts: Texts, block: list[Windows], ids: list[str]) -> list[dict]:
    """The passages of each text, as rows of ``PASSAGES``."""
    words, first = _words(texts)
    edges = np.zeros(first[-1] + 1, np.int64)
    items: dict[int, set[str]] = {}
    for windows in block:
        at, which = _shared(words, first, windows)
        np.add.at(edges, at, 1)
        np.subtract.at(edges, at + windows.length, 1)
        text = np.searchsorted(first, at, "right") - 1
        for t, w in np.unique(np.stack([text, which], 1), axis=0).tolist():
            items.setdefault(t, set()).update(ids[i] for i in windows.items[windows.first_item[w] : windows.first_item[w + 1]])
    covered = np.append(np.cumsum(edges)[:-1] > 0, False)
    out = []
    for t in range(len(texts)):
        row = {"n_words": int(first[t + 1] - first[t]), "first": [], "last": [], "items": sorted(items.get(t, ()))}
        if t in items:
            change = np.diff(covered[first[t] : first[t + 1]].astype(np.int8), prepend=0, append=0)
            row |= {"first": np.flatnonzero(change == 1).tolist(), "last": np.flatnonzero(change == -1).tolist()}
        out.append(row)
    return out


def _joined(old: dict | None, new: dict) -> dict:
    """Passages found in two blocks of items, as one row."""
    if not old or not old["items"]:
        return new
    first, last = [], []
    for a, b in sorted([*zip(old["first"], old["last"]), *zip(new["first"], new["last"])]):
        if first and a <= last[-1]:
            last[-1] = max(last[-1], b)
        else:
            first.append(a)
            last.append(b)
    return new | {"first": first, "last": last, "items": sorted({*old["items"], *new["items"]})}


def _passages(block: Broadcast, text: Column, found: Column) -> Column:
    """The passages of one block of items in ``text``, added to those already ``found``."""

    def scan(text: pa.Array, found: pa.Array) -> pa.Array:
        ids, windows = block.value
        rows = [row for _, part in slices(texts_of(text)) for row in find_passages(part, windows, ids)]
        if found.null_count < len(found):
            rows = [_joined(*pair) for pair in zip(found.to_pylist(), rows)]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("first", pa.list_(pa.int64())), ("last", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(scan, PASSAGES).asNondeterministic()(text, found)


def with_passages(
    docs: DataFrame, items: DataFrame, column: str, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the new column ``column`` of type ``PASSAGES``: what each text shares with the items."""
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    docs = docs.withColumn(column, F.lit(None).cast(PASSAGES))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        ids = ["" if x is None else x for x in own["id"].to_pylist()]
        windows = item_windows(own["text"].combine_chunks())
        docs = docs.withColumn(column, _passages(spark.sparkContext.broadcast((ids, windows)), F.col(text_col), F.col(column)))
        if block < blocks - 1:
            docs = saved(docs, "passages")
    return docs


def hit_words(passages: Column) -> Column:
    """How many words of a text lie in the passages found in it."""
    lengths = F.zip_with(passages["first"], passages["last"], lambda a, b: b - a)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda total, n: total + n)


def is_contaminated(passages: Column) -> Column:
    """True for a text of which at least a twentieth of the words lie in passages of test items."""
    return (hit_words(passages) > 0) & (20 * hit_words(passages) >= passages["n_words"])
