"""Removing lines that repeat across documents, leaving each in the first document that holds it.

A line is known by its *key*: the line without white space at either end, with A-Z read as a-z.
Two Bloom filters over all documents mark the keys seen once and those seen again. Only lines
that the second filter marks are shuffled, as a digest and the ids of the documents of a batch
that hold it, to confirm the repeat exactly and to choose the document that keeps the line.

The filters have four bits or more for each line of the corpus, up to a size that every executor can hold
(``MAX_FILTER_BITS``). Filters that are fuller than that let more lines through to be confirmed,
at worst a digest of every line, but never change the result.

Defined results: a null text stays null; a document without an id keeps its lines and doesn't
count as a holder; rows with the same id are one document. Keys of fewer than ``min_chars`` code
points are never removed. A line that repeats inside one document only stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from podium.llm.bytetext import CODE_POINT, NOT_SPACE, Texts, slices, texts_of
from podium.llm.tables import unused_name
from podium.workspace import saved

MIN_CHARS = 10
#: The filters are put together in parts of so many bits, as a power of two.
PART_BITS = 20
#: The largest filter, as a power of two: 2**30 bits are 128 MiB in every Python worker.
MAX_FILTER_BITS = 30
#: Bits for each line. Of the lines that don't repeat, about one in 200 is then suspected.
LINE_BITS = 4

DEDUPLICATED = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])


def _keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, end and hash of each line whose key is long enough."""
    start, end, first = texts.lines()
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    solid = np.append(np.flatnonzero(NOT_SPACE[texts.data]), len(texts.data))
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    filled = high > low
    text, start, end = text[filled], solid[low[filled]], solid[high[filled] - 1] + 1
    points = np.append(0, np.cumsum(CODE_POINT[texts.data]))
    long = points[end] - points[start] >= min_chars
    text, start, end = text[long], start[long], end[long]
    return text, start, end, texts.sums(lower=True).hashes(start, end)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two places of each hash in a filter."""
    mask = np.uint64((1 << bits) - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(64 - bits)) & mask]).astype(np.int64)


def _seen(batches: Iterator[pa.RecordBatch], min_chars: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The filters of each batch, as the places that are set: by part, those seen at all and those seen in two documents."""
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, part in slices(texts_of(batch.column(0))):
            text, _, _, hashes = _keys(part, min_chars)
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])) if len(text) else np.zeros(0, bool)
            found.append(hashes[new])
        hashes, count = np.unique(np.concatenate(found), return_counts=True)
        once, twice = np.unique(_positions(hashes, bits)), np.unique(_positions(hashes[count > 1], bits))
        parts = np.unique(once >> PART_BITS)
        cut = lambda x: [x[slice(*np.searchsorted(x, [p << PART_BITS, (p + 1) << PART_BITS]))].astype(np.uint32).tobytes() for p in parts.tolist()]
        yield pa.record_batch([pa.array(parts, pa.int64()), pa.array(cut(once), pa.binary()), pa.array(cut(twice), pa.binary())], ["part", "once", "twice"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of keys seen again, from the filters of all batches."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
            seen, again = filters.setdefault(part, (np.zeros(1 << PART_BITS, bool), np.zeros(1 << PART_BITS, bool)))
            at = np.frombuffer(once, np.uint32) & ((1 << PART_BITS) - 1)
            again[at[seen[at]]] = True
            seen[at] = True
            again[np.frombuffer(twice, np.uint32) & ((1 << PART_BITS) - 1)] = True
    yield pa.record_batch([pa.array(list(filters), pa.int64()), pa.array([np.packbits(x[1], bitorder="little").tobytes() for x in filters.values()], pa.binary())], ["part", "again"])


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key.lower(), digest_size=16).digest()


def _suspects(batches: Iterator[pa.RecordBatch], again: np.ndarray, min_chars: int, bits: int) -> Iterator[pa.RecordBatch]:
    """For each suspected line of a batch, its digest and the ids of the batch's documents that hold it."""
    for batch in batches:
        ids, holders = batch.column(0).to_pylist(), {}
        for row, part in slices(texts_of(batch.column(1))):
            text, start, end, hashes = _keys(part, min_chars)
            places = _positions(hashes, bits)
            marked = ((again[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0)
            data = part.data.tobytes()
            for t, a, b in zip(text[marked].tolist(), start[marked].tolist(), end[marked].tolist()):
                holders.setdefault(_digest(data[a:b]), set()).add(ids[row + t])
        own = batch.schema.field(0).type
        groups = [sorted(x) for x in holders.values()]
        yield pa.record_batch([pa.array(list(holders), pa.binary()), pa.array([g[0] for g in groups], own), pa.array([g[-1] for g in groups], own), pa.array(groups, pa.list_(own))], ["key", "first", "last", "ids"])


def filter_size(lines: int) -> int:
    """The bits of a filter for so many lines, as a power of two."""
    return min(MAX_FILTER_BITS, max(PART_BITS, (LINE_BITS * lines - 1).bit_length()))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, filter_bits: int | None = None) -> DataFrame:
    """Per document that loses lines, its ``id`` and the digests of their keys as ``keys``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    if filter_bits is None:
        filter_bits = filter_size(docs.agg(F.sum(F.regexp_count("text", F.lit("\n")) + 1)).first()[0] or 0)
    parts = docs.select("text").mapInArrow(lambda it: _seen(it, min_chars, filter_bits), "part bigint, once binary, twice binary")
    size = 1 << (PART_BITS - 3)
    again = np.zeros(max(size, 1 << filter_bits >> 3), np.uint8)
    for part, bits in parts.repartition("part").mapInArrow(_merged, "part bigint, again binary").toLocalIterator():
        again[part * size : (part + 1) * size] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(again)
    own = docs.schema["id"].dataType
    kind = StructType([StructField("key", BinaryType()), StructField("first", own), StructField("last", own), StructField("ids", ArrayType(own))])
    suspects = saved(docs.mapInArrow(lambda it: _suspects(it, shared.value, min_chars, filter_bits), kind), "suspected-lines")
    repeats = suspects.groupBy("key").agg(F.min("first").alias("keeper"), F.max("last").alias("other")).where("keeper < other")
    losers = suspects.join(repeats, "key").select("key", "keeper", F.explode("ids").alias("id")).where("id > keeper")
    return losers.groupBy("id").agg(F.collect_set("key").alias("keys"))


def _without(text: pa.Array, keys: pa.Array) -> pa.Array:
    """Texts without the lines of the given keys; null where nothing is dropped."""
    out = []
    for value, drop in zip(text.cast(pa.binary()).to_pylist(), keys.to_pylist()):
        lines = (value or b"").split(b"\n")
        row = {"text": None, "n_lines": len(lines), "n_dropped": 0}
        if drop:
            drop = set(drop)
            kept = [x for x in lines if not (key := x.strip()) or _digest(key) not in drop]
            row |= {"text": b"\n".join(kept), "n_dropped": len(lines) - len(kept)}
        out.append(row)
    return pa.array(out, pa.struct([("text", pa.binary()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])).cast(pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def with_deduplicated_lines(
    docs: DataFrame, column: str, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, filter_bits: int | None = None
) -> DataFrame:
    """``docs`` with the new column ``column`` of type ``DEDUPLICATED``: each text without its repeated lines."""
    names = [unused_name(docs, x) for x in ("line_holder", "line_keys")]
    drops = repeated_lines(docs, id_col, text_col, min_chars, filter_bits).toDF(*names)
    joined = docs.join(drops, F.col(id_col) == F.col(names[0]), "left")
    without = F.arrow_udf(_without, DEDUPLICATED).asNondeterministic()
    joined = joined.withColumn(column, without(F.col(text_col), F.col(names[1]))).drop(*names)
    return joined.withColumn(column, F.col(column).withField("text", F.coalesce(F.col(column)["text"], F.col(text_col))))
