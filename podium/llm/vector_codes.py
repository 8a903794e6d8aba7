"""Compressing vectors to one byte per part, exactly and without floating point.

Components become whole numbers, and each vector is cut into parts of equal width. For every part position
a codebook holds typical parts; a vector's code names the nearest entry for each of its parts.

Parts and entries are padded with zeros to a power of two and go through a Walsh-Hadamard transform, which
scales squared distances by its width and gathers most of a difference in the first few terms. The
squared differences are added up in order of sequency, and an entry is out as soon as its sum so far is
over the whole distance of a first guess. What remains at the end is exactly the nearest entry.

Codebooks start from the vectors with the smallest ids. Each round assigns all parts and takes the mean of
each entry's parts, from sums that every task makes of its own rows.

Defined results: a vector is left out if it is null, holds a null or a number that isn't finite or over
``limit``, or hasn't the most usual length. Ties go to the entry that comes first. Vectors that can't be cut
evenly get zeros at their end. With fewer vectors than entries, each of them is an entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.tables import joined_to_groups
from podium.workspace import saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps per unit that components are rounded down to.
SCALE = 256
#: Vectors compared at once; they make an array of this number times the number of entries.
BLOCK_ROWS = 4096


def _padded_width(width: int) -> int:
    return 1 << (width - 1).bit_length()


def limit(dimensions: int, parts: int = PARTS) -> float:
    """The greatest component for which all sums fit into 64 bits."""
    width = -(-dimensions // parts)
    return math.isqrt((1 << 60) // max(dimensions, width * _padded_width(width))) / SCALE


def transformed(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of whole numbers along the last axis, in order of sequency."""
    width = _padded_width(parts.shape[-1])
    out = np.zeros((*parts.shape[:-1], width), np.int64)
    out[..., : parts.shape[-1]] = parts
    signs = np.ones((1, 1), np.int64)
    while len(signs) < width:
        pairs = out.reshape(*parts.shape[:-1], -1, 2, len(signs))
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(out.shape)
        signs = np.kron([[1, 1], [1, -1]], signs)
    return out[..., np.argsort((np.diff(signs) != 0).sum(axis=1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of a codebook for each part, and its squared distance; both sides are transformed."""
    width = parts.shape[1]
    first = (parts[:, :1] - entries[None, :, 0]) ** 2
    guess = ((parts - entries[first.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= guess[:, None])
    total = first[row, entry]
    for k in range(1, width):
        total += (parts[row, k] - entries[entry, k]) ** 2
        left = total <= guess[row]
        row, entry, total = row[left], entry[left], total[left]
    starts = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(total, starts) if len(parts) else total
    best = np.flatnonzero(total == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(parts)))]  # the first of equals
    return entry[best], total[best] // width


def _assigned(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each part, and the squared distances summed over the parts. ``vectors`` is by row, part and place."""
    codes, errors = np.zeros(vectors.shape[:2], np.int64), np.zeros(len(vectors), np.int64)
    books = transformed(codebooks)
    for start in range(0, len(vectors), BLOCK_ROWS):
        block = slice(start, start + BLOCK_ROWS)
        parts = transformed(vectors[block])
        for k, book in enumerate(books):
            codes[block, k], distance = nearest(parts[:, k], book)
            errors[block] += distance
    return codes, errors


def _whole(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, by row, part and place."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    width = -(-values.shape[1] // parts)
    out = np.zeros((len(vectors), parts * width), np.int64)
    out[:, : values.shape[1]] = np.floor(values * SCALE)
    return out.reshape(len(vectors), parts, width)


def usable(rows: DataFrame, vector_col: str = "embedding", parts: int = PARTS) -> DataFrame:
    """The rows whose vector can be coded."""
    vector = F.col(vector_col)
    bad = lambda most: F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > most))
    sizes = rows.where(vector.isNotNull() & ~bad(limit(1, 1))).groupBy(F.size(vector).alias("size")).count().where("size > 0")
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return rows.limit(0)
    return rows.where(vector.isNotNull() & (F.size(vector) == usual["size"]) & ~bad(limit(usual["size"], parts)))


def codebooks(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """The entries learnt from usable rows, by part, entry and place."""
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = _whole(first, parts).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, 1), np.int64)
    for _ in range(rounds if len(first) else 0):
        books = _means(vectors.select("vector"), books)
    return books


def _means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            if len(batch):
                whole = _whole(batch[0], parts)
                place = _assigned(whole, books)[0] + np.arange(parts) * entries
                number += np.bincount(place.ravel(), minlength=len(number))
                np.add.at(sums, place.ravel(), whole.reshape(-1, width))
        used = np.flatnonzero(number)
        yield pa.record_batch([pa.array(used), pa.array(number[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["place", "n", "sums"])

    found = vectors.mapInArrow(add_up, "place bigint, n bigint, sums array<bigint>")
    wide = T.DecimalType(38, 0)
    totals = found.groupBy("place").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i].cast(wide)).alias(f"s{i}") for i in range(width)))
    out = books.reshape(-1, width).copy()
    for row in totals.collect():  # one row per entry
        out[row.place] = [int(row[f"s{i}"]) // row.n for i in range(width)]
    return out.reshape(books.shape)


def coded(rows: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per usable row: ``id``, ``label``, its ``code``, the squared ``error`` of that, and the errors of its label together."""
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.zeros((0, 1), np.int64), np.zeros(0, np.int64)
            if len(batch):
                codes, errors = _assigned(_whole(batch["vector"], len(shared.value)), shared.value)
            text = pa.array([x.tobytes().hex() for x in codes.astype(np.uint8)], pa.string())
            yield pa.record_batch([batch["id"], batch["label"], text, pa.array(errors)], ["id", "label", "code", "error"])

    if books.shape[1] > 256:
        raise ValueError("a part's code has room for 256 entries")
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kinds = T.StructType([rows.schema["id"], rows.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    found = saved(rows.mapInArrow(encode, kinds), "vector-codes")
    labels = found.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("members"))
    return joined_to_groups(found, labels, "label", "members").drop("members")
