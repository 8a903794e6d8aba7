"""Near-duplicate documents by SimHash fingerprints, compared through Golay-code keys.

A fingerprint has 64 bits: bit i is 1 if it is set in over half of the hashes of the document's
shingles of 3 words (words end at white space, A-Z reads as a-z). Documents whose fingerprints
differ in at most 3 bits are linked, and linked documents form groups.

Finding the links: each distinct fingerprint is cut into 3 segments. Of at most 3 different bits,
either one segment has none and another one at most one, or each segment has exactly one. So two
linked fingerprints always agree on a whole segment and a Golay key of another one, or on a Golay
key of the first segment and one half of each of the others. The join on these keys, of about 33
bits, gives the candidates, and the number of different bits decides. Documents with the same fingerprint are one row in all of this.

Defined results: a text without words (null, empty, white space) has fingerprint zero and is
linked like any other; a text of fewer than 3 words has one shingle. Rows without an id get the
group of their fingerprint and never name one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import golay
from podium.llm.tables import unused_name
from podium.operators.components import components
from podium.workspace import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Start and width of the segments of a fingerprint.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
#: Which of the eight bits are set in each value of a byte.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMN = np.arange(8) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text in UTF-8, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64)
    values = np.bincount((hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _COLUMN).ravel(), minlength=2048)
    ones = np.einsum("cv,vb->cb", values.reshape(8, 256), _BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(shingle_words: int):
    def column(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(column, "bigint").asNondeterministic()


def _halves(words: np.ndarray, width: int) -> list[np.ndarray]:
    return [words >> width // 2, words & ((1 << width // 2) - 1)]


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints: rows and values of those to be found by, and of those to search with.

    Of two fingerprints within 3 bits, each one's keys to search with hold one that the other is found by.
    """
    whole = [(prints >> np.uint64(s)).astype(np.int64) & ((1 << width) - 1) for s, width in SEGMENTS]
    fuzzy = [golay.keys(x) for x in whole]
    rows = np.arange(len(prints))
    found, search = [], []
    pairs = [(i, j) for i in range(3) for j in range(3) if i != j]
    for tag, (i, j) in enumerate(pairs):
        head = (tag << 40) | (whole[i] << 12)
        near, count = fuzzy[j]
        found.append((rows, head | near[:, 0]))
        search += [(rows[count > k], (head | near[:, k])[count > k]) for k in range(6)]
    near, count = fuzzy[0]
    for tag, (x, y) in enumerate((x, y) for x in _halves(whole[1], SEGMENTS[1][1]) for y in _halves(whole[2], SEGMENTS[2][1])):
        head = (tag + len(pairs) << 40) | (x << 24) | (y << 12)
        found.append((rows, head | near[:, 0]))
        search += [(rows[count > k], (head | near[:, k])[count > k]) for k in range(6)]
    return *(np.concatenate(x) for x in zip(*found)), *(np.concatenate(x) for x in zip(*search))


def _keyed(searching: bool):
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            prints = batch.column(0).to_numpy()
            for start in range(0, len(prints), 10_000):
                own = prints[start : start + 10_000]
                rows, keys = fuzzy_keys(own.view(np.uint64))[2 * searching :][:2]
                yield pa.record_batch([pa.array(keys), pa.array(own[rows])], ["key", "print"])

    return batches


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The pairs ``a`` and ``b`` of different fingerprints (column ``print``, no repeats) within ``max_bits``, 3 at most."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in 3 bits or fewer")
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.select("print").repartition(spread, "print")  # each row becomes dozens, which few tasks would hold up
    found = prints.mapInArrow(_keyed(False), "key bigint, print bigint").withColumnRenamed("print", "a")
    search = prints.mapInArrow(_keyed(True), "key bigint, print bigint").withColumnRenamed("print", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    search = search.hint("merge")  # Spark takes its size for that of the fingerprints, and would send dozens of keys for each to every executor
    return found.join(search, (found["key"] == search["key"]) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per row of ``docs``: its ``id``, its ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id of its group."""
    text = F.col(text_col).cast("binary")
    own = saved(docs.select(F.col(id_col).alias("id"), _fingerprints(shingle_words)(text).alias("print")), "fingerprints")
    prints = saved(own.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(similar_fingerprints(prints, max_bits)).withColumnRenamed("node", "print")
    grouped = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = saved(grouped.select("print", "root", "first"), "fingerprint-groups")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "root").select("print", "component_id")
    return own.join(named, "print").select("id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id. Rows without an id stay."""
    groups = near_duplicates(docs, id_col, text_col)
    name = unused_name(docs, "copy_id")
    copies = groups.where("id != component_id").select(F.col("id").alias(name)).distinct()
    return docs.join(copies, F.col(id_col) == F.col(name), "left_anti")
