"""Removing long byte strings that occur more than once in a corpus, by suffix arrays.

A *window* is a string of ``length`` bytes inside one document. Each byte in a window that also
starts anywhere else, in the same document or another, is removed.

1. Windows are grouped by their *anchor*, the smallest hash of the 32-byte grams inside them.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a document
   is a few *runs* of windows around the same gram, all different. Runs with an anchor that occurs once are unique; runs whose whole
   text occurs again are repeated, however many copies there are.
2. What is left are runs that share an anchor but not their whole text. Those of one anchor go to
   the same shard. A suffix array of the shard brings equal windows together, and the common
   prefix of neighbours tells which are repeated.
3. An anchor with too much text for one shard is spread over several. Each of them then lists its
   distinct windows as sorted hashes, and binary search in the lists of the others finds the
   windows that shards share.

Defined results: a null text is empty; a text shorter than ``length`` stays whole; rows that are
equal in id and text are copies of each other. The rest of a text can begin or end inside a
character, so it is binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from podium.llm.bytetext import Sums, slices, texts_of
from podium.llm.suffix_array import common_prefixes, suffix_array
from podium.llm.tables import unused_name
from podium.workspace import saved

LENGTH = 400
ANCHOR_BYTES = 32
#: Text of a shard. Small ones fit the processor cache, where sorting is fastest.
SHARD_BYTES = 1 << 18

_RUN = "id {id}, version bigint, start bigint, windows bigint, anchor bigint, content bigint"
_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
REMAINDER = StructType([StructField("kept", BinaryType()), StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])


def _anchors(sums: Sums, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram hash in each window, by its start, and whether that gram is the window's first."""
    gram = min(ANCHOR_BYTES, length)
    hashes, covered, grams = sums.runs(gram), 1, length - gram + 1
    smallest = hashes
    while covered < grams:
        step = min(covered, grams - covered)
        smallest = np.minimum(smallest[: max(0, len(smallest) - step)], smallest[step:])
        covered += step
    return smallest, smallest == hashes[: len(smallest)]


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The runs of windows with one anchor in each text."""
    for batch in batches:
        for row, texts in slices(texts_of(batch.column(2))):
            sums = texts.sums()
            anchor, leaves = _anchors(sums, length)
            place = np.arange(len(anchor))
            text = np.searchsorted(texts.offsets, place, "right") - 1
            whole = place + length <= texts.offsets[text + 1]
            place, text, anchor, leaves = place[whole], text[whole], anchor[whole], leaves[whole]
            first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | leaves[:-1])) if len(place) else place
            size = np.diff(np.append(first, len(place)))
            start, text = place[first], text[first]
            content = sums.hashes(start, start + size + length - 1).view(np.int64)
            ids = pa.array(row + text)
            yield pa.record_batch(
                [batch.column(0).take(ids), batch.column(1).take(ids), pa.array(start - texts.offsets[text]), pa.array(size), pa.array(anchor[first].view(np.int64)), pa.array(content)],
                ["id", "version", "start", "windows", "anchor", "content"],
            )


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each run that goes to a shard."""
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for i in range(batch.num_rows):
            text, runs = texts[i].as_py(), batch.column(3)[i].as_py()
            for start in range(0, len(runs), 1000):
                part = runs[start : start + 1000]
                column = lambda name: pa.array([r[name] for r in part], pa.int64())
                same = pa.array([i] * len(part))
                yield pa.record_batch(
                    [batch.column(0).take(same), batch.column(1).take(same), column("start"), column("windows"), column("anchor"), column("shard"), column("shards"), pa.array([text[r["start"] : r["start"] + r["windows"] + length - 1] for r in part], pa.binary())],
                    ["id", "version", "start", "windows", "anchor", "shard", "shards", "bytes"],
                )


def _repeated(rows: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """The windows of a shard that occur in it again, as spans, and the lists of distinct windows of anchors with several shards."""
    column = {n: rows[n].to_numpy() for n in ("start", "windows", "anchor", "shard", "shards")}
    parts = rows["bytes"].to_pylist()
    data = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8)  # a byte that UTF-8 never has
    offset = np.cumsum([0] + [len(x) + 1 for x in parts[:-1]])
    order = suffix_array(data)
    before, common = common_prefixes(data, order)
    long = common >= length
    again = long.copy()
    again[before[long]] = True

    run = np.repeat(np.arange(len(parts)), column["windows"])
    place = np.arange(len(run)) - np.repeat(np.cumsum(column["windows"]) - column["windows"], column["windows"]) + offset[run]
    hit = np.append(again[place], False)
    edge = np.append(True, run[1:] != run[:-1])
    first = np.flatnonzero(hit[:-1] & (edge | ~np.append(False, hit[:-2])))
    last = np.flatnonzero(hit[:-1] & (np.append(edge[1:], True) | ~hit[1:]))
    start = place[first] - offset[run[first]] + column["start"][run[first]]
    end = start + last - first + length
    own = rows["id"].combine_chunks()
    version = rows["version"].combine_chunks()
    spans = pa.array(run[first])
    none = pa.nulls(len(first), pa.int64())
    kind = pa.list_(own.type)
    names = ["id", "version", "start", "end", "anchor", "part", "hashes", "ids", "versions", "starts"]
    yield pa.record_batch([own.take(spans), version.take(spans), pa.array(start), pa.array(end), none, none, pa.nulls(len(first), pa.binary()), pa.nulls(len(first), kind), pa.nulls(len(first), pa.list_(pa.int64())), pa.nulls(len(first), pa.list_(pa.int64()))], names)

    spread = (column["shards"][run] > 1) & ~long[place]
    run, place = run[spread], place[spread]
    if not len(run):
        return
    hashes = Sums(data.astype(np.uint64) + np.uint64(1)).hashes(place, place + length)
    anchor, part = column["anchor"][run], (hashes % column["shards"][run].astype(np.uint64)).astype(np.int64)
    by = np.lexsort((hashes, again[place], part, anchor))
    run, place, hashes, anchor, part = run[by], place[by], hashes[by], anchor[by], part[by]
    cut = np.append(np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))), len(run))
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
        single = slice(a, a + int((~again[place[a:b]]).sum()))  # windows found once in this shard come first
        rows_of = pa.array(run[single])
        starts = place[single] - offset[run[single]] + column["start"][run[single]]
        yield pa.record_batch(
            [pa.nulls(1, own.type), *[pa.nulls(1, pa.int64())] * 3, pa.array(anchor[a : a + 1]), pa.array(part[a : a + 1]), pa.array([hashes[a:b].tobytes()], pa.binary()),
             pa.array([own.take(rows_of).to_pylist()], kind), pa.array([version.take(rows_of).to_pylist()], pa.list_(pa.int64())), pa.array([starts.tolist()], pa.list_(pa.int64()))],
            names,
        )


def _shards(batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cuts rows that come sorted by anchor and shard into shards, between one anchor and shard and the next."""
    held, size, last = [], 0, None
    for batch in batches:
        anchor, shard = batch.column("anchor").to_numpy(), batch.column("shard").to_numpy()
        lengths = np.diff(texts_of(batch.column("bytes")).offsets)
        change = np.append(True, (anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1])) if len(anchor) else np.zeros(0, bool)
        if len(anchor):
            change[0] = (anchor[0], shard[0]) != last
            last = (anchor[-1], shard[-1])
        begin = 0
        for at in [*np.flatnonzero(change).tolist(), batch.num_rows]:
            size += int(lengths[begin:at].sum())
            held.append(batch.slice(begin, at - begin))
            begin = at
            if size >= shard_bytes and at < batch.num_rows:
                yield from _repeated(pa.Table.from_batches(held), length)
                held, size = [], 0
    if size:
        yield from _repeated(pa.Table.from_batches(held), length)


def _shared(lists: pa.Table) -> pa.Table:
    """The windows found once in their own shard and also in another shard of the anchor."""
    hashes = [np.frombuffer(x, np.uint64) for x in lists["hashes"].to_pylist()]
    merged = np.sort(np.concatenate(hashes))
    ids, versions, starts = [], [], []
    for own, i, v, s in zip(hashes, *(lists[n].to_pylist() for n in ("ids", "versions", "starts"))):
        single = own[: len(s)]
        for k in np.flatnonzero(np.searchsorted(merged, single, "right") - np.searchsorted(merged, single) > 1).tolist():
            ids.append(i[k]), versions.append(v[k]), starts.append(s[k])
    return pa.table({"id": pa.array(ids, lists["ids"].type.value_type), "version": pa.array(versions, pa.int64()), "start": pa.array(starts, pa.int64())})


def repeated_spans(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Per row of ``docs`` (``id``, ``version``, ``text``) with repeated strings: their ``spans``, which can overlap."""
    own = docs.schema["id"].dataType.simpleString()
    same = ["id", "version"]
    runs = saved(docs.mapInArrow(lambda it: _runs(it, length), _RUN.format(id=own)), "window-runs")
    contents = runs.groupBy("anchor", "content", "windows").agg(F.count("*").alias("copies"), F.min(F.struct("id", "version", "start")).alias("first"))
    contents = saved(contents, "run-contents")
    size = F.sum(F.col("windows") + length).alias("size")
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), size).where("contents > 1")
    contents = contents.join(anchors, "anchor", "left").where("copies > 1 or contents > 1")
    shards = F.when(F.col("contents") > 1, F.ceil(F.col("size") / shard_bytes))
    contents = contents.select("anchor", "content", "windows", "copies", "first", shards.alias("shards"))
    runs = runs.join(contents, ["anchor", "content", "windows"])
    runs = saved(runs.withColumn("shard", F.pmod(F.xxhash64("content"), F.col("shards"))), "shared-runs")

    # of a text that occurs as a whole again, one copy stands for all
    sent = runs.where(F.col("shards").isNotNull() & ((F.col("copies") == 1) | (F.col("first") == F.struct("id", "version", "start"))))
    wanted = sent.groupBy(same).agg(F.collect_list(F.struct("start", "windows", "anchor", "shard", "shards")).alias("runs"))
    kind = "id {id}, version bigint, start bigint, windows bigint, anchor bigint, shard bigint, shards bigint, bytes binary".format(id=own)
    texts = docs.alias("d").join(wanted.alias("w"), F.col("d.id").eqNullSafe(F.col("w.id")) & (F.col("d.version") == F.col("w.version")))
    stretches = texts.select("d.id", "d.version", "d.text", "w.runs").mapInArrow(lambda it: _stretches(it, length), kind)
    found = f"id {own}, version bigint, start bigint, end bigint, anchor bigint, part bigint, hashes binary, ids array<{own}>, versions array<bigint>, starts array<bigint>"
    sharded = stretches.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(lambda it: _shards(it, length, shard_bytes), found)
    sharded = saved(sharded, "shard-results")
    across = sharded.where("anchor is not null").select("anchor", "part", "hashes", "ids", "versions", "starts")
    across = across.groupBy("anchor", "part").applyInArrow(_shared, f"id {own}, version bigint, start bigint")

    whole = runs.where("copies > 1").select(*same, "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    inside = sharded.where("anchor is null").select(*same, "start", "end")
    across = across.select(*same, "start", (F.col("start") + length).alias("end"))
    spans = whole.unionByName(inside).unionByName(across)
    return spans.groupBy(same).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans."""
    out = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        text = text or b""
        kept, end, n = [], 0, 0
        for start, stop in sorted((s["start"], s["end"]) for s in own or ()):
            if start > end or not n:
                kept.append(text[end:start])
                n += 1
            end = max(end, stop)
        rest = b"".join([*kept, text[end:]])
        out.append({"kept": rest, "n_bytes": len(text), "n_removed": len(text) - len(rest), "n_spans": n})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def with_remainders(docs: DataFrame, column: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the new column ``column`` of type ``REMAINDER``: each text without the strings that occur more than once."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    names = [unused_name(docs, x) for x in ("span_id", "span_version", "span_list")]
    spans = repeated_spans(rows, length, shard_bytes).toDF(*names)
    joined = docs.join(spans, F.col(id_col).eqNullSafe(F.col(names[0])) & (F.xxhash64(text) == F.col(names[1])), "left")
    rest = F.arrow_udf(_rest, REMAINDER).asNondeterministic()
    return joined.withColumn(column, rest(text, F.col(names[2]))).drop(*names)
