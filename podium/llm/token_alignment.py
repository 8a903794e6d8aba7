"""Comparing how two tokenizers cut the same texts, token by token.

Both tokenizers spell a text byte by byte, so their tokens can be laid side by side. Where tokens
of both end at the same byte, the text falls into *groups*. Two tokens are *linked* where their bytes
overlap. How often the corpus links each pair of ids tells which token of one vocabulary stands for
which of the other.

Texts are shuffled by their full text, so each distinct one is tokenised and aligned once, and its
links count once for every row that has it. The measures then join the rows again by a digest of the text.

Looking up how frequent each link is would shuffle every link of the corpus. The most frequent pairs,
which are most of the links and would be hot keys, go to every executor instead, up to
``FREQUENT_PAIRS`` of them; only the links of the other pairs are joined.

Defined results: a null or empty text has no tokens, and neither has one whose tokens don't spell it
(a vocabulary may change some characters). Special tokens are plain text. Rows may repeat.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.bytetext import slices, texts_of
from podium.llm.tables import joined_to_groups
from podium.workspace import saved

#: Pairs of ids whose counts go to every executor, at 16 bytes each.
FREQUENT_PAIRS = 1 << 19
#: Links that a task looks up together.
LINKS_AT_ONCE = 1 << 19
#: How byte-level vocabularies split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The quick encoder's pattern search runs out of stack on longer white space.
_LONG_SPACE = re.compile(r"\s{2000}")


class ByteLevelCoder:
    """A byte-level vocabulary, from the content of a ``tokenizers`` file. A space is put before each text."""

    def __init__(self, content: bytes):
        self._content = content
        model = json.loads(content)["model"]
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in visible}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        vocabulary = model["vocab"]
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            self.pieces[i] = bytes(letters[c] for c in piece)
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
        ranks = {self.pieces[vocabulary[c]]: vocabulary[c] for c in letters} | {self.pieces[vocabulary[m]]: vocabulary[m] for m in merged}
        # the quick encoder takes ids for the order of merges
        in_order = [vocabulary[m] for m in merged] == list(range(256, 256 + len(merged)))
        self._quick = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    @cached_property
    def _plain(self) -> Tokenizer:
        """The whole tokenizer, which takes much memory and is seldom needed."""
        tokenizer = Tokenizer.from_str(self._content.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [self._ids(" " + text) for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        if self._quick and not _LONG_SPACE.search(text):
            return self._quick.encode_to_numpy(text).astype(np.int64)
        return np.array(self._plain.encode(text, add_special_tokens=False).ids, np.int64)


class PieceCoder:
    """A vocabulary of pieces, from the content of a SentencePiece model file. It puts a space before each text itself."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(self._model.get_piece_size())
        names = self._model.id_to_piece(list(ids))
        self.pieces = [bytes([int(names[i][3:-1], 16)]) if self._model.is_byte(i) else names[i].replace("▁", " ").encode() for i in ids]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


@dataclass
class Aligned:
    """The alignments of several texts: numbers per text, the groups written out, and the linked ids text by text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    links_a: np.ndarray
    links_b: np.ndarray
    n_links: np.ndarray


class Aligner:
    """Aligns the tokens of two vocabularies."""

    def __init__(self, a: ByteLevelCoder | PieceCoder, b: ByteLevelCoder | PieceCoder):
        self.coders = a, b
        self._lengths = [np.array([len(p) for p in x.pieces]) for x in (a, b)]
        #: Each id as text, followed by what comes after it inside a group, and then at its end.
        self._names = [f"{i}{end}" for x, last in ((a, "|"), (b, ";")) for i in range(len(x.pieces)) for end in (",", last)]

    def _spelt(self, text: str, ids: tuple[np.ndarray, ...]) -> bool:
        """Whether the tokens of both spell a space and the text."""
        wanted = b" " + text.encode()
        return all(b"".join(map(x.pieces.__getitem__, i.tolist())) == wanted for x, i in zip(self.coders, ids))

    def align(self, texts: list[str]) -> Aligned:
        """The alignments of some texts."""
        none = np.zeros(0, np.int64)
        found = list(zip(*(x.encode(texts) for x in self.coders)))
        found = [ids if text and self._spelt(text, ids) else (none, none) for text, ids in zip(texts, found)]
        sizes = [np.array([len(ids[k]) for ids in found]) for k in (0, 1)]
        a, b = (np.concatenate([none, *(ids[k] for ids in found)]) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])

        ends = np.union1d(ends_a, ends_b)  # one link ends at each of these
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)  # and one group at each of these
        text_ends = np.append(0, ends_a)[np.cumsum(sizes[0])]
        per_text = lambda at: np.diff(np.searchsorted(at, text_ends, "right"), prepend=0)
        return Aligned(
            *sizes, per_text(both), self._written(a, b, ends_a, ends_b, both, sizes[0] + sizes[1]),
            a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)], per_text(ends),
        )

    def _written(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, both: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        names = np.zeros(len(a) + len(b), np.int64)
        # in each group the ids of the first vocabulary come first
        names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + (both[group_a] == ends_a)
        names[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (b + len(self._lengths[0])) + (both[group_b] == ends_b)
        cuts = np.cumsum([0, *sizes])
        return ["".join(map(self._names.__getitem__, names[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(ByteLevelCoder(byte_level), PieceCoder(pieces))


def aligned_texts(docs: DataFrame, byte_level_path: str, piece_path: str, text_col: str = "text", kept: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Each distinct text, aligned: ``digest``, ``copies``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    A link is the first id times the size of the second vocabulary, plus the second id. ``kept`` says what
    to store of the groups, such as a digest.
    """
    with open(byte_level_path, "rb") as x, open(piece_path, "rb") as y:
        files = docs.sparkSession.sparkContext.broadcast((x.read(), y.read()))
    text = F.col(text_col).cast("binary")
    texts = docs.select(text.alias("text")).where("length(text) > 0").groupBy("text").agg(F.count("*").alias("copies"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch in batches:
            for row, part in slices(texts_of(batch["text"])):
                rows = batch.slice(row, len(part))
                found = aligner.align([t.decode(errors="replace") for t in rows["text"].to_pylist()])
                links = found.links_a * len(aligner.coders[1].pieces) + found.links_b
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *found.n_links]), pa.int32()), pa.array(links, pa.int64()))
                columns = [rows["digest"], rows["copies"], *(pa.array(x, pa.int64()) for x in (found.n_a, found.n_b, found.n_groups)), pa.array(found.groups, pa.string()), lists]
                yield pa.record_batch(columns, ["digest", "copies", "n_a", "n_b", "n_groups", "groups", "links"])

    kinds = "digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>"
    found = texts.select(_digest(F.col("text")).alias("digest"), "copies", "text").mapInArrow(align, kinds)
    return saved(found.withColumn("groups", kept(F.col("groups"))), "aligned-texts")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def pair_counts(texts: DataFrame, second_size: int) -> DataFrame:
    """How many links of the corpus hold each pair (``n``), and whether no other pair with its second id has more (``best``)."""
    pairs = texts.select("copies", F.explode("links").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    pairs = saved(pairs, "pair-counts")
    second = F.pmod("pair", F.lit(second_size))
    most = pairs.groupBy(second.alias("second")).agg(F.max("n").alias("most"))  # at most one row per id
    return pairs.join(F.broadcast(most), second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(pairs: DataFrame, limit: int) -> tuple[int, bool]:
    """A count that at most ``limit`` pairs reach, and whether those are all."""
    level = F.floor(8 * F.log2("n")).cast("int")
    rows = sorted(pairs.groupBy(level.alias("level")).agg(F.min("n").alias("least"), F.count("*").alias("pairs")).collect(), reverse=True)
    least = 1 << 62
    for row in rows:
        limit -= row.pairs
        if limit < 0:
            return least, False
        least = row.least
    return least, True


def _portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose lists in this column hold up to ``LINKS_AT_ONCE`` values together; a longer list goes alone."""
    ends, row = np.cumsum(batch[column].value_lengths().to_numpy()), 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + LINKS_AT_ONCE, "right")))
        yield batch.slice(row, end - row)
        row = end


def _measured(texts: DataFrame, pairs: DataFrame, limit: int) -> DataFrame:
    """``texts`` with ``n_links``, ``n_best`` and ``count_sum`` in place of their links."""
    least, all_of_them = _frequent(pairs, limit)
    table = pairs.where(F.col("n") >= least).toArrow().sort_by("pair")  # no more than the limit
    end = np.iinfo(np.int64).max  # no pair, so that every search ends at an entry
    shared = texts.sparkSession.sparkContext.broadcast(tuple(np.append(table[c].to_numpy(), x) for c, x in (("pair", end), ("n", 0), ("best", False))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in (part for whole in batches for part in _portions(whole, "links")):
            lists = batch["links"]
            links, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            cuts = np.cumsum([0, *sizes])
            per_text = lambda x: np.diff(np.append(0, np.cumsum(x))[cuts])
            at = np.searchsorted(pair, links)
            known = pair[at] == links
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~known))[cuts], pa.int32()), pa.array(links[~known]))
            columns = [pa.array(sizes, pa.int64()), *(pa.array(per_text(np.where(known, x[at], 0)), pa.int64()) for x in (best, n)), rest]
            yield pa.record_batch([*(batch[c] for c in own), *columns], [*own, "n_links", "n_best", "count_sum", "rest"])

    own = [c for c in texts.columns if c != "links"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name in own)
    found = texts.mapInArrow(look_up, f"{kinds}, n_links bigint, n_best bigint, count_sum bigint, rest array<bigint>")
    if all_of_them:
        return found.drop("rest")
    found = saved(found, "frequent-links")
    links = found.select("digest", F.explode("rest").alias("pair")).groupBy("digest", "pair").agg(F.count("*").alias("times"))
    more = links.join(pairs, "pair").groupBy("digest").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count"))
    joined = found.drop("rest").join(more, "digest", "left")
    total = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return joined.withColumns({"n_best": total("n_best", "more_best"), "count_sum": total("count_sum", "more_count")}).drop("more_best", "more_count")


def alignments(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
    kept: Callable[[Column], Column] = lambda groups: groups, frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """Per row of ``docs``: ``id``, its numbers of tokens, groups and links, ``groups``, and how usual its links are.

    ``n_best`` counts the links whose second id is linked with no other id more often in the corpus, and
    ``count_sum`` adds up how often the corpus has each link.
    """
    texts = aligned_texts(docs, byte_level_path, piece_path, text_col, kept)
    second_size = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    pairs = saved(pair_counts(texts, second_size), "judged-pairs")
    measured = saved(_measured(texts, pairs, frequent_pairs), "measured-texts")
    holders = saved(docs.select(F.col(id_col).alias("id"), _digest(F.col(text_col).cast("binary")).alias("digest")), "text-holders")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    joined = joined_to_groups(holders, measured, "digest", "copies")
    return joined.select("id", *(F.coalesce(n, F.lit(0)).alias(n) for n in numbers), F.coalesce("groups", F.lit("")).alias("groups"))
