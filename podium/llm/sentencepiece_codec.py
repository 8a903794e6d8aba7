"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them.

A text is marked as SentencePiece does: each space becomes ``▁``, and one more is put in front. Its
*marked words* (a run of marks and the characters up to the next, or to the end of the line) are
encoded one by one, because no piece reaches over their ends. The distinct new words of a group of texts are sorted,
which is the order of a depth-first walk through their trie. The forward pass of the Viterbi
algorithm then goes on from the characters a word shares with the one before it, and does the rest only.

Two kinds of vocabulary are read differently:

- ``unigram``: scores are log-probabilities, and the best path has the greatest sum.
- ``bpe``: scores give the order of merges. A path is allowed if merging leaves each two neighbouring
  pieces as they are. Exactly one path is, and it is what merging the whole word gives.

Characters outside the vocabulary become their UTF-8 bytes, for which it has pieces.

Defined results: a null text has null ids, an empty one no ids. Decoding gives the text back, but for
a ``▁`` of its own, which comes back as a space. Ids outside the vocabulary decode to nothing.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.bytetext import slices, texts_of

MARK = "▁"
#: Bytes of encoded words that a worker remembers. Frequent words come early and stay.
REMEMBERED_BYTES = 48 << 20
#: What a word takes in memory beside its text and ids.
WORD_BYTES = 200
#: Longer words rarely come again and aren't remembered.
LONG_WORD = 64
#: Pairs of pieces that a worker remembers.
REMEMBERED_PAIRS = 150_000
#: Text whose new words are sorted together.
GROUP_BYTES = 4 << 20


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The pieces of a vocabulary by id: their texts, scores, and for byte pieces the byte, else -1."""

    kind: str
    pieces: tuple[str, ...] = field(repr=False)
    scores: tuple[float, ...] = field(repr=False)
    bytes: tuple[int, ...] = field(repr=False)
    special: frozenset[int] = field(repr=False)


def read_vocabulary(path: str, kind: str = "bpe") -> Vocabulary:
    """The vocabulary in the SentencePiece model file at ``path``."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple(model.id_to_piece(i) for i in ids)
    if any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError("a piece of this vocabulary reaches over the start of a word")
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    return Vocabulary(kind, pieces, tuple(model.get_score(i) for i in ids), tuple(int(pieces[i][3:-1], 16) if model.is_byte(i) else -1 for i in ids), special)


class Encoder:
    """Encodes marked words with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._bpe = vocabulary.kind == "bpe"
        plain = [i for i in range(len(vocabulary.pieces)) if vocabulary.bytes[i] < 0 and i not in vocabulary.special]
        self._scores = {vocabulary.pieces[i]: vocabulary.scores[i] for i in plain}
        self._ids = {vocabulary.pieces[i]: i for i in plain}
        self._byte_ids = {b: i for i, b in enumerate(vocabulary.bytes) if b >= 0}
        self._codes = {piece: np.int32(i).tobytes() for piece, i in self._ids.items()}
        # An automaton over the pieces. Its state is the longest end of the text so far that begins a piece;
        # by state: the next ones by character, that of the next shorter such end, and the pieces that end here, longest first.
        self._next: list[dict[str, int]] = [{}]
        self._shorter, self._ends = [0], [()]
        for piece in self._ids:
            state = 0
            for c in piece:
                if c not in self._next[state]:
                    self._next[state][c] = len(self._next)
                    self._next.append({}), self._shorter.append(0), self._ends.append(())
                state = self._next[state][c]
            self._ends[state] = (piece,)
        states = list(self._next[0].values())
        for state in states:  # grows as it goes, so shorter ends come first
            for c, longer in self._next[state].items():
                self._shorter[longer] = self._step(self._shorter[state], c)
                self._ends[longer] += self._ends[self._shorter[longer]]
                states.append(longer)
        self._unknown = min(vocabulary.scores, default=0.0) - 10
        # a line break that is in no piece also ends a word
        lines = any("\n" in piece for piece in self._ids)
        self._marked_word = re.compile(f"{MARK}+[^{MARK}]*" if lines else f"{MARK}+[^{MARK}\n]*|\n|[^{MARK}\n]+")
        self._joins: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._size = 0

    def _step(self, state: int, c: str) -> int:
        """The state after one more character."""
        while state and c not in self._next[state]:
            state = self._shorter[state]
        return self._next[state].get(c, 0)

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: always the pair with the best score, the first of equals."""
        score = lambda i: self._scores.get(parts[i] + parts[i + 1], -np.inf)
        parts = list(text)
        scores = [score(i) for i in range(len(parts) - 1)]
        while scores and (best := max(scores)) > -np.inf:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at < len(scores):
                scores[at] = score(at)
            if at:
                scores[at - 1] = score(at - 1)
        return parts

    def _allowed(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces as they are; ``left`` is empty at the start of a word."""
        known = self._joins.get((left, right))
        if known is None:
            if len(self._joins) >= REMEMBERED_PAIRS:
                self._joins.clear()
            known = self._joins[left, right] = self._merged(left + right) == [x for x in (left, right) if x]
        return known

    def _code(self, piece: str) -> bytes:
        """The ids of a piece, or of the bytes of a character that is none."""
        if piece not in self._codes:
            self._codes[piece] = np.array([self._byte_ids[b] for b in piece.encode()], np.int32).tobytes()
        return self._codes[piece]

    def _last(self, pieces: tuple[str, ...], last: list[str], scores: list[float]) -> str:
        """Which of the pieces that end at the next place is on the best path to it."""
        if self._bpe:  # exactly one piece is allowed
            for piece in pieces[:-1]:
                if self._allowed(last[-len(piece)], piece):
                    return piece
            return pieces[-1]
        return max(pieces, key=lambda x: scores[-len(x)] + self._scores.get(x, self._unknown))

    def _spelt(self, last: list[str]) -> bytes:
        """The ids of the best path to the last place, followed back from there."""
        at, codes = len(last) - 1, []
        while at:
            codes.append(self._code(last[at]))
            at -= len(last[at])
        return b"".join(reversed(codes))

    def learned(self, words: set[str]) -> dict[str, bytes]:
        """The ids of these words, sharing the work for common beginnings."""
        # for each place in the word: the last piece of the best path to it, that path's score, and the automaton's state
        last, scores, states = [""], [0.0], [0]
        before, out = "", {}
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :], scores[shared + 1 :], states[shared + 1 :]
            state = states[-1]
            for c in word[shared:]:
                state = self._step(state, c)
                pieces = self._ends[state]
                if c not in self._ids:
                    pieces += (c,)
                piece = pieces[0] if len(pieces) == 1 else self._last(pieces, last, scores)
                scores.append(0.0 if self._bpe else scores[-len(piece)] + self._scores.get(piece, self._unknown))
                last.append(piece)
                states.append(state)
            out[word] = self._spelt(last)
            before = word
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """The ids of each text."""
        words = [self._marked_word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = self.learned(set().union(*words) - self._words.keys())
        self._words.update(new)
        known = self._words.__getitem__
        out = [None if t is None else np.frombuffer(b"".join(map(known, w)), np.int32) for t, w in zip(texts, words)]
        for word, code in new.items():
            size = WORD_BYTES + 2 * len(word) + len(code)
            if len(word) > LONG_WORD or self._size + size > REMEMBERED_BYTES:
                del self._words[word]
            else:
                self._size += size
        return out


@lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


@lru_cache(maxsize=2)
def _piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    rows = enumerate(zip(vocabulary.pieces, vocabulary.bytes))
    return [b"" if i in vocabulary.special else bytes([b]) if b >= 0 else p.replace(MARK, " ").encode() for i, (p, b) in rows]


def decode(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text that the pieces spell."""
    pieces = _piece_bytes(vocabulary)
    known = ids[(ids >= 0) & (ids < len(pieces))].tolist()
    return b"".join(map(pieces.__getitem__, known)).removeprefix(b" ").decode(errors="replace")


def _lists(found: list[np.ndarray | None]) -> pa.Array:
    """An Arrow column of lists, without a Python object per id."""
    ends = np.cumsum([0, *(0 if x is None else len(x) for x in found)])
    offsets = pa.array(ends, pa.int32(), mask=np.array([*(x is None for x in found), False]))
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *(x for x in found if x is not None)]))


def encoded(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """A struct for each text: the ``ids`` of its pieces, and whether decoding them gives the text back (``restored``)."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def column(texts: pa.Array) -> pa.Array:
        encoder, lists, restored = _encoder(shared.value), [], []
        for row, part in slices(texts_of(texts), GROUP_BYTES):
            values = texts.slice(row, len(part)).to_pylist()
            found = encoder.encode(values)
            restored += [t is None or decode(shared.value, ids) == t for t, ids in zip(values, found)]
            lists.append(_lists(found))
        ids = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["ids", "restored"])

    return F.arrow_udf(column, "ids array<int>, restored boolean").asNondeterministic()(text)


def decoded(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The text that each list of ids spells."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def column(lists: pa.Array) -> pa.Array:
        values = (x.values for x in lists)
        return pa.array([None if x is None else decode(shared.value, x.to_numpy(zero_copy_only=False)) for x in values], pa.string())

    return F.arrow_udf(column, "string").asNondeterministic()(ids)


def with_ids(spark: SparkSession, vocabulary: Vocabulary, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the ``ids`` of its text's pieces, ``n_tokens``, and whether they give the text back."""
    out = docs.select(id_col, encoded(spark, vocabulary, F.col(text_col)).alias("found"))
    return out.select(id_col, "found.ids", F.size("found.ids").cast("bigint").alias("n_tokens"), "found.restored")
