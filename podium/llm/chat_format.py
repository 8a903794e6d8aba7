"""Writing conversations as turns in one format, with the speaker's role found where it isn't given.

A row with a known role is one turn, and keeps that role. Any other row can hold a whole transcript.
Its lines are the steps of a hidden Markov model, with the speaker as the state. A line either goes on
with a turn or begins one. What is seen of it is how it looks (its length, whether it asks) and its
*marker*, any short name before a colon: a name that stands for a role, the same name as before, or
another one. How often roles start, follow each other, end a turn and write such lines is counted over
all rows with a known role. The Viterbi algorithm then gives the most likely speakers of a whole
conversation, and a text is cut into turns where they begin one.

Rows are sorted over all executors by conversation, and each partition is decoded alone. For a
conversation that goes on in the next partition, each part first gives its best score from every role before
it to every role at its end. These few numbers, a row per partition, are enough to fix the roles at the
cuts, so a conversation of any length gets the roles that it would get in one piece.

Defined results: rows that are equal in all four columns are one turn, but all stay if they have no turn
number, as people repeat short answers; a null turn number comes last;
rows without a conversation id are one conversation; a null text is an empty one. A row with a known role
is a transcript only if its text begins with a name of that role; its first turn then has the role.

A rendered turn is ``<|role|>``, the text and ``<|end|>``, each on lines of its own. What a speaker says can't
forge a turn: each ``<|`` in it is written ``<\\|``, and each ``<\\|`` with one more backslash.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.workspace import saved

ROLES = ["system", "user", "assistant"]
#: Names of speakers by role.
SPEAKERS = {
    "system": 0, "instructions": 0,
    "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1,
    "assistant": 2, "ai": 2, "bot": 2, "agent": 2, "answer": 2, "model": 2, "a": 2,
}
_MARKER = re.compile(r"[#*<|\[ ]{0,4}([^\W\d_][\w.'-]{0,24}(?: [\w.'-]{1,24}){0,2})[*|>\] ]{0,4}:(?!\S)[* ]*|[#*<|\[ ]{0,4}(" + "|".join(SPEAKERS) + r")[*|>\] ]{0,4}:[* ]*", re.IGNORECASE)
#: What a line's marker says: 0 to 2 are names of roles.
FIRST_NAME, SAME_NAME, OTHER_NAME, UNMARKED, PLAIN = range(3, 8)
_MARKS = 8
LOOKS = 20
_SIZE = len(ROLES)
#: Text that is decoded at once, in bytes.
PARTITION_BYTES = 64 << 20
#: Chance that a line with a marker begins no turn, that one without begins one in a text with markers, that a name's role is another,
#: and that a name which stands for no role is the system's.
STRAY = 0.001
#: Chance that two names that follow each other have the same role.
SHARED_ROLE = 0.1
#: Chance that a text without a known role or markers has several turns.
TRANSCRIPTS = 0.0001
#: Counts added for the usual order: users begin, and take turns with assistants.
USUAL_FIRST, USUAL_NEXT = np.array([0, 1, 0]), np.array([[0, 1, 0], [0, 0, 1], [0, 1, 0]])


def looks(line: str) -> int:
    """A class for how a line looks: 10 lengths, with or without a question."""
    return min(9, len(line).bit_length()) * 2 + ("?" in line)


def seen(text: str) -> tuple[list[int], list[int]]:
    """For each line of a text, the class of its look and marker, and where what is said begins after the marker.

    Names that don't stand for a role are markers if the text begins with one, or if they come more than once
    in a text that doesn't begin with the name of a role.
    """
    lines = text.split("\n")
    found = [_MARKER.match(line) for line in lines]
    names = [m and (m[1] or m[2]).lower() for m in found]
    often = Counter(names)
    begins = next((name for name, line in zip(names, lines) if line.strip()), None)
    several = begins and len(often.keys() - {None}) > 1
    names = [name if name in SPEAKERS or begins not in SPEAKERS and (several or often[name] > 1) else None for name in names]
    plain, last, out = UNMARKED if any(names) else PLAIN, None, []
    for name, line, m in zip(names, lines, found):
        mark = plain if name is None else SPEAKERS[name] if name in SPEAKERS else FIRST_NAME if last is None else SAME_NAME if name == last else OTHER_NAME
        last = name or last
        out.append(looks(line[m.end() :] if name else line) * _MARKS + mark)
    return out, [m.end() if name else 0 for name, m in zip(names, found)]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The role that each row gives (-1 if none), whether it is all one turn, and what is seen of its lines."""
    for batch in batches:
        speaker, single, lines = [], [], []
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
            who, text = SPEAKERS.get((role or "").strip().lower(), -1), text or ""
            named = _MARKER.match(text) if who >= 0 else None
            one = who >= 0 and not (named and SPEAKERS.get((named[1] or named[2]).lower()) == who)
            speaker.append(who), single.append(one), lines.append([looks(x) * _MARKS + PLAIN for x in text.split("\n")] if one else seen(text)[0])
        yield pa.record_batch(
            [batch["conversation"], batch["turn"], batch["version"], batch["copy"], pa.array(speaker, pa.int32()), pa.array(single, pa.bool_()), pa.array(lines, pa.list_(pa.int32())), batch["text"].fill_null("")],
            ["conversation", "turn", "version", "copy", "speaker", "single", "lines", "text"],
        )


def _pieces(table: pa.Table) -> list[tuple[int, int]]:
    """Where each conversation of a sorted partition begins and ends."""
    names = table["conversation"].to_pylist()
    cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
    return list(zip(cuts, cuts[1:]))


def _sorted(table: pa.Table) -> pa.Table:
    return table.take(pa.array(np.argsort(table["place"].to_numpy(), kind="stable")))


def _counted(table: pa.Table) -> pa.Table:
    """Counts of roles that start, follow each other and write lines of each class, and the edges of the partition."""
    table = _sorted(table)
    speaker = np.where(table["single"].to_numpy(), table["speaker"].to_numpy(), -1)
    begins, follows, writes = np.zeros(_SIZE), np.zeros((_SIZE, _SIZE)), np.zeros((2, _SIZE, LOOKS))
    pieces = _pieces(table)
    for a, _ in pieces[1:]:
        if speaker[a] >= 0:
            begins[speaker[a]] += 1
    inner = np.ones(len(speaker), bool)
    inner[[a for a, _ in pieces]] = False
    both = np.flatnonzero(inner & (speaker >= 0) & (np.append(-1, speaker[:-1]) >= 0))
    np.add.at(follows, (speaker[both - 1], speaker[both]), 1)
    lines = table["lines"].combine_chunks()
    sizes = lines.value_lengths().to_numpy()
    later = np.ones(sizes.sum(), int)
    later[np.cumsum(sizes) - sizes] = 0
    who, look = np.repeat(speaker, sizes), lines.flatten().to_numpy() // _MARKS
    np.add.at(writes, (later[who >= 0], who[who >= 0], look[who >= 0]), 1)
    ends = table["conversation"].take(pa.array([0, len(speaker) - 1]))
    return pa.table({"block": table["block"][:1], "first": ends[:1], "last": ends[1:], "speakers": pa.array([[int(speaker[0]), int(speaker[-1])]]), "counts": pa.array([np.concatenate([begins, follows.ravel(), writes.ravel()]).tolist()])})


class Model:
    """Log-probabilities of first roles, next roles and lines by role, from counts.

    ``writes`` counts the lines of each look by role, first those that begin a turn and then the others.
    """

    def __init__(self, begins: np.ndarray, follows: np.ndarray, writes: np.ndarray):
        share = lambda x: np.log((x + 1) / (x + 1).sum(axis=-1, keepdims=True))
        self.begins, self.follows = share(begins + USUAL_FIRST).tolist(), share(follows + USUAL_NEXT).tolist()
        first, later = share(writes)
        turns, lines = writes[0].sum(axis=-1) + 1, writes.sum(axis=(0, 2)) + 2
        same = np.eye(_SIZE, dtype=bool)
        # by mark: the chance of it where a role begins a turn, also after each role, and where a turn goes on
        named, on = np.zeros((_MARKS, _SIZE)), np.full(_MARKS, math.log(STRAY))
        named[:_SIZE] = np.where(same, 0, math.log(STRAY))
        named[[FIRST_NAME, SAME_NAME, OTHER_NAME], 0] = math.log(STRAY)
        new = np.repeat(named[:, None], _SIZE, axis=1)
        new[SAME_NAME] += np.where(same, 0, math.log(STRAY))
        new[OTHER_NAME] += np.where(same, math.log(SHARED_ROLE), 0)
        new[UNMARKED], on[[UNMARKED, PLAIN]] = math.log(STRAY), 0
        #: By class of line: the score of a first line by role, and of a later one that begins a turn or goes on, by the role before and its own.
        self.opens = (first.T[:, None] + named).reshape(-1, _SIZE)
        starts = np.log(turns / lines)[:, None] + np.array(self.follows) + new + first.T[:, None, None]
        goes = np.where(same, np.log(1 - turns / lines) + on[:, None, None] + later.T[:, None, None], -np.inf)
        self.fresh = (starts > goes).reshape(-1, _SIZE, _SIZE)
        self.steps = np.maximum(starts, goes).reshape(-1, _SIZE, _SIZE)
        self.goes = np.diagonal(goes, axis1=2, axis2=3).reshape(-1, _SIZE)

    def within(self, lines: list[int], given: int = -1) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The best score of a text from each role of its first turn to each of its last, whether that is one turn, and the steps back."""
        lines = np.array(lines)
        start = np.where(np.isin(np.arange(_SIZE), given) | (given < 0), self.opens[lines[0]], -np.inf)
        score, back = np.where(np.eye(_SIZE, dtype=bool), start, -np.inf), []
        one = np.where(np.eye(_SIZE, dtype=bool), start + self.goes[lines[1:]].sum(axis=0), -np.inf)
        for line in lines[1:]:
            ways = score[:, :, None] + self.steps[line]
            back.append(ways.argmax(axis=1))
            score = ways.max(axis=1)
        if (lines % _MARKS == PLAIN).all():
            score = score + math.log(TRANSCRIPTS)
        return np.maximum(one, score), one >= score, back

    def cuts(self, lines: list[int], given: int, opening: int, closing: int) -> list[tuple[int, int]]:
        """The turns of a text, given the roles of the first and the last: the line that begins each, and its role."""
        _, one, back = self.within(lines, given)
        if one[opening, closing]:
            return [(0, opening)]
        roles = [closing]
        for best in reversed(back):
            roles.append(int(best[opening, roles[-1]]))
        roles.reverse()
        return [(0, opening)] + [(k, roles[k]) for k in range(1, len(lines)) if self.fresh[lines[k], roles[k - 1], roles[k]]]

    def path(self, speakers: list[int], single: list[bool], lines: list[list[int]], before: int = -1, end: int = -1) -> tuple[list[tuple[int, int]], list[float]]:
        """The most likely roles of the first and last turn of successive rows, and the best score for each role at their end.

        ``before`` is the role of the turn before the first, ``end`` that of the last turn, each -1 if open.
        """
        every, score, back = range(_SIZE), None, []
        for who, one, seen_lines in zip(speakers, single, lines):
            if score is None:
                came, enter = [-1] * _SIZE, self.begins if before < 0 else self.follows[before]
            else:
                came = [max(every, key=lambda a: score[a] + self.follows[a][b]) for b in every]
                enter = [score[a] + self.follows[a][b] for b, a in enumerate(came)]
            if one:
                score, opening = [enter[b] if b == who else -math.inf for b in every], [who] * _SIZE
            else:
                ways = np.array(enter)[:, None] + self.within(seen_lines, who)[0]
                score, opening = ways.max(axis=0).tolist(), ways.argmax(axis=0).tolist()
            back.append((came, opening))
        role, roles = max(every, key=score.__getitem__) if end < 0 else end, []
        for came, opening in reversed(back):
            roles.append((opening[role], role))
            role = came[opening[role]]
        return roles[::-1], list(score)


def _edges(model: Model):
    def scores(table: pa.Table) -> pa.Table:
        """The best scores through the first and the last conversation of a partition, from every role before it."""
        table = _sorted(table)
        rows = [table[name].to_pylist() for name in ("speaker", "single", "lines")]
        pieces = _pieces(table)
        through = [[x for before in range(-1, _SIZE) for x in model.path(*(x[a:b] for x in rows), before)[1]] for a, b in (pieces[0], pieces[-1])]
        return pa.table({"block": table["block"][:1], "whole": pa.array([len(pieces) == 1]), "scores": pa.array([through])})

    return scores


def _cut_roles(blocks: list[dict]) -> dict[int, tuple[int, int]]:
    """By partition, the role before its first turn and that of its last turn, -1 where no conversation is cut."""
    before, end = {b["block"]: -1 for b in blocks}, {b["block"]: -1 for b in blocks}
    k = 0
    while k < len(blocks):
        chain = [k]
        while chain[-1] + 1 < len(blocks) and blocks[chain[-1]]["last"] == blocks[chain[-1] + 1]["first"] and (len(chain) == 1 or blocks[chain[-1]]["whole"]):
            chain.append(chain[-1] + 1)
        if len(chain) > 1:  # one conversation over these partitions: the last piece of the first one, and on
            score, back = np.array(blocks[chain[0]]["scores"][1]).reshape(-1, _SIZE)[0], []
            for c in chain[1:]:
                step = score[:, None] + np.array(blocks[c]["scores"][0]).reshape(-1, _SIZE)[1:]
                back.append(step.argmax(axis=0))
                score = step.max(axis=0)
            role = int(score.argmax())
            for c, best in zip(reversed(chain[1:]), reversed(back)):
                if c != chain[-1]:
                    end[blocks[c]["block"]] = role
                role = int(best[role])
                before[blocks[c]["block"]] = role
            end[blocks[chain[0]]["block"]] = role
        k = max(chain[-1], k + 1)
    return {b: (before[b], end[b]) for b in before}


def _decoded(model: Model, cuts: dict[int, tuple[int, int]]):
    def decode(table: pa.Table) -> pa.Table:
        table = _sorted(table)
        rows, roles = [table[name].to_pylist() for name in ("speaker", "single", "lines")], []
        block = table["block"][0].as_py()
        before, end = cuts[block]
        for a, b in _pieces(table):
            roles += model.path(*(x[a:b] for x in rows), before if a == 0 else -1, end if b == len(table) else -1)[0]
        at, role, said = [], [], []
        for i, (who, one, lines, ends, text) in enumerate(zip(*rows, roles, table["text"].to_pylist())):
            turns = [(0, who)] if one else model.cuts(lines, who, *ends)
            if not one:
                texts, marked = text.split("\n"), seen(text)[1]
                for k, _ in turns:
                    texts[k] = texts[k][marked[k] :]
                stops = [k for k, _ in turns[1:]] + [len(texts)]
                said += ["\n".join(texts[k:stop]).strip("\n") if len(turns) > 1 or marked[0] else text for (k, _), stop in zip(turns, stops)]
            else:
                said.append(text)
            at += [i] * len(turns)
            role += [ROLES[r] for _, r in turns]
        place = pa.array((block << 33) + np.arange(len(at)), pa.int64())
        kept = table.select(["conversation", "turn"]).take(pa.array(at, pa.int64()))
        return kept.append_column("place", place).append_column("text", pa.array(said, pa.string())).append_column("role", pa.array(role, pa.string()))

    return decode


def canonical_turns(rows: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """The turns of all conversations: ``conversation``, ``turn``, ``place`` (orders them all), ``role``, ``text`` and ``rendered``."""
    rows = rows.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = rows.withColumn("copy", F.when(F.col("turn").isNull(), F.monotonically_increasing_id())).distinct()
    kinds = f"conversation {rows.schema['conversation'].dataType.simpleString()}, turn {rows.schema['turn'].dataType.simpleString()}"
    rows = rows.withColumn("version", F.xxhash64("role", "text"))
    described = rows.mapInArrow(_described, f"{kinds}, version bigint, copy bigint, speaker int, single boolean, lines array<int>, text string")
    order = [F.col("conversation").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("version"), F.col("copy")]
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // partition_bytes))
    placed = described.repartitionByRange(spread, *order).sortWithinPartitions(*order)
    placed = saved(placed.withColumns({"block": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "conversation-turns")

    by_block = placed.groupBy("block")
    kind = rows.schema["conversation"].dataType.simpleString()
    blocks = by_block.applyInArrow(_counted, f"block int, first {kind}, last {kind}, speakers array<bigint>, counts array<double>")
    blocks = sorted((r.asDict() for r in blocks.collect()), key=lambda r: r["block"])  # a row per partition
    counts = np.sum([b["counts"] for b in blocks], axis=0) if blocks else np.zeros(_SIZE * (1 + _SIZE + 2 * LOOKS))
    begins, follows, writes = np.split(counts, [_SIZE, _SIZE * (1 + _SIZE)])
    follows = follows.reshape(_SIZE, _SIZE)
    for left, right in zip([None, *blocks], blocks):
        who = right["speakers"][0]
        if who >= 0 and (left is None or left["last"] != right["first"]):
            begins[who] += 1
        elif who >= 0 and left["speakers"][1] >= 0:
            follows[left["speakers"][1], who] += 1
    model = Model(begins, follows, writes.reshape(2, _SIZE, LOOKS))

    scores = {r["block"]: r for r in by_block.applyInArrow(_edges(model), "block int, whole boolean, scores array<array<double>>").collect()}
    cuts = _cut_roles([b | {"whole": scores[b["block"]]["whole"], "scores": scores[b["block"]]["scores"]} for b in blocks])
    out = by_block.applyInArrow(_decoded(model, cuts), f"{kinds}, place bigint, text string, role string")
    said = F.regexp_replace(F.trim("text"), r"<(\\*)\|", r"<$1\\|")
    return out.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), said, F.lit("\n<|end|>\n")))
