"""Scoring the quality of texts with an additive model that can be read as tables.

A text is described by a few measures (``MEASURES``), each cut into bins. The model is one table of scores per
measure and one for each of the few pairs of measures that matter together. A text's score is the sum of
its entries, as the chance of a good label.

The tables are learnt by boosting in turns: each round goes through the measures, fits a tree with a few
cuts to what the model still gets wrong, and adds a small part of it to that measure's table. The pairs
follow in the same way, once the measures alone explain what they can.

The model is fitted on the driver to at most ``SAMPLE_ROWS`` labelled texts, those with the smallest hashes
of their ids. Texts are described and scored where they are, whatever their number.

Defined results: a null text is an empty one, and every text gets a score. Without labelled texts the score
is a half. Rows may repeat; labels other than 0 and 1 don't count.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.bytetext import CODE_POINT, NOT_SPACE, Texts, byte_table, mixed, slices, texts_of
from podium.llm.text_statistics import counts

SAMPLE_ROWS = 20_000
BINS = 32
#: Bins of a measure that share a row or column in the table of a pair.
PAIR_STEP = 4
PAIRS = 8
ROUNDS = 150
#: Part of each tree that is added to a table.
RATE = 0.1
#: Added to the weight of each leaf, so that few texts can't move a table far.
CALM = 2.0

_CAPITALS, _DIGITS = byte_table((0x41, 0x5A)), byte_table((0x30, 0x39))
_LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_MARKS = byte_table((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
MEASURES = (
    "words", "word length", "symbols", "capitals", "digits", "punctuation", "letters at word ends",
    "repeated lines", "repeated sequences", "different words", "line length",
)


def measures(texts: Texts) -> np.ndarray:
    """The measures of each text, a row each."""
    n = counts(texts)
    data = texts.data
    start, end, first = texts.spans(NOT_SPACE[data])
    of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    words = np.unique(texts.sums(lower=True).hashes(start, end) ^ mixed(of_word.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    per_text = lambda rows: np.bincount(rows, minlength=len(texts))
    share = lambda part, whole: part / np.maximum(whole, 1)
    characters, letters = texts.count(CODE_POINT[data]), texts.count(_LETTERS[data] & CODE_POINT[data])
    return np.stack(
        [
            np.log1p(n["n_words"]),
            share(n["word_chars"], n["n_words"]),
            share(n["n_symbols"], n["word_chars"]),
            share(texts.count(_CAPITALS[data]), letters),
            share(texts.count(_DIGITS[data]), n["word_chars"]),
            share(texts.count(_MARKS[data]), n["word_chars"]),
            share(per_text(of_word[_LETTERS[data[end - 1]]]), n["n_words"]),
            share(n["n_dup_lines"], n["n_lines"]),
            share(n["n_repeat_words"], n["n_words"]),
            share(per_text(of_word[words]), n["n_words"]),
            np.log1p(share(characters, n["n_lines"])),
        ],
        axis=1,
    )


def _worth(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + CALM)


def _tree(slope: np.ndarray, weight: np.ndarray, cuts: int = 2) -> np.ndarray:
    """A value per bin, from a tree with a few cuts fitted to the sums of each bin."""
    edges = [0, len(slope)]
    for _ in range(cuts):
        found = []
        for low, high in zip(edges, edges[1:]):
            s, w = np.cumsum(slope[low:high]), np.cumsum(weight[low:high])
            gain = _worth(s, w) + _worth(s[-1] - s, w[-1] - w) - _worth(s[-1], w[-1])
            found.append((gain[:-1].max(initial=0.0), low + 1 + int(gain[:-1].argmax()) if high - low > 1 else low))
        gain, cut = max(found)
        if gain <= 1e-9:
            break
        edges = sorted({*edges, cut})
    out = np.zeros(len(slope))
    for low, high in zip(edges, edges[1:]):
        out[low:high] = slope[low:high].sum() / (weight[low:high].sum() + CALM)
    return out


def _halves(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts the rows of a table once and the columns of each half once, and its worth."""
    best, out = -1.0, np.zeros(slope.shape)
    for row in range(1, len(slope)):
        worth, values = 0.0, np.zeros(slope.shape)
        for part in (slice(None, row), slice(row, None)):
            s, w = np.cumsum(slope[part].sum(axis=0)), np.cumsum(weight[part].sum(axis=0))
            sides = _worth(s, w) + _worth(s[-1] - s, w[-1] - w)
            cut = int(sides.argmax())
            worth += sides[cut]
            values[part, : cut + 1] = s[cut] / (w[cut] + CALM)
            values[part, cut + 1 :] = (s[-1] - s[cut]) / (w[-1] - w[cut] + CALM)
        if worth > best:
            best, out = worth, values
    return best, out


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    rows, columns = _halves(slope, weight), _halves(slope.T, weight.T)
    return rows if rows[0] >= columns[0] else (columns[0], columns[1].T)


@dataclass(eq=False)
class Model:
    """Tables of scores. ``edges`` are the upper ends of each measure's bins but the last."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """The bin of each measure, a row per measure."""
        return np.stack([np.searchsorted(edges, values) for edges, values in zip(self.edges, rows.T)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a good label for each row of measures."""
        bins = self.bins(rows)
        total = self.start + sum(table[b] for table, b in zip(self.tables, bins))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[i] // PAIR_STEP, bins[j] // PAIR_STEP]
        return 1 / (1 + np.exp(-total))


def fitted(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> Model:
    """The model for rows of measures and their labels, 0 or 1."""
    good = labels.sum()
    edges = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for x in rows.T]
    model = Model(float(np.log((good + 1) / (len(labels) - good + 1))), edges, [np.zeros(BINS) for _ in edges])
    if not 0 < good < len(labels):
        return model
    bins = model.bins(rows)
    total = np.full(len(labels), model.start)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(rounds):
        for table, cells in zip(model.tables, bins):
            step = RATE * _tree(*sums(cells, BINS))
            table += step
            total += step[cells]
    width = -(-BINS // PAIR_STEP)
    cells = {(i, j): bins[i] // PAIR_STEP * width + bins[j] // PAIR_STEP for i, j in combinations(range(len(bins)), 2)}
    tree = lambda pair: _pair_tree(*(x.reshape(width, width) for x in sums(cells[pair], width * width)))
    chosen = sorted(cells, key=lambda pair: -tree(pair)[0])[:pairs]
    model.pairs = {pair: np.zeros((width, width)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = RATE * tree(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _measured(texts: pa.Array) -> pa.Array:
    found = np.concatenate([np.zeros((0, len(MEASURES))), *(measures(part) for _, part in slices(texts_of(texts)))])
    return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(MEASURES)).cast(pa.list_(pa.float64()))


def trained(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Model:
    """The model for the texts of ``docs`` that ``labels`` marks as good (1) or not (0)."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("id is not null and label in (0, 1)")
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    sample = texts.select(F.arrow_udf(_measured, "array<double>").asNondeterministic()("text").alias("measures"), "label").toArrow()
    rows = np.concatenate([np.zeros(0), *(x.flatten().to_numpy() for x in sample["measures"].chunks)]).reshape(-1, len(MEASURES))
    order = np.lexsort(np.column_stack([rows, sample["label"].to_numpy()]).T)  # sums don't depend on the order of arrival
    return fitted(rows[order], sample["label"].to_numpy()[order])


def score(docs: DataFrame, model: Model, text: Column) -> Column:
    """The chance that each text is a good one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def column(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(measures(part)) for _, part in slices(texts_of(texts))]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return F.arrow_udf(column, "double").asNondeterministic()(text)
