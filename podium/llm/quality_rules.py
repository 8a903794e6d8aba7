"""Rejecting documents whose statistics are outliers among those of their language and source.

Two plain rules come first: a document needs 50 words, and at most half of them in repeated
sequences. The others are judged by four measures of their text (``MEASURES``). For each language
and source, the minimum-covariance-determinant method finds the centre and spread of the half of
the documents that lie closest together, so that junk can't shift the scale it is judged by. A
document too far from the centre, by Mahalanobis distance, is rejected.

The search starts from three estimates (the quartiles, the means of all, and the medians with the
smallest spread) and takes a fixed number of concentration steps from each: sort the documents by
distance, and estimate again from the nearest half. The result whose determinant is smallest counts.
Each step is one aggregation of the measures by group and distance class, so a source with most of
the documents is a few hundred partial sums per task; estimates of large groups go to every task.

A small source says little about itself, so the small sources of a language are judged together. What is
small fades out around ``SMALL`` documents (``own_share``): a source's estimate is a mean of its own and
the common one, in which its documents weigh as much as it borrows. So one more document never turns a source.

Defined results: a null or empty text has no words and fails the first rule. Null languages and
sources are groups of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import joined_to_groups, unused_name
from podium.llm.text_statistics import NAMES, text_counts
from podium.workspace import saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents of a source that is judged by itself and by the small sources of its language in equal parts.
SMALL = 50
#: Concentration steps; the nearest half rarely changes after the third.
STEPS = 3
#: Chance that a document is rejected whose measures are normally distributed.
REJECTED_SHARE = 1e-8

#: Measures by name, in SQL, each with the smallest standard deviation assumed for it. Most clean text has
#: no symbols or repeats at all, and a group's own spread of such a measure would be zero. Those of the
#: repeats are small enough that a document can be rejected for one of these alone.
MEASURES: dict[str, tuple[str, float]] = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.25),
    "dup_lines": ("n_dup_lines / n_lines", 0.1),
    "repeat_words": ("n_repeat_words / n_words", 0.07),
}
_SIZE = len(MEASURES)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
#: Estimates of a group of ``n`` documents, one per start; the smallest is the one with the smallest determinant.
_ESTIMATES = "place string, n bigint, starts array<struct<size:double,centre:array<double>,spread:array<double>,inverse:array<double>>>"


def own_share(n):
    """How far a source with ``n`` documents is judged by itself: 0.14 for 40 of them, 0.81 for 60. ``n`` is a number or a column."""
    return 1 / (1 + (SMALL / n) ** 8)


def common_share(n):
    """What ``own_share`` leaves to 1. Not taken as a difference, which rounding makes 0 from about 5,000 documents on."""
    return 1 / (1 + (n / SMALL) ** 8)


def chi_square_share(x: float, dimensions: int) -> float:
    """Share of squared distances up to ``x`` for normally distributed points, in an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dimensions // 2))


def chi_square_limit(share: float, dimensions: int) -> float:
    """The squared distance up to which this share of normally distributed points lies."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, dimensions) < share else (low, middle)
    return high


def _estimate(centre: np.ndarray, spread: np.ndarray) -> dict:
    """An estimate with the least spread added that each measure is assumed to have."""
    spread = spread + np.diag([floor**2 for _, floor in MEASURES.values()])
    return {"size": float(np.linalg.det(spread)), "centre": centre.tolist(), "spread": spread.ravel().tolist(), "inverse": np.linalg.inv(spread).ravel().tolist()}


def _sums() -> list[Column]:
    """The number of rows, and the weighted sums that means and covariances are made of."""
    names, weight = list(MEASURES), F.col("weight")
    sums = [F.count("*").alias("n"), F.sum(weight).alias("weight"), *(F.sum(weight * F.col(name)).alias(f"s{i}") for i, name in enumerate(names))]
    return sums + [F.sum(weight * F.col(names[i]) * F.col(names[j])).alias(f"s{i}_{j}") for i, j in _PAIRS]


def _moments(sums: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The means and covariances, given sums."""
    centre = np.array([sums[f"s{i}"] for i in range(_SIZE)]) / sums["weight"]
    spread = np.zeros((_SIZE, _SIZE))
    for i, j in _PAIRS:
        spread[i, j] = spread[j, i] = sums[f"s{i}_{j}"] / sums["weight"] - centre[i] * centre[j]
    return centre, spread


def _first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The estimates to start from, given a group's quartiles and sums."""
    for rows in batches:
        starts = []
        for _, row in rows.iterrows():
            low, middle, high = np.array(row["quartiles"].tolist(), float).T
            spreads = [(middle, np.diag(((high - low) / 1.349) ** 2)), _moments(row), (middle, np.zeros((_SIZE, _SIZE)))]
            starts.append([_estimate(*x) for x in spreads])
        yield pd.DataFrame({"place": rows["place"], "n": rows["n"], "starts": starts})


def _from_nearest(share: float):
    """Estimates from this share of a group's documents, given sums by start and distance class."""
    inside = chi_square_limit(share, _SIZE)
    correction = share / chi_square_share(inside, _SIZE + 2)

    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        starts = []
        for _, part in rows.drop(columns="place").groupby("start"):
            part = part.sort_values("distance")
            weight = part["weight"].cumsum()
            centre, spread = _moments(part.iloc[: int(np.searchsorted(weight, weight.iloc[-1] * share)) + 1].sum())
            starts.append(_estimate(centre, correction * spread))
        return pd.DataFrame({"place": [rows["place"].iloc[0]], "n": [int(part["n"].sum())], "starts": [starts]})

    return estimate


def _distance(estimate: Column) -> Column:
    """The squared Mahalanobis distance of a row's measures from the centre of an estimate."""
    away = [F.col(name) - estimate["centre"][i] for i, name in enumerate(MEASURES)]
    return sum((1 if i == j else 2) * away[i] * away[j] * estimate["inverse"][i * _SIZE + j] for i, j in _PAIRS)


def estimates(rows: DataFrame) -> DataFrame:
    """For each ``place`` of ``rows`` (one document each, with its ``weight`` and ``MEASURES``), their number ``n`` and the best ``estimate``."""
    quartiles = F.array(*(F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000) for name in MEASURES))
    found = rows.groupBy("place").agg(quartiles.alias("quartiles"), *_sums()).mapInPandas(_first, _ESTIMATES)
    for _ in range(STEPS):
        found = saved(found, "outlier-estimates")
        placed = joined_to_groups(rows, found, "place", "n").select("place", "weight", *MEASURES, F.posexplode("starts").alias("start", "estimate"))
        distance = F.floor(16 * F.log2(_distance(F.col("estimate")) + 0.001)).alias("distance")
        classes = placed.groupBy("place", "start", distance).agg(*_sums())
        found = classes.groupBy("place").applyInPandas(_from_nearest(0.5), _ESTIMATES)
    return saved(found.select("place", "n", F.array_min("starts").alias("estimate")), "outlier-estimates")


def _blended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each source's estimate, drawn towards that for the small sources of its language."""
    for rows in batches:
        centres, inverses = [], []
        for n, own, whole in zip(rows["n"], rows["estimate"], rows["language"]):
            mean = lambda name: own_share(n) * np.array(own[name]) + common_share(n) * np.array(whole[name])
            centres.append(mean("centre").tolist())
            inverses.append(np.linalg.inv(mean("spread").reshape(_SIZE, _SIZE)).ravel().tolist())
        estimate = [{"centre": c, "inverse": i} for c, i in zip(centres, inverses)]
        yield pd.DataFrame({"place": rows["place"], "n": rows["n"], "estimate": estimate})


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: ``id``, ``version`` (a hash of the text), its counts, ``base_failed``, ``distance`` and ``kept``."""
    text = F.col(text_col)
    named = lambda **columns: F.to_json(F.struct(*(F.col(c).alias(name) for name, c in columns.items())), {"ignoreNullFields": "false"})
    places = [named(lang=lang_col, source=source_col).alias("place"), named(lang=lang_col).alias("whole")]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), *places, text_counts(text).alias("counts"))
    rows = rows.select("id", "version", "place", "whole", *(f"counts.{n}" for n in NAMES))
    few = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = saved(rows.withColumn("base_failed", few), "text-counts")

    passed = rows.where("not base_failed").withColumns({name: F.expr(value) for name, (value, _) in MEASURES.items()})
    sizes = passed.groupBy("place").agg(F.count("*").alias("source_n"))
    own, small = F.struct("place", F.lit(1.0).alias("weight")), common_share(F.col("source_n"))
    groups = F.explode(F.array(own, F.struct(F.col("whole").alias("place"), small.alias("weight")))).alias("group")
    found = estimates(saved(joined_to_groups(passed, sizes, "place", "source_n").select(groups, *MEASURES).select("group.*", *MEASURES), "text-measures"))
    sources = found.join(passed.select("place", "whole").distinct(), "place")
    languages = found.select(F.col("place").alias("whole"), F.col("n").alias("language_n"), F.col("estimate").alias("language"))
    blended = joined_to_groups(sources, languages, "whole", "language_n").select("place", "n", "estimate", "language")
    blended = saved(blended.mapInPandas(_blended, "place string, n bigint, estimate struct<centre:array<double>,inverse:array<double>>"), "outlier-estimates")

    distance = F.sqrt(F.greatest(_distance(F.col("estimate")), F.lit(0.0)))
    limit = math.sqrt(chi_square_limit(1 - REJECTED_SHARE, _SIZE))
    columns = ["id", "version", *NAMES, "base_failed"]
    outliers = joined_to_groups(passed, blended, "place", "n").select(*columns, distance.alias("distance")).withColumn("kept", F.col("distance") <= limit)
    failed = rows.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return outliers.unionByName(failed)


def without_rejected(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    names = [unused_name(docs, x) for x in ("rejected_id", "rejected_version")]
    rejected = judged(docs, id_col, text_col, lang_col, source_col).where("not kept").select("id", "version").distinct().toDF(*names)
    return docs.join(rejected, F.col(id_col).eqNullSafe(F.col(names[0])) & (F.xxhash64(text_col) == F.col(names[1])), "left_anti")
