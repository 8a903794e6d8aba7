"""Scores of texts: on held-out rows, on made-up rules, and on odd tables."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents
from pyspark.sql import functions as F

from podium.llm import quality_classifier
from podium.llm.bytetext import texts_of
from podium.llm.queries import GOOD_SCORE, scored_documents


def test_held_out_labels_are_found(spark):
    base = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = scored_documents(spark, base).where("held_out").join(labels.where("quality is not null"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(good) > 300 and len(bad) > 50
    assert np.mean(np.array(good) >= GOOD_SCORE) > 0.97
    assert np.mean(np.array(bad) < GOOD_SCORE) > 0.95


def test_tables_learn_steps_and_pairs():
    rng = np.random.default_rng(5)
    rows = rng.uniform(-1, 1, (6000, 3))
    labels = ((rows[:, 0] > 0.2) ^ (rows[:, 1] > 0)).astype(float)  # neither measure tells anything alone
    model = quality_classifier.fitted(rows[:4000], labels[:4000], pairs=1)
    assert list(model.pairs) == [(0, 1)]
    right = lambda m: np.mean((m.score(rows[4000:]) > 0.5) == labels[4000:])
    assert right(model) > 0.9
    assert right(quality_classifier.fitted(rows[:4000], labels[:4000], pairs=0)) < 0.7


def test_scores_are_sums_of_table_entries():
    rng = random.Random(2)
    rows = np.array([[rng.random(), rng.random()] for _ in range(400)])
    model = quality_classifier.fitted(rows, (rows.sum(axis=1) > 1).astype(float))
    for row, score in zip(rows, model.score(rows)):
        bins = [sum(edge < x for edge in edges) for edges, x in zip(model.edges, row)]
        total = model.start + sum(t[b] for t, b in zip(model.tables, bins))
        total += sum(t[bins[i] // quality_classifier.PAIR_STEP][bins[j] // quality_classifier.PAIR_STEP] for (i, j), t in model.pairs.items())
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_measures_of_odd_texts(spark):
    df, rows = documents(spark)
    column = df.coalesce(1).select("text").toArrow()["text"].combine_chunks()
    together = quality_classifier.measures(texts_of(column))
    alone = np.concatenate([quality_classifier.measures(texts_of(column[i : i + 1])) for i in range(len(column))])
    assert np.isfinite(together).all() and (together == alone).all()
    text = "AB cd! ab\n12 $x"  # made up to be counted by hand
    found = dict(zip(quality_classifier.MEASURES, quality_classifier.measures(texts_of(pa.array([text])))[0].tolist()))
    expected = [math.log(6), 11 / 5, 1 / 11, 2 / 7, 2 / 11, 2 / 11, 3 / 5, 0, 0, 4 / 5, math.log(1 + 15 / 2)]
    assert list(found.values()) == pytest.approx(expected)


def test_empty_tables_and_single_labels(spark):
    df, rows = documents(spark, 30)
    kind = "doc_id long, quality int, text string"
    for labels in ([], [(1, 1, "t")], [(None, 0, None), (3, None, "t"), (4, 7, "t"), (5, 0, "t"), (5, 0, "t")]):
        model = quality_classifier.trained(df, spark.createDataFrame(labels, kind))
        scores = df.select(quality_classifier.score(df, model, F.col("text")).alias("score")).collect()
        assert len(scores) == len(rows) and all(0 < r.score < 1 for r in scores)
    assert df.limit(0).select(quality_classifier.score(df, model, F.col("text"))).count() == 0
