"""Codes of vectors against a plain version with Python's whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from podium.llm import vector_codes


def _plain(rows, parts, entries, rounds):
    """Code, error and label error by id, and the codebooks."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    width = -(-len(kept[0][1]) // parts)
    cut = lambda v: [(v + [0] * (parts * width - len(v)))[k * width : (k + 1) * width] for k in range(parts)]
    vectors = {i: cut(v) for i, v, _ in kept}
    books = [[vectors[i][k] for i, _, _ in kept[:entries]] for k in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda k, part: min(range(len(books[k])), key=lambda e: (distance(part, books[k][e]), e))
    for _ in range(rounds):
        members = {}
        for v in vectors.values():
            for k, part in enumerate(v):
                members.setdefault((k, best(k, part)), []).append(part)
        for (k, e), found in members.items():
            books[k][e] = [sum(x) // len(found) for x in zip(*found)]
    codes = {i: [best(k, part) for k, part in enumerate(v)] for i, v in vectors.items()}
    errors = {i: sum(distance(part, books[k][codes[i][k]]) for k, part in enumerate(v)) for i, v in vectors.items()}
    total = {}
    for i, _, label in kept:
        total[label] = total.get(label, 0) + errors[i]
    return {i: (bytes(codes[i]).hex(), errors[i], total[label]) for i, _, label in kept}, books


@pytest.mark.parametrize(("dimensions", "parts", "scale"), [(64, 16, 0.2), (12, 4, 0.02), (10, 4, 300.0), (5, 1, 1.0)])
def test_codes_equal_a_plain_version(spark, dimensions, parts, scale):
    rng = random.Random(dimensions)
    good = [(i, [float(np.float32(rng.gauss(0, scale))) for _ in range(dimensions)], rng.choice([0, 1, 1, 1, None])) for i in range(-5, 300)]
    good += [(1000 + i, good[7][1], 1) for i in range(40)]  # copies
    bad = [(-9, None, 0), (-8, [math.nan] * dimensions, 0), (-7, [None] * dimensions, 1), (-6, [math.inf] + [0.0] * (dimensions - 1), 1), (2000, [1.0], 0), (2001, [], 0), (2002, [1e30] * dimensions, 0)]
    df = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>, label int").repartition(3)
    rows = vector_codes.usable(df, parts=parts)
    books = vector_codes.codebooks(rows, parts=parts, entries=20)
    got = {r.id: (r.code, r.error, r.label_error) for r in vector_codes.coded(rows, books).collect()}
    expected, plain_books = _plain(good, parts, 20, vector_codes.ROUNDS)
    assert books.tolist() == plain_books
    assert got == expected


def test_transform_keeps_distances():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-1000, 1000, (2, 50, 6))
    difference = vector_codes.transformed(a) - vector_codes.transformed(b)
    assert ((difference**2).sum(axis=1) == 8 * ((a - b) ** 2).sum(axis=1)).all()
    changes = [(np.diff(np.sign(vector_codes.transformed(np.eye(8, dtype=int))[:, k])) != 0).sum() for k in range(8)]
    assert changes == list(range(8))


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    rows = vector_codes.usable(df)
    assert vector_codes.coded(rows, vector_codes.codebooks(rows)).count() == 0
