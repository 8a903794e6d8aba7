"""Cleaning operators: sentinel text, constant fills, mean fills and the missing-value profile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.operators.cleaning import (
    clean,
    fill_country_and_medal,
    fill_global_mean,
    fill_hierarchical_mean,
    null_profile,
)
from podium.plans.cleaning import run_cleaning
from podium.schema import ENTRIES_SCHEMA, ENTRY_COLUMNS
from podium.sources.tables import read_entries
from podium.sources.versioned import current_version
from podium.workspace import work_dir

# (row, sex, noc, year, sport, height, expected height after the four levels)
HIERARCHY = [
    (1, "M", "AAA", 2000, "Swimming", 180.0, 180.0),
    (2, "M", "AAA", 2000, "Swimming", 181.0, 181.0),
    (3, "M", "AAA", 2000, "Swimming", None, 180.0),  # level 1; 180.5 rounds to even
    (4, "M", "AAA", 2000, "Judo", 160.0, 160.0),
    (5, "M", "AAA", 2000, "Rowing", None, 175.0),  # level 2, counting row 3's fill
    (6, "M", "AAA", 2004, "Judo", None, 175.0),  # level 3
    (7, "M", "BBB", 2000, "Judo", None, 179.0),  # level 4
    (8, "M", None, 2000, "Judo", 200.0, 200.0),
    (9, "M", None, 2000, "Judo", None, 179.0),  # a null key skips levels 1-3
    (10, "F", "AAA", 2000, "Judo", None, None),  # no global level
]


def _hierarchy_frame(spark):
    rows = [
        (r, f"P{r}", sex, 20.0, h, None, "T", noc, "C", f"{y} Summer", y, "Summer", "X", sport, "E", None)
        for (r, sex, noc, y, sport, h, _) in HIERARCHY
    ]
    return spark.createDataFrame(rows, ENTRIES_SCHEMA)


def test_hierarchical_fill_uses_earlier_fills(spark):
    got = {r.athlete_id: r.height for r in fill_hierarchical_mean(_hierarchy_frame(spark)).collect()}
    assert got == {r: expected for (r, *_, expected) in HIERARCHY}


def test_hierarchical_clean_falls_back_to_global_mean(spark):
    df = _hierarchy_frame(spark)
    got = {r.athlete_id: (r.height, r.weight) for r in clean(df, "hierarchical").collect()}
    filled = [e for (*_, e) in HIERARCHY if e is not None]
    assert got[10][0] == pytest.approx(sum(filled) / len(filled))
    assert all(w is None for _, w in got.values())  # no weight anywhere, so no mean to fill with


def test_sentinels_and_constant_fills(spark):
    rows = [
        (1, "NA", "M", None, None, None, "NA", "AAA", "NaN", "1900 Summer", 1900, "Summer", "X", "S", "E", None),
        (2, "na", "F", None, None, None, " NA", "AAA", None, "1900 Summer", 1900, "Summer", "X", "S", "E", "Gold"),
        (3, "Bo", "F", None, None, None, "T", "AAA", "NA", "1900 Summer", 1900, "Summer", "X", "S", "E", "NA"),
    ]
    df = spark.createDataFrame(rows, ENTRIES_SCHEMA)
    got = {r.athlete_id: r for r in fill_country_and_medal(df).collect()}
    assert got[1].name is None and got[1].team is None and got[1].country == "Singapore"
    assert got[1].medal == "Participated"
    assert got[2].name == "na" and got[2].team == " NA" and got[2].country == "Singapore"
    assert got[3].country == "Singapore" and got[3].medal == "Participated"


def test_global_mean_fill_keeps_means_and_rows(spark, odd):
    entries = read_entries(spark, odd)
    filled = fill_global_mean(entries)
    assert filled.count() == entries.count()
    before = entries.agg(*[F.avg(c).alias(c) for c in ("age", "height", "weight")]).first()
    after = filled.agg(*[F.avg(c).alias(c) for c in ("age", "height", "weight")]).first()
    for c in ("age", "height", "weight"):
        assert after[c] == pytest.approx(before[c], rel=1e-12)
    assert filled.where(F.col("height").isNull() | F.col("weight").isNull() | F.col("age").isNull()).count() == 0


def test_observed_values_never_change(spark, odd):
    entries = read_entries(spark, odd)
    keyed = entries.withColumn("_k", F.monotonically_increasing_id())
    filled = fill_hierarchical_mean(keyed.select(*ENTRY_COLUMNS, "_k"))
    joined = keyed.alias("a").join(filled.alias("b"), "_k")
    changed = joined.where(F.col("a.height").isNotNull() & (F.col("a.height") != F.col("b.height")))
    assert changed.count() == 0
    assert filled.count() == entries.count()


def test_null_profile_counts_true_nulls_only(spark):
    rows = [
        (1, "NA", "M", None, 1.0, None, "T", "A", "NaN", "G", 1900, "Summer", "X", "S", "E", None),
        (2, "Bo", "F", 3.0, None, None, "T", "A", None, "G", 1900, "Summer", "X", "S", "E", "Gold"),
    ]
    got = {r.column_name: r.null_pct for r in null_profile(spark.createDataFrame(rows, ENTRIES_SCHEMA)).collect()}
    assert got == {**{c: 0.0 for c in ENTRY_COLUMNS}, "age": 50.0, "height": 50.0, "weight": 100.0, "country": 50.0, "medal": 50.0}


def test_run_cleaning_writes_and_replaces_output(spark, sf0001):
    out = work_dir(spark, "clean")
    entries = read_entries(spark, sf0001)
    first = run_cleaning(spark, entries, out)
    second = run_cleaning(spark, entries, out)
    assert first.output_path != second.output_path
    assert spark.read.parquet(current_version(spark, out)).count() == entries.count()
    assert current_version(spark, out) == second.output_path
    after = {r.column_name: r.null_pct for r in second.after.collect()}
    assert after["country"] == after["medal"] == after["height"] == 0.0
    assert first.before.count() == 16
