"""The comparison of filling methods against hiding the values and cleaning the table anew for each part."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from podium.operators.cleaning import clean
from podium.plans.fill_comparison import compare_fill_methods
from podium.schema import ENTRIES_SCHEMA
from podium.sources.tables import read_entries


def test_errors_equal_those_of_cleaning_with_hidden_values(spark, odd):
    entries = read_entries(spark, odd)
    errors = {}
    for part in range(5):
        hidden = F.pmod("athlete_id", F.lit(5)) == part
        known = {f"true_{c}": F.when(hidden, F.col(c)) for c in ("height", "weight")}
        shown = {c: F.when(~hidden, F.col(c)) for c in ("height", "weight")}
        table = entries.withColumns(known).withColumns(shown)
        for method in ("global", "hierarchical"):
            for row in clean(table, method).where(hidden).select("height", "true_height", "weight", "true_weight").collect():
                for c in ("height", "weight"):
                    if row[f"true_{c}"] is not None:
                        errors.setdefault((c, method), []).append(row[c] - row[f"true_{c}"])
    got = {(r.measure, r.method): r for r in compare_fill_methods(entries).collect()}
    assert set(got) == set(errors) and len(got) == 4
    for key, found in errors.items():
        assert got[key].tested == len(found)
        assert got[key].mean_abs_error == pytest.approx(sum(map(abs, found)) / len(found))
        assert got[key].rmse == pytest.approx(math.sqrt(sum(e * e for e in found) / len(found)))


def test_four_rows_without_entries(spark):
    rows = compare_fill_methods(spark.createDataFrame([], ENTRIES_SCHEMA)).collect()
    assert len(rows) == 4 and all(r.tested == 0 and r.mean_abs_error is None and r.rmse is None for r in rows)
