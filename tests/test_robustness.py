"""Long and awkward fields, filters that reach the scan, and reports on filled columns."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from podium import jobs
from podium.plans.physique import above_table_mean
from podium.schema import ENTRY_COLUMNS


@pytest.mark.parametrize(
    "job",
    [
        jobs.medal_table, jobs.medal_table_filtered, jobs.season_leaders, jobs.season_champion, jobs.medals_by_year,
        jobs.medals_by_year_ranked, jobs.medal_extremes, jobs.medal_best_worst, jobs.top_medalists, jobs.medal_table_by_region,
    ],
    ids=lambda job: getattr(job, "__name__", None),
)
def test_medal_filter_reaches_the_scan(spark, sf0001, job):
    with redirect_stdout(io.StringIO()) as plan:
        job(spark, sf0001).explain("formatted")
    assert "In(medal, [" in plan.getvalue()


def test_filled_values_are_not_above_the_mean(spark):
    heights = [170.1, 180.3, 191.7, 166.6]
    mean = sum(heights) / len(heights)
    rows = [(i, f"N{i}", 2000, "Swimming", "Gold", h) for i, h in enumerate(heights + [mean] * 1000)]
    entries = spark.createDataFrame(rows, "athlete_id long, name string, year int, sport string, medal string, height double")
    assert {r.name for r in above_table_mean(entries, "Swimming", "height").collect()} == {"N1", "N2"}


def _entry(spark, **values):
    row = dict.fromkeys(ENTRY_COLUMNS) | values
    kinds = {"athlete_id": "long", "age": "double", "height": "double", "weight": "double", "year": "int"}
    return spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in row))


def _file(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")
    return f"file://{folder}"
