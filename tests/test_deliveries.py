"""Delivered rows against a small entry table made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from podium import jobs, suite
from podium.plans.deliveries import delivery_conflicts, refresh_entries
from podium.plans import medals
from podium.plans.preview import leaderboard_moves
from podium.schema import COMMITTEES_SCHEMA, ENTRIES_SCHEMA, MEDAL_REVISIONS_SCHEMA, RESULT_LINES_SCHEMA

HEADER = "ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal"
OLD, NEW = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)


def entry(athlete_id, medal=None, event="Run", age=20.0, country="Peru"):
    return (athlete_id, f"N{athlete_id}", "F", age, None, None, "Peru", "PER", country, "2000 Summer", 2000, "Summer", "Sydney", "Running", event, medal)


def line(athlete_id, medal="NA", event="Run", age="20"):
    return f"{athlete_id},N{athlete_id},F,{age},NA,NA,Peru,PER,2000 Summer,2000,Summer,Sydney,Running,{event},{medal}"


@pytest.fixture
def tables(spark):
    entries = [entry(1), entry(1), entry(2, "Gold"), entry(3, "Silver"), entry(3, "Bronze")]
    lines = [
        ("a", 1, HEADER, OLD), ("a", 2, line(2, "Silver", age="21"), OLD), ("a", 3, line(3, "Bronze"), OLD), ("a", 4, line(4, "Gold"), OLD),
        ("b", 1, HEADER, NEW), ("b", 2, line(2, "Bronze"), NEW), ("b", 3, line("x"), NEW),
    ]
    decisions = [(1, 4, "2000 Summer", "Run", None, NEW, "made up"), (2, 1, "2000 Summer", "Run", "Gold", OLD, "made up")]
    return (
        spark.createDataFrame(entries, ENTRIES_SCHEMA),
        spark.createDataFrame([("PER", "Peru", None)], COMMITTEES_SCHEMA),
        spark.createDataFrame(lines, RESULT_LINES_SCHEMA),
        spark.createDataFrame(decisions, MEDAL_REVISIONS_SCHEMA),
    )


def test_published_reports_have_the_rows_of_the_reports(spark, sf0001):
    got = {r.report: r.rows for r in suite.publish_reports(spark, sf0001).collect()}
    assert len(got) == sum(map(len, suite.REPORTS.values()))
    assert got["medal_table"] == jobs.medal_table(spark, sf0001).count()
    assert got["tall_swimmers"] > 0 and got["tall_swimmers_share"] == 1


def test_preview_agrees_with_the_reports(spark, sf0001):
    before, after = jobs.top_medalists(spark, sf0001).collect(), medals.top_medalists(jobs.refresh_entries(spark, sf0001)).collect()
    listed = lambda rows: {r.name: (i, r.total) for i, r in enumerate(sorted(rows, key=lambda r: (-r.total, r.name)), 1)}
    old, new = listed(before), listed(after)
    got = {r.name: tuple(r)[2:] for r in jobs.preview_refresh(spark, sf0001).where("board = 'top_medalists'").collect()}
    assert got == {name: old.get(name, (None, None)) + new.get(name, (None, None)) for name in old | new}
